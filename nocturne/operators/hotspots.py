"""Where cells that lost or gained light lie close together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.operators.observations import CELL, first_version, quality_mask

# Cells a side of the squares that tasks work on.
SQUARE = 512


def light_ratio(obs: DataFrame, before: int, after: int, least: float = 5.0) -> DataFrame:
    """Each cell's mean valid count in the year ``after`` over that in the year ``before``.

    Cells without a valid observation in either year, or with a mean below ``least`` in the first, are left out.
    """
    counts = quality_mask(first_version(obs))
    means = counts.groupBy(*CELL).agg(*[F.avg(F.when(F.year("date") == year, F.col("dn"))).alias(name)
                                        for name, year in (("old", before), ("new", after))])
    return means.where((F.col("old") >= least) & F.col("new").isNotNull()).select(
        *CELL, (F.col("new") / F.col("old")).alias("ratio"))


def near_sums(cells: DataFrame, radius: int) -> DataFrame:
    """Add ``n_near`` and ``near_sum``: number and summed ``ratio`` of the cells at most ``radius`` widths away.

    ``cells`` has one row per cell; a cell is near itself. Squares of the grid are worked on as arrays, each with a
    margin of ``radius`` cells. The circle is a stack of rows whose sums come from running totals, so the work per
    cell grows with the radius and not with the number of its neighbours.
    """
    side = SQUARE + 2 * radius

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x, y = (rows[c].to_numpy() - k * SQUARE + radius for c, k in zip(CELL, key, strict=True))
        inner = (x >= radius) & (x < radius + SQUARE) & (y >= radius) & (y < radius + SQUARE)
        out = rows.loc[inner, [*CELL, "ratio"]]
        for name, values in (("n_near", 1), ("near_sum", rows["ratio"].to_numpy())):
            totals = np.zeros((side, side + 1), dtype=np.int64 if name == "n_near" else np.float64)
            totals[y, x + 1] = values
            np.cumsum(totals, axis=1, out=totals)
            found = 0
            for up in range(-radius, radius + 1):
                half = math.isqrt(radius * radius - up * up)
                row, column = y[inner] + up, x[inner]
                found = found + totals[row, column + half + 1] - totals[row, column - half]
            out = out.assign(**{name: found})
        return out

    squares = [F.explode(F.sequence(F.floor((F.col(c) - radius) / SQUARE), F.floor((F.col(c) + radius) / SQUARE)))
               for c in CELL]
    dealt = cells.select(*CELL, "ratio", squares[0].alias("sx")).select("*", squares[1].alias("sy"))
    return dealt.groupBy("sx", "sy").applyInPandas(
        add_up, "gx int, gy int, ratio double, n_near bigint, near_sum double")


def hotspots(cells: DataFrame, radius: int = 24) -> DataFrame:
    """The Getis-Ord Gi* score of each cell's neighbourhood, equal weights, from ``gx``, ``gy`` and ``ratio``.

    Below 0 where low ratios cluster. Null if all cells are near or all ratios are equal. ``cells`` is
    read twice, so pass a stored table.
    """
    ratio = F.col("ratio")
    whole = cells.agg(F.struct(F.count(ratio).alias("n"), F.avg(ratio).alias("mean"), F.stddev_pop(ratio).alias("spread"),
                               (F.min(ratio) < F.max(ratio)).alias("differ"))).scalar()
    rows = near_sums(cells, radius).withColumn("all", whole)
    n, k = F.col("all.n"), F.col("n_near")
    score = (F.col("near_sum") - k * F.col("all.mean")) / (F.col("all.spread") * F.sqrt((n * k - k * k) / (n - 1)))
    return rows.select(*CELL, "ratio", "n_near", F.when(F.col("all.differ") & (k < n), score).alias("score"))
