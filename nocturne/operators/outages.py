"""Outages: neighbouring cells that lose much of their usual light together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.functions.grid import RADIANCE_SCALE
from nocturne.operators.components import connected_groups
from nocturne.operators.observations import CELL, first_version, quality_mask


def dark_cell_days(obs: DataFrame, cells: DataFrame, share: float = 0.5, least: float = 5.0) -> DataFrame:
    """Days on which a cell's valid count is below ``share`` of its ``usual`` one, the median of all its days.

    Only cells in ``cells`` are looked at, and none whose mean count is below ``least``.
    """
    counts = quality_mask(first_version(obs.join(cells, list(CELL), "left_semi"))).where("valid")
    cell = Window.partitionBy(*CELL)
    usual = counts.select(*CELL, "date", "dn", F.median("dn").over(cell).alias("usual"), F.avg("dn").over(cell).alias("mean"))
    return usual.where((F.col("mean") >= least) & (F.col("dn") < F.col("usual") * share)).select(*CELL, "date", "dn", "usual")


def _box_number(x: Column, y: Column, t: Column) -> Column:
    return (t * 2**20 + x) * 2**20 + y


def _linked_boxes(dark: DataFrame, reach: int, days: int) -> DataFrame:
    """Pairs of touching boxes with cell-days near enough to each other, as ``a`` and ``b``."""
    sides = (reach + 1, reach + 1, days + 1)
    place = [F.pmod(c, F.lit(side)) for c, side in zip((F.col("gx"), F.col("gy"), F.unix_date("date")), sides, strict=True)]
    # A cell-day's place in its box as one number, since a box travels to all its neighbours.
    code = (place[0] * sides[1] + place[1]) * sides[2] + place[2]
    boxes = dark.groupBy("x", "y", "t").agg(F.collect_list(code).alias("places"))
    # Half of the neighbours; the others look this way.
    steps = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]
    ahead = F.explode(F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, "xyt", strict=True)]) for step in steps]))
    start = boxes.select(_box_number(*map(F.col, "xyt")).alias("a"), "x", "y", "t", "places", ahead.alias("step"))
    start = start.select("a", "places", "step", _box_number(*[F.col(c) + F.col("step")[c] for c in "xyt"]).alias("b"))
    end = boxes.select(_box_number(*map(F.col, "xyt")).alias("b"), F.col("places").alias("others"))

    def parts(number: Column) -> list[Column]:
        return [F.floor(number / (sides[1] * sides[2])), F.floor(number / sides[2]) % sides[1], number % sides[2]]

    def near(p: Column, q: Column) -> Column:
        x, y, t = (F.abs(there + F.col("step")[c] * side - here) < side
                   for here, there, c, side in zip(parts(p), parts(q), "xyt", sides, strict=True))
        return x & y & t

    return start.join(end, "b").where(F.exists("places", lambda p: F.exists("others", lambda q: near(p, q)))).select("a", "b")


def outages(dark: DataFrame, reach: int = 10, days: int = 3) -> DataFrame:
    """One row per group of dark cell-days that are linked, through chains of any length.

    Two cell-days are linked if they differ by at most ``reach`` in ``gx`` and ``gy`` and by at most ``days`` days.
    ``dark`` is what ``dark_cell_days`` gives; it is read several times, so pass a stored table. ``gx`` and ``gy``
    are those of the first cell to go dark, ``lost_light`` is the radiance missing over all cell-days.

    Space and time are cut into boxes so small that all cell-days of one are linked. Only touching boxes are
    compared, and what is connected is a graph of boxes, however many cell-days a storm darkens.
    """
    box = [F.floor(c / size) for c, size in ((F.col("gx"), reach + 1), (F.col("gy"), reach + 1), (F.unix_date("date"), days + 1))]
    dark = dark.select("*", *[b.alias(name) for b, name in zip(box, "xyt", strict=True)])
    groups = connected_groups(_linked_boxes(dark, reach, days))
    found = dark.withColumn("node", _box_number(*map(F.col, "xyt"))).join(groups, "node", "left")
    # By cell first: the largest outage is then counted by many tasks.
    cells = found.groupBy(F.coalesce("root", "node").alias("outage"), *CELL).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("usual") - F.col("dn")).alias("lost"))
    return cells.groupBy("outage").agg(
        F.min(F.struct("first", *CELL)).alias("start"), F.max("last").alias("last_date"), F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").alias("n_cell_days"), (F.sum("lost") * RADIANCE_SCALE).alias("lost_light"),
    ).select(F.col("start.first").alias("first_date"), "start.gx", "start.gy", "last_date", "n_cells", "n_cell_days", "lost_light")
