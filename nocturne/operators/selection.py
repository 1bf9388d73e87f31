"""Choosing rows of any table: by a list of cells, or the first of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``xy_id`` is in ``cells``, whole and as often as they occur."""
    return df.join(cells.select("xy_id"), "xy_id", "left_semi").select(*df.columns)


def first_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """The whole first row of each group; ``order`` holds (column, ascending) pairs.

    Nulls in a group column form a group, and nulls in an order column come last either
    way. Spark drops later rows of a group before the shuffle, so a large
    group costs one row per task.
    """
    keys = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in order]
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*keys))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")
