"""Alerts for counties whose built-up areas go dark, kept up to date as observations arrive.

A cell's usual light on a date is the median of its valid counts over the days before. Rows that arrive
late, or replace the granule version that counted so far, change the state of their own day and of the
days whose usual light they are part of. Each micro-batch works out, for the cells it touches and the
months around its dates, every cell-day's state without and with the new rows, and stores by how much
the county's numbers of observed and of dark cells changed. The sum of all changes is the present state, so the
alerts do not depend on the order of arrival.

The folder of the alerts holds three tables, each with one folder per batch: ``cells`` (where each cell lies,
looked up once), ``rows`` (observations of built-up cells, by month) and ``changes``. What a batch writes follows
from its rows and the batches before it. A batch repeated after a stop replaces its own folders by the same content.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nocturne.functions.grid import is_valid_observation
from nocturne.operators.observations import CELL, FLAG_COLUMNS, distinct_cells, first_version
from nocturne.sinks.common import read_partitioned
from nocturne.streaming.ingest import batch_by_cell, start_stream

CELLS = "gx int, gy int, region_code string, batch_id bigint"
ROWS = ("gx int, gy int, region_code string, date date, granule string, dn int, quality_flag int, cloud_mask int, "
        "snow_flag int, batch_id bigint, month int")
CHANGES = "region_code string, date date, cells bigint, dark bigint, batch_id bigint"
# Days whose median is a cell's usual light. At most 28, so that they reach no further than the month before.
USUAL_DAYS = 28


def _read(spark: SparkSession, alerts_dir: str, table: str, schema: str) -> DataFrame:
    return read_partitioned(spark, os.path.join(alerts_dir, table), StructType.fromDDL(schema))


def _write(df: DataFrame, alerts_dir: str, table: str, batch_id: int, *by: str) -> None:
    path = os.path.join(alerts_dir, table, f"batch_id={batch_id}")
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def _changes(rows: DataFrame, batch_id: int, share: float, least: float) -> DataFrame:
    """By how much a batch changes each county's numbers of observed and dark cells per day."""
    row = F.struct("granule", *FLAG_COLUMNS)
    days = rows.groupBy("region_code", *CELL, "date").agg(
        F.min(F.when(F.col("batch_id") < batch_id, row)).alias("old"), F.min(row).alias("new"))
    before = Window.partitionBy("region_code", *CELL).orderBy(F.unix_date("date")).rangeBetween(-USUAL_DAYS, -1)
    counts = {v: F.when(is_valid_observation(*[F.col(v)[c] for c in FLAG_COLUMNS]), F.col(v)["dn"]) for v in ("old", "new")}
    days = days.select("region_code", *CELL, "date", *[c.alias(v) for v, c in counts.items()])
    days = days.select("*", *[F.percentile(v, F.lit(0.5)).over(before).alias(f"usual_{v}") for v in counts])

    def more(state: Callable[[Column, Column], Column]) -> Column:
        old, new = (F.coalesce(state(F.col(v), F.col(f"usual_{v}")).cast("int"), F.lit(0)) for v in counts)
        return F.sum(new - old)

    return days.groupBy("region_code", "date").agg(
        more(lambda dn, usual: dn.isNotNull() & (usual >= least)).alias("cells"),
        more(lambda dn, usual: (usual >= least) & (dn < usual * share)).alias("dark"),
    ).where("cells <> 0 or dark <> 0")


def watched_rows(batch: DataFrame, watched: DataFrame) -> DataFrame:
    """The counting row of each watched cell and day of a batch, with the cell's county.

    Rows of other cells are dropped before any are sorted. The list of cells is hashed for that, as a merge
    would sort the whole batch.
    """
    rows = batch_by_cell(batch).join(watched.select(*CELL).hint("shuffle_hash"), list(CELL), "left_semi")
    return first_version(rows, keep=FLAG_COLUMNS, partition=False).join(watched, list(CELL))


def update_alerts(batch: DataFrame, batch_id: int, alerts_dir: str, place: Callable[[DataFrame], DataFrame],
                  share: float = 0.5, least: float = 5.0) -> None:
    """Take the observations of one batch into the alerts.

    ``place`` gives (region_code, gx, gy) for those of the given cells that are watched. A cell is dark if its count is below
    ``share`` of its usual one; cells whose usual count is below ``least`` do not take part on that day.
    """
    spark = batch.sparkSession
    cells = distinct_cells(batch)
    if batch_id:
        known = _read(spark, alerts_dir, "cells", CELLS).where(F.col("batch_id") < batch_id)
        cells = cells.join(known, list(CELL), "left_anti")
    # Cells that are not watched are kept too, without a county, so that they are not looked up again.
    _write(cells.join(place(cells), list(CELL), "left").select(*CELL, "region_code"), alerts_dir, "cells", batch_id)
    watched = _read(spark, alerts_dir, "cells", CELLS).where((F.col("batch_id") <= batch_id) & F.col("region_code").isNotNull())

    month = F.year("date") * 12 + F.month("date")
    arrived = watched_rows(batch, watched.drop("batch_id"))
    _write(arrived.withColumn("month", month), alerts_dir, "rows", batch_id, "month")

    rows = _read(spark, alerts_dir, "rows", ROWS).where(F.col("batch_id") <= batch_id)
    new = rows.where(F.col("batch_id") == batch_id)
    # One number per calendar month, so that only the folders of these months are read.
    months = {r.month + step for r in new.select("month").distinct().collect() for step in (-1, 0, 1)}
    near = rows.where(F.col("month").isin(months)).join(new.select(*CELL).distinct(), list(CELL), "left_semi")
    _write(_changes(near, batch_id, share, least), alerts_dir, "changes", batch_id)


def start_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint_dir: str,
                 place: Callable[[DataFrame], DataFrame], files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Watch the decoded pixels that arrive in ``source_dir``; see ``start_stream`` and ``update_alerts``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        update_alerts(batch, batch_id, alerts_dir, place)

    return start_stream(spark, source_dir, write_batch, checkpoint_dir, files_per_batch, available_now)


def _is_alert(cells: Column, dark: Column) -> Column:
    return (dark > 0) & (dark * 2 >= cells)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The counties and dates on which at least half of the observed built-up cells are dark, by all that has arrived."""
    state = _read(spark, alerts_dir, "changes", CHANGES).groupBy("region_code", "date").agg(
        F.sum("cells").alias("n_cells"), F.sum("dark").alias("n_dark"))
    return state.where(_is_alert(F.col("n_cells"), F.col("n_dark")))


def alert_history(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """What each batch did to the alerts: ``raised``, ``corrected`` or ``withdrawn``, with the numbers from then on."""
    so_far = Window.partitionBy("region_code", "date").orderBy("batch_id")
    state = _read(spark, alerts_dir, "changes", CHANGES).select(
        "batch_id", "region_code", "date", F.sum("cells").over(so_far).alias("n_cells"), F.sum("dark").over(so_far).alias("n_dark"))
    now = state.withColumn("now", _is_alert(F.col("n_cells"), F.col("n_dark")))
    both = now.withColumn("before", F.lag("now", 1, False).over(so_far))
    action = F.when(~F.col("before"), "raised").when(F.col("now"), "corrected").otherwise("withdrawn")
    return both.where("now or before").select("batch_id", "region_code", "date", action.alias("action"), "n_cells", "n_dark")
