"""Writers for the decline-detection results: trends, change points, model records.

Every writer appends and skips series already present in its store (an anti
join on the series id), so rerunning after a stop adds only what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.operators.changepoints import trend_rows
from nocturne.sinks.common import read_if_exists


def _unwritten(spark: SparkSession, rows: DataFrame, store: str, keys: Sequence[str], fmt: str,
               **options) -> DataFrame:
    done = read_if_exists(spark, store, fmt, **options)
    if done is None:
        return rows
    return rows.join(done.select(*keys).distinct(), list(keys), "left_anti")


def write_trends(fits: DataFrame, store: str, keys: Sequence[str] = ("xy_id",)) -> None:
    """Append one row per series and position: date, trend, slope, change probability."""
    spark = fits.sparkSession
    rows = trend_rows(fits, list(keys))
    _unwritten(spark, rows, store, keys, "parquet").write.mode("append").parquet(store)


# The change-point export names the cell id column as the original tables did.
EXPORT_ID = "H3_id"


def write_change_points(kept: DataFrame, store: str) -> None:
    """Append one CSV row per kept change point: cell id, ISO date, probability."""
    spark = kept.sparkSession
    rows = kept.select(
        F.col("xy_id").alias(EXPORT_ID),
        F.date_format("cp_date", "yyyy-MM-dd").alias("cp_date"),
        F.col("cp_prob"),
    )
    todo = _unwritten(spark, rows, store, [EXPORT_ID], "csv", header="true")
    if not todo.isEmpty():
        todo.write.mode("append").option("header", "true").csv(store)


def read_change_points(spark: SparkSession, store: str) -> DataFrame:
    df = read_if_exists(spark, store, "csv", header="true")
    if df is None:
        return spark.createDataFrame([], "xy_id string, cp_date date, cp_prob double")
    return df.select(
        F.col(EXPORT_ID).alias("xy_id"),
        F.to_date("cp_date").alias("cp_date"),
        F.col("cp_prob").cast("double").alias("cp_prob"),
    )


def write_models(records: DataFrame, store: str, key: str = "id") -> None:
    """Append one JSON line per series; NULL fields are written, not dropped."""
    spark = records.sparkSession
    todo = _unwritten(spark, records, store, [key], "json")
    todo.write.mode("append").option("ignoreNullFields", "false").json(store)


def read_models(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.json(store)
