"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "pixel_obs",
    "granules",
    "counties",
    "tiles",
    "builtup",
    "county_requests",
    "date_windows",
    "incidents",
    "done_log",
    "output_files",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; columns are pruned by the caller."""
    return spark.read.parquet(table_path(root, name))
