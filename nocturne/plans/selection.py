"""Jobs that choose whole rows of the delivered tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nocturne.functions.grid import cell_id
from nocturne.operators import selection
from nocturne.plans.spatial import cells_in_mask
from nocturne.session import scratch_path
from nocturne.sources import ragged
from nocturne.sources.tables import read_table


def keep_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation of a built-up cell, unchanged."""
    obs = read_table(spark, tables_dir, "pixel_obs").select(cell_id("gx", "gy").alias("xy_id"), "*")
    return selection.keep_cells(obs, cells_in_mask(spark, tables_dir))


def first_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of every cell, from the smallest granule path of that day."""
    obs = read_table(spark, tables_dir, "pixel_obs")
    return selection.first_per_group(obs, ["gx", "gy"], [("date", False), ("granule", True)])


def read_csv_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of every delivered series line, with damaged lines marked."""
    return ragged.read_csv_tolerant(read_table(spark, tables_dir, "series_lines"))


def import_series_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """All delivered series files merged into one radiance series per cell.

    Writes three tables under ``out_root`` (a new folder under the shared checkpoint folder by
    default): ``lines``, every line as parsed; ``damaged``, path, line number and status of the
    lines that were left out; and ``series``, which is returned. Existing tables are not replaced.
    """
    root = out_root or scratch_path(spark, "series_files")
    lines = read_table(spark, tables_dir, "series_lines")
    ragged.read_csv_tolerant(lines).write.parquet(os.path.join(root, "lines"))
    parsed = spark.read.parquet(os.path.join(root, "lines"))
    damaged = parsed.where("status != 'ok' or xy_id is null").select("path", "line_no", "status")
    damaged.write.parquet(os.path.join(root, "damaged"))
    ragged.merge_series(parsed, lines).write.parquet(os.path.join(root, "series"))
    return spark.read.parquet(os.path.join(root, "series"))
