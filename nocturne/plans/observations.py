"""Per-observation jobs over ``pixel_obs``: masks, scaling, flags, grid placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nocturne.functions.grid import cell_id as cell_id_col
from nocturne.operators import observations as obs_ops
from nocturne.sources.tables import read_table


def _obs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixel_obs").select(*cols)


def quality_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with ``dn`` blanked where it fails a test, and ``valid``."""
    obs = _obs(spark, tables_dir, "granule", "gx", "gy", "date", "dn", "quality_flag", "cloud_mask", "snow_flag")
    return obs_ops.quality_mask(obs).select("granule", "gx", "gy", "date", "dn", "valid")


def scale_radiance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's radiance (count x 0.1) when valid, else NULL."""
    obs = _obs(spark, tables_dir, "granule", "gx", "gy", "date", "dn", "quality_flag", "cloud_mask", "snow_flag")
    return obs_ops.scale_radiance(obs).select("granule", "gx", "gy", "date", "value")


def cloud_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence level and row count of each distinct cloud-mask value."""
    return obs_ops.cloud_confidence_levels(_obs(spark, tables_dir, "cloud_mask"))


def georeference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre, bounds and tile of each observed cell."""
    return obs_ops.georeference(obs_ops.distinct_cells(_obs(spark, tables_dir, "gx", "gy")))


def cell_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The centre-coordinate id of each observed cell."""
    cells = obs_ops.distinct_cells(_obs(spark, tables_dir, "gx", "gy"))
    return cells.select("gx", "gy", cell_id_col("gx", "gy").alias("xy_id"))


def zonal_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid radiance per cell and day over all granule versions."""
    obs = _obs(spark, tables_dir, "granule", "gx", "gy", "date", "dn", "quality_flag", "cloud_mask", "snow_flag")
    return obs_ops.zonal_mean(obs)


def observation_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile and day: observations and the reasons they were masked."""
    obs = _obs(spark, tables_dir, "tile_id", "date", "granule", "dn", "quality_flag", "cloud_mask", "snow_flag")
    return obs_ops.observation_quality_report(obs)


def monthly_composites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One radiance per cell and month, free of clouds and snow, beside that of a year before."""
    obs = _obs(spark, tables_dir, "granule", "gx", "gy", "date", "dn", "quality_flag", "cloud_mask", "snow_flag")
    return obs_ops.monthly_composites(obs)
