"""Cell-series jobs over ``pixel_obs``: masked, dense, lit, despiked, smoothed.

Each job reads only the columns it needs; the raw rows are hashed by cell once
and every later step (per-day version choice, per-cell statistics, windows)
runs on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nocturne.functions.grid import cell_id
from nocturne.operators.observations import daily_radiance
from nocturne.operators.series import (
    align_periods,
    despike_mad,
    drop_dim_series,
    observed_axis,
    series_mean,
    trailing_mean,
)
from nocturne.sources.tables import read_table

OBS_COLUMNS = ("granule", "tile_id", "gx", "gy", "date", "dn", "quality_flag", "cloud_mask", "snow_flag")


def read_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixel_obs").select(*OBS_COLUMNS)


def dense_series(obs: DataFrame, min_mean: float | None = None, axis=None) -> DataFrame:
    """Masked series on the observed axis; optionally only lit cells."""
    axis = observed_axis(obs) if axis is None else axis
    return align_periods(daily_radiance(obs), axis, min_mean=min_mean)


def clean_cells(obs: DataFrame, min_mean: float = 0.5, k: float = 5.0, window: int = 7,
                axis=None) -> DataFrame:
    """Lit cells, despiked and smoothed by the trailing mean, on the observed axis."""
    dense = dense_series(obs, min_mean=min_mean, axis=axis)
    return trailing_mean(despike_mad(dense, k=k), size=window)


def clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Despiked seven-day mean radiance of every lit cell on every observed date."""
    clean = clean_cells(read_obs(spark, tables_dir))
    return clean.select(cell_id().alias("xy_id"), "gx", "gy", "date", "value")


def align_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell on every observed date, NULL where the cell has no row."""
    dense = dense_series(read_obs(spark, tables_dir))
    return dense.select(cell_id().alias("xy_id"), "gx", "gy", "pos", "date", "value")


def series_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean radiance of each cell over its non-null values."""
    stats = series_mean(daily_radiance(read_obs(spark, tables_dir)))
    return stats.select(cell_id().alias("xy_id"), "gx", "gy", "mean_value", "n_valid", "n_dates")


def drop_dim_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense series of cells whose mean radiance is at least 0.5."""
    dense = drop_dim_series(dense_series(read_obs(spark, tables_dir)))
    return dense.select(cell_id().alias("xy_id"), "gx", "gy", "pos", "date", "value")


def despike_mad_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Despiked dense series of lit cells."""
    dense = despike_mad(dense_series(read_obs(spark, tables_dir), min_mean=0.5))
    return dense.select(cell_id().alias("xy_id"), "gx", "gy", "pos", "date", "value")


def trailing_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-position trailing mean of lit cells, without despiking."""
    dense = trailing_mean(dense_series(read_obs(spark, tables_dir), min_mean=0.5))
    return dense.select(cell_id().alias("xy_id"), "gx", "gy", "pos", "date", "value")


__all__ = [
    "align_periods_job",
    "clean_cells",
    "clean_series",
    "dense_series",
    "despike_mad_job",
    "drop_dim_series_job",
    "read_obs",
    "series_mean_job",
    "trailing_mean_job",
]
