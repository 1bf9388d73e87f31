"""Decline-detection jobs: fit every cleaned cell series and select change points.

The fits are computed once per run. Jobs that write results commit the fits
to the shared folder first and derive trends, change points and model records
from that committed table, so a lost executor or a restart never produces a
change point without its trend, and the writers cut the lineage there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.grid import cell_id
from nocturne.operators import changepoints as cp
from nocturne.operators import incidents as inc_ops
from nocturne.operators.observations import masked_series
from nocturne.operators.series import observed_axis, series_mean
from nocturne.plans.series import clean_cells, read_obs
from nocturne.plans.spatial import membership, urban_membership
from nocturne.session import scratch_path
from nocturne.sinks import models as model_sinks
from nocturne.sources import inputs
from nocturne.sources.catalog import failed_granules
from nocturne.sources.tables import read_table

CELL = ["gx", "gy"]


def fits(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Fits of every lit, cleaned cell series (errors kept as rows)."""
    return cp.decompose_series(clean_cells(read_obs(spark, tables_dir)), keys=CELL, **params)


def committed_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits written once to the shared folder and read back."""
    path = scratch_path(spark, "fits")
    fits(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _with_id(df: DataFrame) -> DataFrame:
    return df.select(cell_id("gx", "gy").alias("xy_id"), "*")


def decompose_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, slope, fitted values, change probability, candidates and metrics per series."""
    return _with_id(fits(spark, tables_dir))


def locate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' candidates as positions, dates and probabilities."""
    return _with_id(cp.locate_candidates(fits(spark, tables_dir), CELL))


def detect_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where a cell's night-light trend turns downward, with their probability."""
    return _with_id(cp.detect_declines(fits(spark, tables_dir), CELL))


def urban_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declines of every built-up cell in the requested counties: where, when, how probable.

    Only the cells asked for are fitted, on the date axis of all observations, so each
    cell's declines are those that ``detect_declines`` gives. Their list is written first,
    as it both selects the observations and names the counties.
    """
    wanted = inputs.read_region_requests(read_table(spark, tables_dir, "county_requests"))
    path = scratch_path(spark, "urban_cells")
    urban_membership(spark, tables_dir).join(wanted, "region_code", "left_semi").write.parquet(path)
    cells = spark.read.parquet(path)
    obs = read_obs(spark, tables_dir)
    series = clean_cells(obs.join(cells, CELL, "left_semi"), axis=observed_axis(obs))
    kept = cp.detect_declines(cp.decompose_series(series, keys=CELL), CELL)
    return kept.join(cells, CELL).select("region_code", cell_id("gx", "gy").alias("xy_id"), "cp_date", "cp_prob")


def incident_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated incident with the declines found within a week of it in its county.

    This checks the detector against the disaster record: incidents that cut
    power (hurricanes above all) should show declines near their begin date,
    while the same incidents moved by weeks should not.
    """
    kept = cp.detect_declines(fits(spark, tables_dir), CELL)
    incidents = inputs.read_incidents(read_table(spark, tables_dir, "incidents"))
    return inc_ops.incident_declines(incidents, kept, membership(spark, tables_dir))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per series with its kept change points and fit metrics."""
    f = committed_fits(spark, tables_dir)
    summary = cp.model_summary(f, cp.detect_declines(f, CELL), CELL)
    return summary.select(cell_id("gx", "gy").alias("id"), *[c for c in summary.columns if c not in CELL])


def split_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: series that cannot be fitted and granules that cannot be decoded.

    Series: observed cells without a single valid value, found by counting, and lit cells
    whose fit fails; dim cells are never fitted. Granules: listed ``.h5`` files without a
    usable date and tile, or without all four bands.
    """
    counted = series_mean(masked_series(read_obs(spark, tables_dir), keep=()))
    empty = counted.where("n_valid = 0").select(*CELL, F.lit("series has no values").alias("error"))
    _, failed = cp.split_failures(fits(spark, tables_dir))
    series = empty.unionByName(failed.select(*CELL, "error")).select(
        F.lit("series").alias("kind"), cell_id("gx", "gy").alias("key"), "error")
    granules = failed_granules(read_table(spark, tables_dir, "granules")).select(
        F.lit("granule").alias("kind"), F.col("path").alias("key"), "error")
    return series.unionByName(granules)


def write_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one trend row per series and position to a trend store; read it back."""
    store = scratch_path(spark, "trends")
    f = committed_fits(spark, tables_dir)
    model_sinks.write_trends(_with_id(f), store, keys=["xy_id"])
    return spark.read.parquet(store)


def write_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one row per kept change point to a change-point store; read it back."""
    store = scratch_path(spark, "change_points")
    f = committed_fits(spark, tables_dir)
    kept = _with_id(cp.detect_declines(f, CELL))
    model_sinks.write_change_points(kept, store)
    return model_sinks.read_change_points(spark, store)


def write_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one JSON record per series to a model store; read it back."""
    store = scratch_path(spark, "models")
    f = committed_fits(spark, tables_dir)
    summary = cp.model_summary(f, cp.detect_declines(f, CELL), CELL)
    records = summary.select(cell_id("gx", "gy").alias("id"), *[c for c in summary.columns if c not in CELL])
    model_sinks.write_models(records, store)
    return model_sinks.read_models(spark, store)
