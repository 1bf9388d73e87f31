"""Jobs that place cells and counties: polygons, tiles, membership, built-up mask."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.grid import cell_id
from nocturne.operators import incidents as inc_ops
from nocturne.operators import spatial as geo
from nocturne.operators.observations import distinct_cells, masked_series
from nocturne.plans.series import read_obs
from nocturne.session import scratch_path
from nocturne.sinks import tables as sinks
from nocturne.sources import inputs
from nocturne.sources.tables import read_table


def _polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    counties = read_table(spark, tables_dir, "counties").select(
        "feature_id", "region_code", "state", "srid", "geom"
    )
    return geo.read_polygons(counties)


def read_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County features in degrees with normalised codes and extents."""
    return _polygons(spark, tables_dir)


def reproject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County features with Web Mercator shapes brought into degrees."""
    counties = read_table(spark, tables_dir, "counties").select("feature_id", "srid", "geom")
    return geo.reproject_features(counties).select("feature_id", "geom")


def region_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles each county overlaps with positive area."""
    tiles = read_table(spark, tables_dir, "tiles").select("tile_id", "h", "v")
    return geo.region_tiles(_polygons(spark, tables_dir), tiles)


def multi_tile_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties overlapping two or more tiles."""
    return geo.multi_tile_regions(region_tiles(spark, tables_dir))


def membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_code, gx, gy) for observed cells whose centre lies in the county."""
    cells = distinct_cells(read_obs(spark, tables_dir))
    return geo.clip_to_regions(cells, _polygons(spark, tables_dir))


def clip_to_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed cells assigned to the counties that contain their centres."""
    return membership(spark, tables_dir)


def cells_in_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed cells whose square touches or overlaps a built-up polygon."""
    cells = distinct_cells(read_obs(spark, tables_dir))
    mask = read_table(spark, tables_dir, "builtup").select("geom")
    return geo.cells_in_mask(cells, mask).select("gx", "gy", cell_id("gx", "gy").alias("xy_id"))


def build_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county's extent covered with indexed cells."""
    return geo.build_grid(_polygons(spark, tables_dir))


def urban_series(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Masked radiance series of cells touching a built-up polygon, also filed per county.

    The urban cell set is small next to the observations and keyed by cell, so
    the semi join runs on the observations' cell partitioning. The cell series
    is committed once to the shared checkpoint folder; from that table each county's
    urban cells are filed under ``by_region/state=../region_code=..`` in ``out_root``
    (a new folder there by default), skipping counties filed by an earlier run. Returns the committed cell series.
    """
    obs = read_obs(spark, tables_dir)
    urban = geo.cells_in_mask(distinct_cells(obs), read_table(spark, tables_dir, "builtup").select("geom"))
    series = masked_series(obs, keep=())
    kept = series.join(urban, ["gx", "gy"], "left_semi")
    root = out_root or scratch_path(spark, "urban")
    cells_path = scratch_path(spark, "urban_cells")
    kept.select(cell_id("gx", "gy").alias("xy_id"), "gx", "gy", "date", "value") \
        .write.parquet(cells_path)
    stored = spark.read.parquet(cells_path)
    polygons = _polygons(spark, tables_dir)
    members = geo.clip_to_regions(stored.select("gx", "gy").distinct(), polygons)
    states = polygons.select("state", "region_code").distinct()
    per_region = stored.join(members, ["gx", "gy"]).join(states, "region_code")
    sinks.write_by_region(per_region, os.path.join(root, "by_region"))
    return stored


def daily_radiance(series: DataFrame, members: DataFrame) -> DataFrame:
    """Mean valid radiance per county and day over member cells observed that day."""
    joined = series.join(members, ["gx", "gy"])
    return joined.groupBy("region_code", "date").agg(
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count("value").alias("n_valid"),
    )


def county_daily_radiance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid radiance per county and day."""
    obs = read_obs(spark, tables_dir)
    members = geo.clip_to_regions(distinct_cells(obs), _polygons(spark, tables_dir))
    return daily_radiance(masked_series(obs, keep=()), members)


def incident_radiance_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County radiance in the week before and the week after each dated incident."""
    daily = county_daily_radiance(spark, tables_dir)
    incidents = inputs.read_incidents(read_table(spark, tables_dir, "incidents"))
    out = inc_ops.incident_radiance_change(incidents, daily)
    return out.select("incident_id", "region_code", "date", "before", "after", "ratio")


def place_urban(cells: DataFrame, tables_dir: str) -> DataFrame:
    """(region_code, gx, gy) for the built-up ones of ``cells``."""
    spark = cells.sparkSession
    urban = geo.cells_in_mask(cells, read_table(spark, tables_dir, "builtup").select("geom"))
    return geo.clip_to_regions(urban.select("gx", "gy").distinct(), _polygons(spark, tables_dir))


def urban_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_code, gx, gy) for the built-up cells among those of ``membership``."""
    return place_urban(distinct_cells(read_obs(spark, tables_dir)), tables_dir)


def urban_radiance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid radiance per county and day over the county's built-up cells."""
    series = masked_series(read_obs(spark, tables_dir), keep=())
    return daily_radiance(series, urban_membership(spark, tables_dir))


def disaster_light_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily radiance of each county's built-up cells with the days since and until its incidents."""
    incidents = inputs.read_incidents(read_table(spark, tables_dir, "incidents"))
    return inc_ops.disaster_light_panel(urban_radiance_trend(spark, tables_dir), incidents)


def incident_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each incident the county's built-up cells were as bright as the week before."""
    incidents = inputs.read_incidents(read_table(spark, tables_dir, "incidents"))
    return inc_ops.incident_recovery(incidents, urban_radiance_trend(spark, tables_dir))


def disaster_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the light of built-up cells changes around each type of disaster, beside counties spared at the time."""
    path = scratch_path(spark, "urban_radiance")
    urban_radiance_trend(spark, tables_dir).select("region_code", "date", "mean_value").write.parquet(path)
    incidents = inputs.read_incidents(read_table(spark, tables_dir, "incidents"))
    return inc_ops.disaster_effect(incidents, spark.read.parquet(path))
