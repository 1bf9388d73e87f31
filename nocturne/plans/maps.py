"""Jobs that show on a map where the lights changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.grid import cell_id
from nocturne.operators import hotspots, outages
from nocturne.operators.spatial import map_vertices
from nocturne.plans.series import read_obs
from nocturne.plans.spatial import cells_in_mask, read_polygons, urban_radiance_trend
from nocturne.session import scratch_path
from nocturne.sources.geojson import read_geojson, write_geojson

YEARS = (2017, 2018)
DECIMALS = 7


def light_change_map(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """A GeoJSON map of all counties with the light of their built-up cells in two years.

    Writes one file per state (the first two digits of the code) under ``out_root``, a new folder under the shared
    checkpoint folder by default, and returns what the files hold. Counties without observed built-up cells keep their shape.
    """
    path = out_root or scratch_path(spark, "light_map")
    pieces = F.array_sort(F.collect_list(F.struct("feature_id", "geom")))
    shapes = read_polygons(spark, tables_dir).groupBy("region_code").agg(
        F.flatten(F.transform(pieces, lambda piece: piece["geom"])).alias("geom"))
    rounded = map_vertices(F.col("geom"), lambda p: F.struct(*[F.round(p[c], DECIMALS).alias(c) for c in ("x", "y")]))
    names = [f"light_{year}" for year in YEARS]
    light = urban_radiance_trend(spark, tables_dir).groupBy("region_code").agg(
        *[F.avg(F.when(F.year("date") == year, F.col("mean_value"))).alias(name) for name, year in zip(names, YEARS)])
    old, new = (F.col(name) for name in names)
    features = shapes.join(light, "region_code", "left").select(
        F.left("region_code", F.lit(2)).alias("state_code"), "region_code", rounded.alias("geom"), *names,
        F.when(old != 0, new / old).alias("ratio"))
    write_geojson(features, path, "state_code", "region_code")
    read = read_geojson(spark, path, f"region_code string, {names[0]} double, {names[1]} double, ratio double")
    return read.select("region_code", "geom", *names, "ratio")


def decline_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built-up cells with their change of light over a year and a score of how such changes cluster around them."""
    obs = read_obs(spark, tables_dir)
    changes = hotspots.light_ratio(obs, *YEARS).join(cells_in_mask(spark, tables_dir), ["gx", "gy"], "left_semi")
    path = scratch_path(spark, "light_ratio")
    changes.write.parquet(path)
    scored = hotspots.hotspots(spark.read.parquet(path))
    return scored.select(cell_id("gx", "gy").alias("xy_id"), "*")


def outage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where built-up cells lost more than half their usual light together, and how much."""
    dark = outages.dark_cell_days(read_obs(spark, tables_dir), cells_in_mask(spark, tables_dir))
    path = scratch_path(spark, "dark_cell_days")
    dark.write.parquet(path)
    return outages.outages(spark.read.parquet(path))
