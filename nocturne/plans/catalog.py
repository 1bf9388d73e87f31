"""Granule-listing jobs: parse names, choose bands and versions, prune tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from nocturne.functions.dates import base_name, day_key as day_key_col, day_key_date, granule_date as date_col
from nocturne.sources import catalog as cat
from nocturne.sources.tables import read_table

# The two tiles the study's county extraction started from.
STUDY_TILES = ("h09v06", "h10v06")


def _granules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "granules")


def granule_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition date of every listed path, NULL without a valid token."""
    g = _granules(spark, tables_dir).select("path")
    return g.select("path", date_col(base_name("path")).alias("date"))


def tile_hv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile numbers of every listed path, from the name or the metadata."""
    g = _granules(spark, tables_dir).select("path", "meta")
    hv = cat.tile_hv("path", "meta")
    return g.select("path", hv["h"].alias("h"), hv["v"].alias("v"))


def day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dYYYYDDD key of every listed path and the date it parses back to."""
    g = _granules(spark, tables_dir).select("path")
    key = day_key_col(base_name("path"))
    return g.select("path", key.alias("day_key")).withColumn("date", day_key_date("day_key"))


def granule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable granules with tile, date and version."""
    return cat.granule_catalog(_granules(spark, tables_dir).select("path", "meta"))


def filter_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable granules of the study tiles."""
    c = cat.granule_catalog(_granules(spark, tables_dir).select("path", "meta"))
    return cat.filter_tiles(c, STUDY_TILES).select("path", "tile_id", "date")


def one_granule_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One granule per tile and day: the smallest path."""
    c = cat.granule_catalog(_granules(spark, tables_dir).select("path", "meta"))
    return cat.one_granule_per_day(c)


def select_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four bands of each complete granule."""
    return cat.select_bands(_granules(spark, tables_dir).select("path", "subdatasets"))




def tile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tile's bounding box in degrees from its h and v numbers."""
    from nocturne.functions.grid import tile_bounds as bounds

    tiles = read_table(spark, tables_dir, "tiles").select("tile_id", "h", "v")
    b = bounds("h", "v")
    return tiles.select("tile_id", b["west"].alias("west"), b["south"].alias("south"),
                        b["east"].alias("east"), b["north"].alias("north"))
