"""The granule archive listing: parse, prune and choose granules before decoding.

All of this runs on the listing (one row per file), never on pixels, so pruned
granules are never opened. Listings of real archives come from
``list_granule_files`` (Spark's ``binaryFile`` source, reading paths only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.dates import base_name, granule_date
from nocturne.functions.grid import tile_id

TILE_TOKEN = r"(?i)h(\d{2})v(\d{2})"

# Keywords that identify the four bands a granule must hold.
BAND_KEYWORDS = {
    "radiance_band": "DNB_BRDF-Corrected_NTL",
    "quality_band": "Mandatory_Quality_Flag",
    "cloud_band": "QF_Cloud_Mask",
    "snow_band": "Snow_Flag",
}


def list_granule_files(spark: SparkSession, root: str, glob: str = "*.h5") -> DataFrame:
    """Granule files under ``root``, recursively; only paths and sizes are read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def tile_hv(path: Column | str = "path", meta: Column | str | None = "meta") -> Column:
    """Struct of ``h`` and ``v``: the first ``hNNvNN`` token of the file name in any
    case, else ``HorizontalTileNumber`` and ``VerticalTileNumber`` of the metadata."""
    name = base_name(path)
    has = name.rlike(TILE_TOKEN)
    h = F.regexp_extract(name, TILE_TOKEN, 1).cast("int")
    v = F.regexp_extract(name, TILE_TOKEN, 2).cast("int")
    if meta is not None:
        m = F.col(meta) if isinstance(meta, str) else meta
        mh = F.try_element_at(m, F.lit("HorizontalTileNumber")).try_cast("int")
        mv = F.try_element_at(m, F.lit("VerticalTileNumber")).try_cast("int")
        h = F.when(has, h).otherwise(mh)
        v = F.when(has, v).otherwise(mv)
    else:
        h = F.when(has, h)
        v = F.when(has, v)
    return F.struct(h.alias("h"), v.alias("v"))


def granule_version(path: Column | str = "path") -> Column:
    """Three digits after the tile token, else after the date token."""
    name = base_name(path)
    after_tile = F.regexp_extract(name, r"(?i)h\d{2}v\d{2}\.(\d{3})", 1)
    after_date = F.regexp_extract(name, r"\.A\d{7}\.(\d{3})", 1)
    return F.when(after_tile != "", after_tile).when(after_date != "", after_date)


def granule_catalog(granules: DataFrame) -> DataFrame:
    """Usable granules: ``.h5`` files with a valid day and a tile from name or metadata.

    Columns: path, tile_id, h, v, date, version.
    """
    hv = tile_hv("path", "meta")
    parsed = granules.where(F.col("path").endswith(".h5")).select(
        "path",
        hv["h"].alias("h"),
        hv["v"].alias("v"),
        granule_date(base_name("path")).alias("date"),
        granule_version("path").alias("version"),
    )
    kept = parsed.where(F.col("date").isNotNull() & F.col("h").isNotNull() & F.col("v").isNotNull())
    return kept.select("path", tile_id("h", "v").alias("tile_id"), "h", "v", "date", "version")


def filter_tiles(catalog: DataFrame, tile_ids: Sequence[str]) -> DataFrame:
    """Granules of the wanted tiles; the list is a small literal set."""
    return catalog.where(F.col("tile_id").isin(list(tile_ids)))


def one_granule_per_day(catalog: DataFrame) -> DataFrame:
    """The smallest path per tile and day when several versions exist."""
    return catalog.groupBy("tile_id", "date").agg(F.min("path").alias("path"))


def select_bands(granules: DataFrame, keywords: dict[str, str] | None = None) -> DataFrame:
    """Per granule, the first band whose name followed by its description contains
    each keyword, ignoring case; granules missing any band are left out.

    Works row-locally on the band list with higher-order functions, so no
    shuffle is needed and the catalog never leaves the executors.
    """
    keywords = keywords or BAND_KEYWORDS
    bands = F.col("subdatasets")
    picks = []
    def mentions(kw: str):
        return lambda b: F.lower(F.concat(b["name"], b["description"])).contains(kw.lower())

    for out, kw in keywords.items():
        hit = F.filter(bands, mentions(kw))
        picks.append(F.try_element_at(hit, F.lit(1))["name"].alias(out))
    chosen = granules.select("path", *picks)
    complete = F.lit(True)
    for c in keywords:
        complete = complete & F.col(c).isNotNull()
    return chosen.where(complete)


def failed_granules(granules: DataFrame) -> DataFrame:
    """Listed ``.h5`` granules that cannot be used, with the reason.

    A granule fails when neither its name nor its metadata gives a valid date
    and tile, or when one of the four bands is missing. The rest of the run
    goes on without them. Columns: path, error.
    """
    listed = granules.where(F.col("path").endswith(".h5"))
    usable = granule_catalog(listed.select("path", "meta")).select("path")
    complete = select_bands(listed.select("path", "subdatasets")).select("path")
    unparsed = listed.select("path").join(usable, "path", "left_anti").select(
        "path", F.lit("no valid date or tile in name or metadata").alias("error"))
    missing = usable.join(complete, "path", "left_anti").select(
        "path", F.lit("missing one of the four bands").alias("error"))
    return unparsed.unionByName(missing)
