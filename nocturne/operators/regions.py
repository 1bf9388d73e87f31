"""Work lists over county codes: matched, unmatched, pending, summary, windows.

These tables hold one row per county or per request, so they stay small at
any data size; Spark broadcasts them in joins by its size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions.codes import CODE_STRIP, normalize_region_code
from nocturne.operators.series import axis_column


def region_codes(counties: DataFrame, chars: str = CODE_STRIP) -> DataFrame:
    """Distinct normalised codes of features that have a shape."""
    return (
        counties.where(F.col("geom").isNotNull())
        .select(normalize_region_code("region_code", chars).alias("region_code"))
        .where(F.col("region_code").isNotNull())
        .distinct()
    )


def request_codes(requests: DataFrame, chars: str = CODE_STRIP) -> DataFrame:
    return (
        requests.select(normalize_region_code("county_code", chars).alias("region_code"))
        .where(F.col("region_code").isNotNull())
        .distinct()
    )


def matched_regions(requested: DataFrame, regions: DataFrame) -> DataFrame:
    """Requested codes that have a boundary feature."""
    return requested.select("region_code").intersect(regions.select("region_code"))


def unmatched_regions(requested: DataFrame, regions: DataFrame) -> DataFrame:
    """Requested codes that have none."""
    return requested.select("region_code").subtract(regions.select("region_code"))


def pending(work: DataFrame, done: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Work not yet done: an anti join on ``keys``, for resuming a stopped run."""
    return work.join(done.select(*keys).distinct(), list(keys), "left_anti")


def select_regions(counties: DataFrame, requested: DataFrame, chars: str) -> DataFrame:
    """Every feature (null shapes included) whose normalised code is requested."""
    feats = counties.withColumn("region_code", normalize_region_code("region_code", chars))
    return feats.join(requested.select("region_code").distinct(), "region_code", "left_semi")


def run_summary(requested: DataFrame, regions: DataFrame, completed: DataFrame) -> DataFrame:
    """One row of counts for a run: requested, matched, unmatched, completed, remaining.

    *Completed* is every distinct ledger code, requested or not.
    """
    req = requested.select("region_code").distinct().withColumn("_req", F.lit(True))
    reg = regions.select("region_code").distinct().withColumn("_reg", F.lit(True))
    done = completed.select("region_code").distinct().withColumn("_done", F.lit(True))
    flags = req.join(reg, "region_code", "full").join(done, "region_code", "full")
    is_req = F.coalesce(F.col("_req"), F.lit(False))
    is_reg = F.coalesce(F.col("_reg"), F.lit(False))
    is_done = F.coalesce(F.col("_done"), F.lit(False))
    return flags.agg(
        F.count_if(is_req).alias("n_requested"),
        F.count_if(is_req & is_reg).alias("n_matched"),
        F.count_if(is_req & ~is_reg).alias("n_unmatched"),
        F.count_if(is_done).alias("n_completed"),
        F.count_if(is_req & is_reg & ~is_done).alias("n_remaining"),
    )


def collect_windows(windows: DataFrame) -> DataFrame:
    """Each code's windows with both dates, sorted by start then end; overlaps kept."""
    ok = windows.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return ok.groupBy("region_code").agg(
        F.sort_array(F.collect_list(F.struct("start_date", "end_date"))).alias("windows")
    )


def in_any_window(date: Column, windows: Column) -> Column:
    """True when ``date`` lies in a closed window of the list; NULL list means no windows."""
    inside = F.exists(windows, lambda w: (w["start_date"] <= date) & (date <= w["end_date"]))
    return windows.isNull() | inside


def within_windows(regions: DataFrame, windows: DataFrame, axis: Column | Sequence) -> DataFrame:
    """Pair each region with the axis dates it should extract.

    A region with windows keeps dates inside any of them (a reversed window
    keeps nothing); a region with none keeps every date. The axis is one
    array of days, filtered per region row, so no cross product is planned.
    """
    per_region = regions.select("region_code").distinct().join(collect_windows(windows), "region_code", "left")
    per_region = per_region.withColumn("_axis", axis_column(axis))
    kept = F.filter("_axis", lambda d: in_any_window(d, F.col("windows")))
    return per_region.select("region_code", F.explode(kept).alias("date"))


def regions_missing_data(failures: DataFrame, region_tiles: DataFrame, windows: DataFrame) -> DataFrame:
    """Codes of the regions that need a tile-day which could not be read.

    ``failures`` has tile_id and date, ``region_tiles`` pairs codes with the tiles they overlap. A
    failure outside a region's windows does not concern it.
    """
    needed = (failures.select("tile_id", "date").distinct().join(region_tiles, "tile_id")
              .join(collect_windows(windows), "region_code", "left"))
    return needed.where(in_any_window(F.col("date"), F.col("windows"))).select("region_code").distinct()
