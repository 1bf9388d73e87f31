"""Per-observation operators on decoded pixels (``pixel_obs``).

The large table is keyed by cell ``(gx, gy)`` and day. Everything that later
works per cell series hashes the rows by ``(gx, gy)`` once; the per-day
de-duplication, the per-cell statistics and the series windows all reuse
that partitioning, so a cell-series job costs a single shuffle of the raw
rows. A cell holds at most two rows per day, so no cell key can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.functions.grid import (
    FILL_DN,
    RADIANCE_SCALE,
    cell_center_lat,
    cell_center_lon,
    cell_id,
    cell_tile_id,
    cloud_confidence,
    grid_lat,
    grid_lon,
    is_valid_observation,
    radiance,
)
from nocturne.session import data_width

CELL = ("gx", "gy")
FLAG_COLUMNS = ("dn", "quality_flag", "cloud_mask", "snow_flag")
# Bytes of input files for each partition whose rows are sorted with their granule paths. The paths compress
# well in files, but each sorted row holds its own in full.
PATH_PARTITION_BYTES = 4 << 20


def valid_flag(max_cloud: int = 1, fill_value: int | None = FILL_DN) -> Column:
    return is_valid_observation("dn", "quality_flag", "cloud_mask", "snow_flag", max_cloud, fill_value)


def quality_mask(obs: DataFrame, max_cloud: int = 1, fill_value: int | None = FILL_DN) -> DataFrame:
    """Blank ``dn`` where the observation fails the quality, cloud, snow or fill
    test and add ``valid``. One output row per input row."""
    ok = valid_flag(max_cloud, fill_value)
    return obs.withColumn("valid", ok).withColumn("dn", F.when(F.col("valid"), F.col("dn")))


def scale_radiance(obs: DataFrame, factor: float = RADIANCE_SCALE, max_cloud: int = 1,
                   fill_value: int | None = FILL_DN) -> DataFrame:
    """``value`` = radiance of valid observations, NULL otherwise; scaled once."""
    return obs.withColumn("value", F.when(valid_flag(max_cloud, fill_value), radiance("dn", factor)))


def by_cell(df: DataFrame, partition_bytes: int | None = None) -> DataFrame:
    """Hash rows by cell so that per-day and per-series steps share one shuffle.

    The width is explicit: the steps after it (windows, model fits) cost far
    more per row than the shuffle moves, so it must not be merged by size. It grows
    with the input, so that those steps sort in memory; see ``data_width``.
    """
    return df.repartition(data_width(df, partition_bytes), *CELL)


def first_version(obs: DataFrame, keep=("tile_id",) + FLAG_COLUMNS, partition: bool = True) -> DataFrame:
    """One row per ``(gx, gy, date)``: the row of the smallest granule path.

    Rows of one granule and cell are copies, so the minimum of a struct that
    leads with the path is exactly that row. The aggregate runs map-side first,
    dropping exact repeats before the shuffle completes.
    """
    cols = ["granule", *[c for c in keep if c != "granule"]]
    src = obs.select(*CELL, "date", *cols)
    if partition:
        src = by_cell(src)
    return (
        src.groupBy(*CELL, "date")
        .agg(F.min(F.struct(*cols)).alias("_r"))
        .select(*CELL, "date", *[F.col("_r")[c].alias(c) for c in cols])
    )


def masked_series(obs: DataFrame, factor: float = RADIANCE_SCALE, partition: bool = True,
                  keep=("tile_id",)) -> DataFrame:
    """Cell-day radiance: the smallest granule per cell and day, masked and scaled.

    Columns: gx, gy, date, granule, value and any of ``keep``.
    """
    one = first_version(obs, keep=tuple(keep) + FLAG_COLUMNS, partition=partition)
    return scale_radiance(one, factor).select(*CELL, "date", "granule", *keep, "value")


def with_version(obs: DataFrame) -> DataFrame:
    """Replace ``granule`` by ``version``: its rank among the granule paths of the same date.

    Ranks order a cell's rows of one day as the paths do, but are small and of fixed size, so that
    later steps neither shuffle nor sort the paths. The list of granules is broadcast; it has one
    row per file of the archive, however many pixels those hold.
    """
    ranks = obs.select("date", "granule").distinct().select(
        F.col("date").alias("_date"), F.col("granule").alias("_granule"),
        F.row_number().over(Window.partitionBy("date").orderBy("granule")).alias("version"))
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("granule").eqNullSafe(F.col("_granule"))
    return obs.join(F.broadcast(ranks), same).drop("_date", "_granule", "granule")


def daily_radiance(obs: DataFrame, factor: float = RADIANCE_SCALE) -> DataFrame:
    """``gx``, ``gy``, ``date`` and ``value`` of ``masked_series``, for jobs that need no more of each row.

    Version, count and mask are packed into one number, so that the smallest one is the row of the
    smallest granule path, and the days are aggregated by hashing instead of sorting.
    """
    count = F.coalesce(F.col("dn").cast("long") + (1 << 31) + 1, F.lit(0))
    packed = F.col("version").cast("long") * (1 << 34) + count * 2 + F.when(valid_flag(), 0).otherwise(1)
    rows = by_cell(with_version(obs.select(*CELL, "date", "granule", *FLAG_COLUMNS)).select(
        *CELL, "date", packed.alias("_row")))
    first = rows.groupBy(*CELL, "date").agg(F.min("_row").alias("_row"))
    dn = F.floor(F.col("_row") % (1 << 34) / 2) - (1 << 31) - 1
    return first.select(*CELL, "date", F.when(F.col("_row") % 2 == 0, radiance(dn, factor)).alias("value"))


def zonal_mean(obs: DataFrame, factor: float = RADIANCE_SCALE) -> DataFrame:
    """Mean valid radiance per cell and day over all granule versions.

    Zones are single cells. Exact repeats count once; ``n_obs`` is the number
    of distinct valid rows used and ``value`` is NULL when none passes.
    """
    rows = with_version(obs.select(*CELL, "date", "granule", *FLAG_COLUMNS)).select(
        *CELL, "date", "version", F.when(valid_flag(), F.col("dn")).alias("dn"))
    once = by_cell(rows).dropDuplicates([*CELL, "date", "version"])
    return once.groupBy(*CELL, "date").agg(
        F.avg(radiance("dn", factor)).alias("value"),
        F.count("dn").alias("n_obs"),
    )


def monthly_composites(obs: DataFrame) -> DataFrame:
    """Median valid radiance per cell and calendar month, beside that of the same month a year before.

    A month in which a cell was observed but never valid has a null ``radiance``.
    """
    series = masked_series(obs, keep=())
    months = series.groupBy(*CELL, F.trunc("date", "month").alias("month")).agg(
        F.count("value").alias("n_days"), F.median("value").alias("radiance"))
    # Months of a cell lie in one partition already. The range looks back exactly twelve of them.
    number = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy(*CELL).orderBy(number).rangeBetween(-12, -12)
    return months.select(*CELL, cell_id("gx", "gy").alias("xy_id"), "month", "n_days", "radiance",
                         F.max("radiance").over(year_ago).alias("year_before"))


def observation_quality_report(obs: DataFrame) -> DataFrame:
    """Per tile and day: rows, valid rows, the reasons rows were masked, granules."""
    conf = cloud_confidence("cloud_mask")
    return obs.groupBy("tile_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid_flag()).alias("n_valid"),
        F.count_if(F.col("quality_flag") != 0).alias("n_bad_quality"),
        F.count_if(conf >= 2).alias("n_cloudy"),
        F.count_if(F.col("snow_flag") != 0).alias("n_snow"),
        F.count_if(F.col("dn") == FILL_DN).alias("n_fill"),
        F.count_distinct("granule").alias("n_granules"),
    )


def cloud_confidence_levels(obs: DataFrame) -> DataFrame:
    """Confidence level and row count of every distinct cloud-mask value."""
    return (
        obs.groupBy("cloud_mask")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("cloud_mask", cloud_confidence("cloud_mask").alias("confidence"), "n_rows")
    )


def distinct_cells(obs: DataFrame) -> DataFrame:
    return obs.select(*CELL).distinct()


def georeference(cells: DataFrame) -> DataFrame:
    """Centre, bounds and tile of each cell."""
    west = grid_lon("gx")
    north = grid_lat("gy")
    step = 1.0 / 240.0
    return cells.select(
        *CELL,
        cell_center_lon("gx").alias("lon"),
        cell_center_lat("gy").alias("lat"),
        west.alias("west"),
        (north - step).alias("south"),
        (west + step).alias("east"),
        north.alias("north"),
        cell_tile_id().alias("tile_id"),
    )


def with_cell_id(df: DataFrame) -> DataFrame:
    return df.withColumn("xy_id", cell_id("gx", "gy"))
