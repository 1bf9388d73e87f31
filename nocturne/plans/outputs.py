"""Run-control jobs: extraction, pixel store, output folders, ledgers, reprocessing."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.codes import CODE_STRIP, normalize_region_code
from nocturne.functions.grid import cell_id, cell_tile_id
from nocturne.operators import outputs as out_ops
from nocturne.operators import regions as reg_ops
from nocturne.operators import spatial as geo
from nocturne.operators.observations import distinct_cells, masked_series
from nocturne.plans.series import read_obs
from nocturne.plans.spatial import multi_tile_regions
from nocturne.session import remove_scratch, scratch_path
from nocturne.sinks import tables as sinks
from nocturne.sinks.common import read_if_exists
from nocturne.sources import inputs
from nocturne.sources.catalog import failed_granules, granule_catalog, select_bands
from nocturne.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _found(spark, tables_dir) -> DataFrame:
    return out_ops.discover_outputs(_t(spark, tables_dir, "output_files").select("path"))


def _ledger_lines(spark, tables_dir) -> DataFrame:
    """Every progress-file line with its cleaned code (blank lines pad to '00000')."""
    return _t(spark, tables_dir, "done_log").select(
        "state", "line_no", normalize_region_code("line", CODE_STRIP, keep_empty=True).alias("region_code")
    )


def discover_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County files in the per-state output folders."""
    return _found(spark, tables_dir).select("path", "state", "file_name", "region_code")


def pair_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county grid file paired with its series table."""
    return out_ops.pair_outputs(_found(spark, tables_dir)).select("state", "region_code", "grid_path", "table_path")


def _invalidation(spark, tables_dir):
    codes = multi_tile_regions(spark, tables_dir)
    return out_ops.invalidate_regions(_ledger_lines(spark, tables_dir), _found(spark, tables_dir), codes)


def invalidate_regions(spark: SparkSession, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """The ledger after removing multi-tile counties from every state.

    What was removed, and from where, is written to ``audit_path`` (a new folder
    under the shared checkpoint folder by default).
    """
    survivors, _, audit = _invalidation(spark, tables_dir)
    audit.write.parquet(audit_path or scratch_path(spark, "invalidation-audit"))
    return survivors.select("state", "line_no", "region_code")


def plan_reprocessing(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Per state, the multi-tile counties to remove from its ledger and outputs.

    Writes under ``out_root`` (a new folder under the shared checkpoint folder
    by default): ``ledger`` (each state's progress lines without those
    counties, one folder per state), ``outputs_kept`` and ``outputs_to_delete``
    (the output files that stay and those to delete; files named by a listing
    are the caller's to delete), ``audit``, and the sorted key lists under
    ``lists``. Returns the audit as written. An earlier plan is not replaced:
    each needs an ``out_root`` of its own.
    """
    root = out_root or scratch_path(spark, "reprocessing")
    codes = multi_tile_regions(spark, tables_dir).select("region_code").distinct()
    found = _found(spark, tables_dir)
    survivors, kept_outputs, audit = out_ops.invalidate_regions(_ledger_lines(spark, tables_dir), found, codes)
    audit.write.parquet(os.path.join(root, "audit"))
    written = spark.read.parquet(os.path.join(root, "audit"))
    survivors.write.partitionBy("state").parquet(os.path.join(root, "ledger"))
    kept_outputs.select("state", "region_code", "path").write.parquet(
        os.path.join(root, "outputs_kept"))
    found.join(codes, "region_code", "left_semi").select("state", "region_code", "path") \
        .write.parquet(os.path.join(root, "outputs_to_delete"))
    sinks.write_key_list(sinks.key_lists(written), os.path.join(root, "lists"))
    return written


def write_key_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted lists of the counties to reprocess, written as text and read back."""
    lists = sinks.key_lists(plan_reprocessing(spark, tables_dir))
    root = scratch_path(spark, "key_lists")
    sinks.write_key_list(lists, root)
    back = [
        spark.read.text(os.path.join(root, kind)).select(F.lit(kind).alias("kind"), F.col("value").alias("line"))
        for kind in ("codes", "state_codes")
    ]
    return sinks.key_lists_from_lines(back[0].unionByName(back[1]))


def pending_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(pending codes, their features in degrees) for a run that resumes."""
    counties = _t(spark, tables_dir, "counties").select("feature_id", "region_code", "state", "srid", "geom")
    features = geo.read_polygons(counties)
    requested = reg_ops.request_codes(_t(spark, tables_dir, "county_requests"), CODE_STRIP)
    matched = reg_ops.matched_regions(requested, features.select("region_code"))
    done = inputs.read_ledger(_t(spark, tables_dir, "done_log")).select("region_code")
    todo = reg_ops.pending(matched, done, ["region_code"])
    return todo, features.join(todo, "region_code", "left_semi")


def missing_granules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile-days that pending counties need and no usable granule covers, with the counties that wait for them.

    Days from the archive's first to its last one count. ``n_unusable`` is the number of granules that exist
    for a tile-day but lack a band.
    """
    granules = _t(spark, tables_dir, "granules")
    catalog = granule_catalog(granules.select("path", "meta")).select("path", "tile_id", "date")
    usable = catalog.join(select_bands(granules.select("path", "subdatasets")), "path", "left_semi")
    _, features = pending_features(spark, tables_dir)
    pairs = geo.region_tiles(features, _t(spark, tables_dir, "tiles"))
    first, last = catalog.agg(F.min("date"), F.max("date")).first()
    windows = inputs.read_date_windows(_t(spark, tables_dir, "date_windows"))
    wanted = reg_ops.within_windows(pairs, windows, F.sequence(F.lit(first), F.lit(last)))
    needed = pairs.join(wanted, "region_code").groupBy("tile_id", "date").agg(
        F.sort_array(F.collect_set("region_code")).alias("region_codes"))
    unusable = catalog.groupBy("tile_id", "date").agg(F.count(F.lit(1)).alias("n_unusable"))
    return (needed.join(usable, ["tile_id", "date"], "left_anti").join(unusable, ["tile_id", "date"], "left")
            .select("tile_id", "date", F.coalesce("n_unusable", F.lit(0)).cast("long").alias("n_unusable"), "region_codes"))


def region_series(obs: DataFrame, features: DataFrame, windows: DataFrame) -> DataFrame:
    """Masked cell series per county: member cells, dates inside the county's
    windows (all dates without any), the smallest granule per cell and day.

    The membership table is keyed by cell and joined to the cell-partitioned
    series; the windows ride along as a short per-county list.
    """
    members = geo.clip_to_regions(distinct_cells(obs), features)
    per_code = members.join(reg_ops.collect_windows(windows), "region_code", "left")
    series = masked_series(obs, keep=())
    joined = series.join(per_code, ["gx", "gy"])
    kept = joined.where(reg_ops.in_any_window(F.col("date"), F.col("windows")))
    return kept.select("region_code", cell_id("gx", "gy").alias("xy_id"), "gx", "gy", "date", "value")


def _windows(spark, tables_dir):
    raw = _t(spark, tables_dir, "date_windows")
    return inputs.read_date_windows(raw, chars=CODE_STRIP)


# Parts in which a run publishes its counties; a stop loses one of them at most.
BATCHES = 4
SERIES_SCHEMA = "xy_id string, gx int, gy int, date date, value double, region_code string"


def pending_region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked, scaled cell series of every requested county not yet done."""
    _, features = pending_features(spark, tables_dir)
    return region_series(read_obs(spark, tables_dir), features, _windows(spark, tables_dir))


def extract_region_series(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          ledger_path: str | None = None) -> DataFrame:
    """The county series that ``run_extraction`` has written.

    Pass the same ``out_root`` and ``ledger_path`` again to resume a run; without
    them a new run starts in a folder under the shared checkpoint folder.
    """
    root = scratch_path(spark, "extraction")
    run = run_extraction(spark, tables_dir, out_root or os.path.join(root, "out"),
                         ledger_path or os.path.join(root, "ledger"))
    return run["series"].select("region_code", "xy_id", "gx", "gy", "date", "value")


def _batch_of(region_code: str, batches: int) -> Column:
    return F.pmod(F.crc32(region_code), F.lit(batches)).cast("int")


def _stage_series(spark: SparkSession, tables_dir: str, features: DataFrame, path: str, batches: int) -> None:
    """Write the series of all ``features``, one folder per batch of counties. The only read of the observations."""
    series = region_series(read_obs(spark, tables_dir), features, _windows(spark, tables_dir))
    # A county's rows are dealt by bands of cells: large counties get several writers, small ones few files.
    (series.withColumn("batch", _batch_of("region_code", batches))
     .repartition("region_code", F.floor(F.col("gy") / sinks.WRITER_BAND)).write.partitionBy("batch").parquet(path))


def _publish(series: DataFrame, features: DataFrame, out_root: str, with_grids: bool) -> None:
    """Series, boundaries and cell grids of the counties in ``features``, replacing what they had."""
    dealt = series.repartition("region_code", F.floor(F.col("gy") / sinks.WRITER_BAND))
    sinks.replace_by_region(dealt, os.path.join(out_root, "series"))
    sinks.write_geometries(features.select("region_code", "feature_id", "state", "geom"),
                           os.path.join(out_root, "boundaries"))
    if with_grids:
        sinks.write_geometries(geo.build_grid(features), os.path.join(out_root, "grids"))


def run_extraction(spark: SparkSession, tables_dir: str, out_root: str, ledger_path: str, with_grids: bool = True,
                   batches: int = BATCHES, failures: DataFrame | None = None) -> dict[str, DataFrame]:
    """The resumable extraction run.

    Pending counties are those requested, with a boundary, and in neither the
    progress files nor the typed ledger at ``ledger_path``. The observations are read once, into a staged
    table. From it the counties are published in ``batches``: each batch writes its counties' series (a
    folder per county), boundaries and cell grids, and only then enters them in the ledger. A run
    that stops keeps all batches it has finished.

    ``failures`` are granules that could not be read (tile_id, date), such as the rows with an error from
    ``decode_granule_files``. Counties that need one of them get what there is, but stay out of the
    ledger, so that the next run extracts them again. A county without any observed cell has an empty
    series and counts as written. Requests without a boundary are written to ``unmatched``, and granules
    that cannot be used to ``quarantine``, in a new folder of this run under ``reports``.
    """
    _, features = pending_features(spark, tables_dir)
    committed = read_if_exists(spark, ledger_path)
    if committed is not None:
        features = features.join(committed.select("region_code"), "region_code", "left_anti")

    known = geo.read_polygons(_t(spark, tables_dir, "counties").select("feature_id", "region_code", "state", "srid", "geom"))
    requested = reg_ops.request_codes(_t(spark, tables_dir, "county_requests"), CODE_STRIP)
    reports = {
        "unmatched": reg_ops.unmatched_regions(requested, known.select("region_code")),
        "quarantine": failed_granules(_t(spark, tables_dir, "granules")).select(
            F.lit("granule").alias("kind"), F.col("path").alias("key"), "error"),
    }
    run_id = os.path.basename(scratch_path(spark, "run"))
    reports_root = os.path.join(out_root, "reports", run_id)
    for name, rows in reports.items():
        rows.write.parquet(os.path.join(reports_root, name))

    # Stored before anything is committed: what is pending must not change from batch to batch.
    todo_path, staged_path = (os.path.join(out_root, kind, run_id) for kind in ("pending", "staged"))
    features.write.parquet(todo_path)
    features = spark.read.schema(features.schema).parquet(todo_path)
    finished = features.select("state", "region_code")
    if failures is not None:
        pairs = geo.region_tiles(features, _t(spark, tables_dir, "tiles"))
        held = reg_ops.regions_missing_data(failures, pairs, _windows(spark, tables_dir))
        finished = finished.join(held, "region_code", "left_anti")
    _stage_series(spark, tables_dir, features, staged_path, batches)
    staged = spark.read.schema(SERIES_SCHEMA + ", batch int").parquet(staged_path)
    for batch in range(batches):
        mine = _batch_of("region_code", batches) == batch
        _publish(staged.where(F.col("batch") == batch).drop("batch"), features.where(mine), out_root, with_grids)
        ledger = sinks.commit_progress(finished.where(mine), ledger_path)
    for path in (staged_path, todo_path):
        remove_scratch(spark, path)
    # Codes keep their leading zeros: the folder values are read as text.
    series = sinks.read_by_region(spark, os.path.join(out_root, "series"), SERIES_SCHEMA)
    return {"series": series, "ledger": ledger,
            **{name: spark.read.parquet(os.path.join(reports_root, name)) for name in reports}}


def commit_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger after a run: cleaned existing entries plus every pending county.

    The cleaned progress files seed the ledger. The pending counties follow once
    their series and boundaries are written.
    """
    root = scratch_path(spark, "progress")
    ledger_path = os.path.join(root, "ledger")
    sinks.commit_progress(inputs.read_ledger(_t(spark, tables_dir, "done_log")), ledger_path)
    run = run_extraction(spark, tables_dir, os.path.join(root, "out"), ledger_path, with_grids=False)
    return run["ledger"].select("state", "region_code")


def write_geometries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each requested county's stored boundary features with the extent of its stored cell grid.

    Boundaries and grids are kept under ``root`` (a new folder under the shared
    checkpoint folder by default) by county; a rerun replaces a county's shapes
    whole and leaves other counties alone.
    """
    root = root or scratch_path(spark, "geometries")
    counties = _t(spark, tables_dir, "counties").select("feature_id", "region_code", "state", "srid", "geom")
    requested = reg_ops.request_codes(_t(spark, tables_dir, "county_requests"), CODE_STRIP)
    features = geo.read_polygons(counties).where("geom IS NOT NULL").join(requested, "region_code", "left_semi")
    back = {}
    for name, rows in (("boundaries", features.select("region_code", "feature_id", "geom")),
                       ("grids", geo.build_grid(features))):
        sinks.write_geometries(rows, os.path.join(root, name))
        back[name] = sinks.read_by_region(spark, os.path.join(root, name), rows.schema)
    extent = back["grids"].groupBy("region_code").agg(
        F.count(F.lit(1)).alias("grid_cells"), F.min("gx").alias("first_gx"), F.max("gx").alias("last_gx"),
        F.min("gy").alias("first_gy"), F.max("gy").alias("last_gy"))
    return back["boundaries"].join(extent, "region_code", "left").select(
        "region_code", "feature_id", "geom", F.coalesce("grid_cells", F.lit(0)).alias("grid_cells"),
        "first_gx", "last_gx", "first_gy", "last_gy")


def pixel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County pixels: member cells, smallest granule per cell and day, masked value."""
    obs = read_obs(spark, tables_dir)
    counties = _t(spark, tables_dir, "counties").select("feature_id", "region_code", "state", "srid", "geom")
    members = geo.clip_to_regions(distinct_cells(obs), geo.read_polygons(counties))
    series = masked_series(obs, keep=())
    rows = series.join(members, ["gx", "gy"])
    return rows.select("region_code", cell_tile_id("gx", "gy").alias("tile_id"), "gx", "gy", "date", "value")


def write_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County pixels stored by tile and day, written twice (the second adds nothing)."""
    store = scratch_path(spark, "pixels")
    rows = pixel_rows(spark, tables_dir)
    sinks.write_pixels(rows, store)
    sinks.write_pixels(rows, store)
    return sinks.read_pixels(spark, store).select("region_code", "tile_id", "gx", "gy", "date", "value")
