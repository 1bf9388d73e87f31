"""Round trips for the writers and readers, the file decoder and the streaming ingest."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from nocturne import session
from nocturne.operators.reshape import order_wide_columns, pivot_wide, unpivot_wide
from nocturne.sources.catalog import granule_catalog, list_granule_files
from nocturne.sources.decode import decode_granule_files
from nocturne.sources.wide import read_wide_series
from nocturne.streaming import ingest
from nocturne.streaming.ingest import batch_by_cell, read_observation_table, start_ingest

D = [dt.date(2017, 1, d) for d in (1, 2, 3)]


def long_rows(spark):
    rows = [("a", D[0], 1.5), ("a", D[2], None), ("b", D[1], 2.25)]
    return spark.createDataFrame(rows, "xy_id string, date date, value double")


def test_unpivot_undoes_pivot(spark):
    wide = pivot_wide(long_rows(spark), ["xy_id"], D)
    assert wide.columns == ["xy_id", "2017-01-01", "2017-01-02", "2017-01-03"]
    back = {(r.xy_id, r.date, r.value) for r in unpivot_wide(wide, ["xy_id"]).collect()}
    assert back == {("a", D[0], 1.5), ("a", D[1], None), ("a", D[2], None),
                    ("b", D[0], None), ("b", D[1], 2.25), ("b", D[2], None)}


def test_a_repeated_cell_day_fails_the_pivot(spark):
    import pytest

    dup = long_rows(spark).union(long_rows(spark))
    with pytest.raises(Exception):
        pivot_wide(dup, ["xy_id"], D).collect()


def test_wide_series_parse_headers_once_and_fields_without_patterns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeff"xy_id","2017-01-01",2017-01-02\n"a","1.5",""\nb,,2\nc,3\n', encoding="utf-8")
    rows = read_wide_series(spark, [str(tmp_path / "a.csv")])
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        ("a", D[0], 1.5), ("a", D[1], None), ("b", D[0], None), ("b", D[1], 2.0), ("c", D[0], 3.0), ("c", D[1], None)]
    # The one pattern takes off the byte-order mark, in the branch of the headers and in that of the lines.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") <= 2


def test_column_order_keys_dates_then_names():
    cols = ["note", "2019/1/10 0:00", "region_code", "xy_id", "2019/1/6 0:00", "region_name"]
    assert order_wide_columns(cols, ["region_name", "region_code"]) == [
        "region_name", "region_code", "2019/1/6 0:00", "2019/1/10 0:00", "note", "xy_id"]


def test_npz_granules_decode_on_executors(spark, tmp_path):
    # Two made-up 3 x 3 granules for tile h09v06; the second file is truncated on purpose.
    root = tmp_path / "archive"
    root.mkdir()
    good = root / "NTL.A2017001.h09v06.001.h5"
    bands = {b: np.arange(9).reshape(3, 3) + k for k, b in enumerate(("dn", "quality_flag", "cloud_mask", "snow_flag"))}
    with open(good, "wb") as fh:
        np.savez(fh, **bands)
    (root / "NTL.A2017002.h09v06.001.h5").write_bytes(b"partial download")

    def codec(path):
        with np.load(path) as z:
            return {k: z[k] for k in z.files}

    listing = list_granule_files(spark, str(root)).withColumn("meta", F.create_map())
    catalog = granule_catalog(listing)
    rows = decode_granule_files(catalog, codec, extent=(9 * 2400, 6 * 2400, 9 * 2400 + 1, 6 * 2400 + 2)).collect()
    ok = [r for r in rows if r.error is None]
    bad = [r for r in rows if r.error is not None]
    assert len(ok) == 6 and len(bad) == 1 and bad[0].path.endswith("A2017002.h09v06.001.h5")
    first = min(ok, key=lambda r: (r.gy, r.gx))
    assert (first.gx, first.gy, first.dn, first.snow_flag) == (21600, 14400, 0, 3)


def test_stream_restart_ends_with_the_same_table(spark, tmp_path):
    schema = ("granule string, tile_id string, gx int, gy int, date date, dn int, quality_flag int, "
              "cloud_mask int, snow_flag int")
    early = [("/g/b.h5", "h09v06", 1, 1, D[0], 10, 0, 0, 0), ("/g/b.h5", "h09v06", 1, 1, D[0], 10, 0, 0, 0)]
    late = [("/g/a.h5", "h09v06", 1, 1, D[0], 7, 0, 0, 0), ("/g/c.h5", "h09v06", 2, 1, D[0], 3, 0, 0, 0)]
    src, table, ck = (str(tmp_path / n) for n in ("src", "table", "ck"))
    spark.createDataFrame(early, schema).write.parquet(os.path.join(src, "p0"))
    start_ingest(spark, src, table, ck).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(os.path.join(src, "p1"))
    start_ingest(spark, src, table, ck).awaitTermination()
    got = sorted((r.gx, r.granule, r.dn) for r in read_observation_table(spark, table).collect())
    assert got == [(1, "/g/a.h5", 7), (2, "/g/c.h5", 3)]
    start_ingest(spark, src, table, ck).awaitTermination()
    assert read_observation_table(spark, table).count() == 2


def test_extraction_run_resumes_from_its_ledger(spark, sf0001, tmp_path):
    from nocturne.plans import outputs as jobs

    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    first = jobs.run_extraction(spark, sf0001, out, ledger, with_grids=False)
    series = first["series"]
    assert series.schema["region_code"].dataType.simpleString() == "string"
    assert series.where("length(region_code) <> 5").count() == 0
    want = jobs.pending_region_series(spark, sf0001)
    cols = ["region_code", "gx", "gy", "date", "value"]
    assert series.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(series.select(*cols)).count() == 0
    n_ledger = first["ledger"].count()
    # A county without an observed cell has an empty series, which counts as written.
    todo, _ = jobs.pending_features(spark, sf0001)
    produced = {r[0] for r in series.select("region_code").distinct().collect()}
    committed = {r[0] for r in first["ledger"].select("region_code").collect()}
    assert committed == {r.region_code for r in todo.collect()} >= produced
    assert first["unmatched"].count() > 0
    kinds = {r[0] for r in first["quarantine"].select("kind").distinct().collect()}
    assert "granule" in kinds

    n_series = series.count()
    second = jobs.run_extraction(spark, sf0001, out, ledger, with_grids=False)
    assert second["ledger"].count() == n_ledger
    assert second["series"].count() == n_series


def test_a_stopped_extraction_keeps_its_finished_batches(spark, sf0001, tmp_path, monkeypatch):
    from nocturne.plans import outputs as jobs

    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    publish, read, published, reads = jobs._publish, jobs.read_obs, [], []

    def stops_at_the_third(series, features, *rest):
        published.append({r[0] for r in features.select("region_code").collect()})
        if len(published) == 3:
            raise OSError("made up for the test: the store is gone")
        publish(series, features, *rest)

    monkeypatch.setattr(jobs, "_publish", stops_at_the_third)
    monkeypatch.setattr(jobs, "read_obs", lambda *args: reads.append(1) or read(*args))
    with pytest.raises(OSError, match="made up"):
        jobs.run_extraction(spark, sf0001, out, ledger, with_grids=False, batches=5)
    assert len(reads) == 1
    done = {r.region_code for r in spark.read.parquet(ledger).collect()}
    assert done == published[0] | published[1] and published[2] and not done & published[2]

    run = jobs.run_extraction(spark, sf0001, out, ledger, with_grids=False)
    assert len(reads) == 2
    assert not done & set().union(*published[3:])
    assert {r.region_code for r in run["ledger"].collect()} == done | set().union(*published[3:])
    assert run["series"].count() == jobs.pending_region_series(spark, sf0001).count()


def test_counties_that_need_an_unreadable_granule_stay_out_of_the_ledger(spark, sf0001, tmp_path):
    from nocturne.operators import regions, spatial
    from nocturne.plans import outputs as jobs

    failed = [("h09v06", dt.date(2017, 3, 5)), ("h09v06", dt.date(2030, 1, 1)), ("h00v00", dt.date(2017, 3, 5))]
    _, features = jobs.pending_features(spark, sf0001)
    tiles = spatial.region_tiles(features, spark.read.parquet(os.path.join(sf0001, "tiles.parquet"))).collect()
    windows = {r.region_code: r.windows for r in regions.collect_windows(jobs._windows(spark, sf0001)).collect()}
    want = {r.region_code for r in tiles for tile, day in failed if r.tile_id == tile and (
        r.region_code not in windows or any(w.start_date <= day <= w.end_date for w in windows[r.region_code]))}
    pending = {r.region_code for r in features.collect()}
    assert want and want < pending
    run = jobs.run_extraction(spark, sf0001, str(tmp_path / "out"), str(tmp_path / "ledger"), with_grids=False,
                              failures=spark.createDataFrame(failed, "tile_id string, date date"))
    assert {r.region_code for r in run["ledger"].collect()} == pending - want


def test_invalidation_writes_its_audit(spark, sf0001, tmp_path):
    from nocturne.plans import outputs as jobs

    path = str(tmp_path / "audit")
    left = {r.region_code for r in jobs.invalidate_regions(spark, sf0001, path).collect()}
    removed = {r.region_code for r in spark.read.parquet(path).where("in_ledger").collect()}
    assert removed and not removed & left


def test_reprocessing_plan_writes_ledger_outputs_and_lists(spark, sf0001, tmp_path):
    from nocturne.plans import outputs as jobs

    root = str(tmp_path / "plan")
    audit = jobs.plan_reprocessing(spark, sf0001, out_root=root)
    removed = {r[0] for r in audit.select("region_code").collect()}
    assert removed
    ledger = spark.read.schema("line_no int, region_code string, state string").parquet(os.path.join(root, "ledger"))
    assert not removed & {r[0] for r in ledger.select("region_code").collect()}
    kept = spark.read.parquet(os.path.join(root, "outputs_kept"))
    gone = spark.read.parquet(os.path.join(root, "outputs_to_delete"))
    assert not removed & {r[0] for r in kept.select("region_code").collect()}
    assert {r[0] for r in gone.select("region_code").collect()} <= removed
    codes = [r[0] for r in spark.read.text(os.path.join(root, "lists", "codes")).collect()]
    assert codes == sorted(removed)
    pairs = {r["state"] + r["region_code"] for r in audit.collect()}
    state_codes = [r[0] for r in spark.read.text(os.path.join(root, "lists", "state_codes")).collect()]
    assert state_codes == sorted(pairs)


def test_partitions_of_batches_and_their_table_grow_with_them(spark, tmp_path, monkeypatch):
    # Made-up observations: two versions of a cell-day, an exact repeat and rows without a cell, a day or a granule.
    rows = [(1, 1, D[0], "b", 7), (1, 1, D[0], "a", 5), (1, 1, D[0], "a", 5), (None, 1, D[0], "a", 3), (2, 1, None, "a", 4),
            (3, 1, D[0], "a", 8), (3, 1, D[0], None, 9)]
    batch = spark.createDataFrame([(*r[:4], "h09v06", r[4], 0, 0, 0) for r in rows],
                                  "gx int, gy int, date date, granule string, tile_id string, dn int, quality_flag int, "
                                  "cloud_mask int, snow_flag int")
    table = str(tmp_path / "table")
    for number in range(2):
        ingest._upsert(table)(batch, number)
    kept = {(1, D[0], "a", 5), (None, D[0], "a", 3), (2, None, "a", 4), (3, D[0], None, 9)}
    assert sorted(map(str, ((r.gx, r.date, r.granule, r.dn) for r in read_observation_table(spark, table).collect()))) == sorted(map(str, kept))

    stored, width = spark.read.parquet(table), session.shuffle_width(spark)
    assert read_observation_table(spark, table).rdd.getNumPartitions() <= width
    assert "REPARTITION_BY_COL" in batch_by_cell(stored)._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(ingest, "TABLE_PARTITION_BYTES", 100)
    monkeypatch.setattr(ingest, "PATH_PARTITION_BYTES", 100)
    assert read_observation_table(spark, table).rdd.getNumPartitions() > width
    assert batch_by_cell(stored).rdd.getNumPartitions() > width
