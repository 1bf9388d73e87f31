"""Choosing granules, windows, counties and rows, on small made-up tables."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest

import nocturne.plans
from compare import assert_same, duck
from nocturne.operators import regions, selection, spatial
from nocturne.plans import observations, outputs
from nocturne.sinks import models
from nocturne.sources import catalog, inputs

BANDS = "struct<name:string,description:string>"


def test_select_bands_takes_the_first_match_and_needs_all_four(spark):
    names = ["x/dnb_brdf-corrected_ntl", "x/Mandatory_Quality_Flag", "x/QF_Cloud_Mask", "x/Snow_Flag"]
    full = [(n, "") for n in names]
    rows = [("first", [("a", "has SNOW_flag in it"), *full]), ("short", full[:3]), ("none", [])]
    got = {r.path: r for r in catalog.select_bands(spark.createDataFrame(rows, f"path string, subdatasets array<{BANDS}>")).collect()}
    assert set(got) == {"first"}
    assert (got["first"].radiance_band, got["first"].snow_band) == (names[0], "a")


def test_filter_tiles(spark):
    rows = spark.createDataFrame([("a", "h09v06"), ("b", "h10v06"), ("c", "h09v05"), ("d", None)], "path string, tile_id string")
    assert [r.path for r in catalog.filter_tiles(rows, ["h09v06", "h09v05"]).collect()] == ["a", "c"]


def test_read_date_windows(spark):
    rows = [("1001", "2017-03-01", "3/9/2017"), (" 01003\t", "20170301", "2017/3/1 0:00"), ("01003", "TBD", "")]
    got = inputs.read_date_windows(spark.createDataFrame(rows, "county_code string, start_date string, end_date string")).collect()
    first = dt.date(2017, 3, 1)
    assert [tuple(r) for r in got] == [("01001", first, dt.date(2017, 3, 9)), ("01003", first, first), ("01003", None, None)]


def test_select_regions_keeps_every_feature_of_a_code(spark):
    counties = spark.createDataFrame([(1, "1001"), (2, "01001 "), (3, "01003")], "feature_id long, region_code string")
    asked = spark.createDataFrame([("01001",), ("01001",), ("99999",)], "region_code string")
    got = regions.select_regions(counties, asked, " ").collect()
    assert sorted((r.feature_id, r.region_code) for r in got) == [(1, "01001"), (2, "01001")]


def test_union_grids_keeps_each_cell_once(spark):
    one = spark.createDataFrame([("01001", "a", 1), ("01001", "b", 2)], "region_code string, xy_id string, index long")
    two = spark.createDataFrame([("01001", "b"), ("01003", "b")], "region_code string, xy_id string")
    got = spatial.union_grids(one, two).collect()
    assert sorted((r.region_code, r.xy_id) for r in got) == [("01001", "a"), ("01001", "b"), ("01003", "b")]
    with pytest.raises(ValueError):
        spatial.union_grids()


def test_keep_cells_and_first_per_group(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 2, 4), ("b", 1, 1), (None, 3, 3), (None, 4, None)],
                                 "xy_id string, n int, m int")
    cells = spark.createDataFrame([("a",), ("a",), ("c",)], "xy_id string")
    assert sorted(r.n for r in selection.keep_cells(rows, cells).collect()) == [1, 2, 2]
    first = selection.first_per_group(rows, ["xy_id"], [("n", False), ("m", True)]).collect()
    assert {tuple(r) for r in first} == {("a", 2, 4), ("b", 1, 1), (None, 4, None)}


def test_models_are_appended_once_with_their_nulls(spark, tmp_path):
    store, schema = str(tmp_path / "models"), "id string, trend array<double>, r2 double"
    models.write_models(spark.createDataFrame([("a", [1.0], None)], schema), store)
    models.write_models(spark.createDataFrame([("a", [9.0], 1.0), ("b", [2.0], 0.5)], schema), store)
    assert {(r.id, r.trend[0], r.r2) for r in models.read_models(spark, store).collect()} == {("a", 1.0, None), ("b", 2.0, 0.5)}
    assert '"r2":null' in "".join(r.value for r in spark.read.text(store).collect())


def test_missing_granules_against_sets(spark, sf0001):
    table = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    listed = catalog.granule_catalog(table("granules")).collect()
    complete = {r.path for r in catalog.select_bands(table("granules")).collect()}
    days = {r.date for r in listed}
    days = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    usable = {(r.tile_id, r.date) for r in listed if r.path in complete}
    _, features = outputs.pending_features(spark, sf0001)
    windows = {}
    for r in inputs.read_date_windows(table("date_windows")).collect():
        if r.start_date and r.end_date:
            windows.setdefault(r.region_code, []).append((r.start_date, r.end_date))
    want = {}
    for r in spatial.region_tiles(features, table("tiles")).collect():
        for day in days:
            wanted = r.region_code not in windows or any(a <= day <= b for a, b in windows[r.region_code])
            if wanted and (r.tile_id, day) not in usable:
                want.setdefault((r.tile_id, day), set()).add(r.region_code)
    got = {(r.tile_id, r.date): r for r in outputs.missing_granules(spark, sf0001).collect()}
    assert want and {k: r.region_codes for k, r in got.items()} == {k: sorted(v) for k, v in want.items()}
    granules = Counter((g.tile_id, g.date) for g in listed)
    assert all(r.n_unusable == granules[key] for key, r in got.items())


def test_monthly_composites_equal_their_sql(spark, sf0001):
    sql = Path(nocturne.plans.__path__[0], "sql", "monthly_composites.sql").read_text(encoding="utf-8")
    assert_same(observations.monthly_composites(spark, sf0001), duck(sf0001), sql)
