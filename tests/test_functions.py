import datetime as dt

from pyspark.sql import functions as F

from nocturne.functions import (
    INCIDENT_FORMATS,
    cell_id,
    cloud_confidence,
    day_key,
    day_key_date,
    granule_date,
    is_valid_observation,
    normalize_region_code,
    parse_date,
    tile_bounds,
)
from nocturne.sources.catalog import granule_version, tile_hv


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_cloud_mask_bits_mask_only_confident_clouds(spark):
    rows = [(m, 100, 0, 0) for m in (0, 64, 127, 128, 192, 256)]
    df = spark.createDataFrame(rows, "cloud_mask int, dn int, quality_flag int, snow_flag int")
    got = df.select("cloud_mask", cloud_confidence("cloud_mask").alias("c"), is_valid_observation().alias("ok")).collect()
    masked = [r.cloud_mask for r in got if not r.ok]
    assert masked == [128, 192]
    assert [r.c for r in got] == [0, 1, 1, 2, 3, 0]


def test_fill_value_and_flags_are_masked(spark):
    rows = [(65535, 0, 0, 0), (10, 1, 0, 0), (10, 0, 0, 1), (10, 0, 0, 255), (10, 0, 0, 0)]
    df = spark.createDataFrame(rows, "dn int, quality_flag int, cloud_mask int, snow_flag int")
    assert [r[0] for r in df.select(is_valid_observation()).collect()] == [False, False, False, False, True]


def test_granule_date_token(spark):
    names = ["NTL.A2018005.h09v06.001.h5", "NTL.A2016366.h09v06.h5", "NTL.A2017366.h09v06.h5",
             "NTL.A2018000.x.h5", "NTL.A20175.h5", "plain.h5"]
    assert one_col(spark, names, granule_date) == [dt.date(2018, 1, 5), dt.date(2016, 12, 31), None, None, None, None]


def test_tile_bounds_of_h9_v6(spark):
    df = spark.createDataFrame([(9, 6)], "h int, v int").select(tile_bounds("h", "v").alias("b"))
    b = df.first().b
    assert (b.west, b.south, b.east, b.north) == (-90.0, 20.0, -80.0, 30.0)


def test_cell_id_names_the_centre(spark):
    df = spark.createDataFrame([(23990, 15360), (43200, 21600)], "gx int, gy int")
    assert [r[0] for r in df.select(cell_id("gx", "gy")).collect()] == ["W80.03958N25.99792", "E0.00208S0.00208"]


def test_codes_are_trimmed_and_padded_never_shortened(spark):
    vals = [" 1001 ", "123456", "﻿01019", "01025\r", "\t3033", "", "  "]
    got = one_col(spark, vals, lambda c: normalize_region_code(c))
    assert got == ["01001", "123456", "01019", "01025", "03033", None, None]


def test_day_key_and_fallback(spark):
    keys = one_col(spark, ["NTL.A2018005.h09v06", "scene12"], day_key)
    assert keys == ["d2018005", "d12_____"]
    assert one_col(spark, keys, day_key_date) == [dt.date(2018, 1, 5), None]


def test_lenient_dates(spark):
    texts = ["2017-03-01", "2017/3/1 0:00", "3/1/2017", "20170301", "2017-3-1", "2017-02-30",
             "TBD", "", "2017/13/1 0:00", "2019/1/10 0:00"]
    got = one_col(spark, texts, parse_date)
    d = dt.date(2017, 3, 1)
    assert got == [d, d, d, d, None, None, None, None, None, dt.date(2019, 1, 10)]


def test_incident_dates_accept_utc_timestamps(spark):
    got = one_col(spark, ["2015-10-02T00:00:00Z", "2015-10-02T25:00:00Z", "n/a"],
                  lambda c: parse_date(c, INCIDENT_FORMATS))
    assert got == [dt.date(2015, 10, 2), None, None]


def test_tile_numbers_from_name_or_metadata(spark):
    rows = [("/a/NTL.A2017125.H06V04.001.h5", {}), ("/a/NTL.A2018069.001.h5", {"HorizontalTileNumber": "6",
            "VerticalTileNumber": "5"}), ("/a/NTL.A2018069.001.h5", {"VerticalTileNumber": "5"})]
    df = spark.createDataFrame(rows, "path string, meta map<string,string>")
    hv = tile_hv("path", "meta")
    got = [(r.h, r.v, r.ver) for r in df.select(hv["h"].alias("h"), hv["v"].alias("v"),
                                                  granule_version("path").alias("ver")).collect()]
    assert got == [(6, 4, "001"), (6, 5, "001"), (None, 5, "001")]
