import datetime as dt
import math
import os

import pytest

from nocturne import session
from nocturne.operators.observations import by_cell
from nocturne.operators.series import (
    align_periods,
    despike_mad,
    drop_dim_series,
    forward_slope,
    group_axes,
    trailing_mean,
    trend_slope,
)


def dense(spark, *series):
    rows = [(k, 0, p, None if v is None else float(v)) for k, s in enumerate(series) for p, v in enumerate(s)]
    return spark.createDataFrame(rows, "gx int, gy int, pos int, value double")


def values(df, col="value"):
    out = {}
    for r in df.orderBy("gx", "pos").collect():
        out.setdefault(r.gx, []).append(r[col])
    return [out[k] for k in sorted(out)]


N = None


@pytest.mark.parametrize("series,expected", [
    ([10, 11, 50, 12, 13], [10, 11, N, 12, 13]),
    ([10, 10, 50, 10, 10], [10, 10, 50, 10, 10]),
    ([10, 11, 16.5, 12, 13], [10, 11, 16.5, 12, 13]),
    ([50, 10, 11, 12], [N, 10, 11, 12]),
    ([10, N, N, 50, N, N, 11], [10, N, N, 50, N, N, 11]),
    ([100, 10, 11, 20, 12, 13, 200], [N, 10, 11, N, 12, 13, N]),
])
def test_despike_adaptive_neighbourhood(spark, series, expected):
    got = values(despike_mad(dense(spark, series)))[0]
    assert got == [None if e is None else float(e) for e in expected]


def test_despike_only_blanks_values(spark):
    s = [5, 7, 30, 6, N, 8, 90, 7, 6, 5, 300, 6]
    got = values(despike_mad(dense(spark, s)))[0]
    for a, b in zip(s, got):
        assert b is None or b == a
        assert not (a is None and b is not None)


def test_despike_compiles_to_plain_expressions(spark):
    plan = despike_mad(dense(spark, [1, 2, 3]))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_trailing_mean_fills_short_gaps(spark):
    got = values(trailing_mean(dense(spark, [1, N, 3, N, N, N, N, N, N, N])))[0]
    assert got == [1, 1, 2, 2, 2, 2, 2, 3, 3, None]


def test_dim_series_threshold_is_inclusive(spark):
    df = drop_dim_series(dense(spark, [0.5, N], [0.4, 0.5], [N, N]))
    assert sorted({r.gx for r in df.collect()}) == [0]


def test_slopes_and_forward_means(spark):
    trend = [10, 10, 10, 4, 4, 4, 10, 10]
    df = dense(spark, trend).withColumnRenamed("value", "trend")
    s = trend_slope(df, keys=["gx", "gy"])
    f = forward_slope(s, keys=["gx", "gy"])
    assert values(s, "slope")[0] == [0, 0, 0, -6, 0, 0, 6, 0]
    fwd = values(f, "fwd")[0]
    assert [round(x, 9) for x in fwd] == [0, -2, -2, -2, 2, 2, 3, 0]


def test_forward_mean_is_missing_when_a_slope_is(spark):
    df = dense(spark, [1, 2, N, 4, 5, 6]).withColumnRenamed("value", "trend")
    f = forward_slope(trend_slope(df, keys=["gx", "gy"]), keys=["gx", "gy"])
    fwd = values(f, "fwd")[0]
    assert fwd[0] is None and fwd[1] is None and fwd[2] is None and fwd[3] is None
    assert math.isclose(fwd[4], 1.0)


def test_each_group_keeps_its_own_dates(spark):
    first, second, third = (dt.date(2020, 1, n) for n in (1, 2, 4))
    rows = [("01001", 1, first, 1.0), ("01001", 2, third, 2.0), ("12011", 1, second, 3.0)]
    series = spark.createDataFrame(rows, "region_code string, gx int, date date, value double")
    dense = align_periods(series, group_axes(series, ["region_code"]), keys=["region_code", "gx"])
    assert {tuple(r) for r in dense.collect()} == {
        ("01001", 1, 0, first, 1.0), ("01001", 1, 1, third, None), ("01001", 2, 0, first, None), ("01001", 2, 1, third, 2.0),
        ("12011", 1, 0, second, 3.0)}


def test_partitions_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    made_up = spark.range(5000).selectExpr("int(id) as gx", "int(id % 7) as gy")
    made_up.write.parquet(str(tmp_path / "cells"))
    cells = spark.read.parquet(str(tmp_path / "cells"))
    assert by_cell(cells).rdd.getNumPartitions() == session.shuffle_width(spark)
    size = sum(os.path.getsize(f) for f in (tmp_path / "cells").glob("*.parquet"))
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 10)
    assert by_cell(cells).rdd.getNumPartitions() >= 10
    unsized = spark.createDataFrame([(1, 2)], "gx int, gy int")
    assert by_cell(unsized).rdd.getNumPartitions() == session.shuffle_width(spark)
