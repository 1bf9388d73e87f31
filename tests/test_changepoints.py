"""Planted signals for the decomposition and exact cases for candidate selection."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from nocturne.functions.grid import cell_id
from nocturne.operators import changepoints as cp
from nocturne.operators.changepoint_model import decompose
from nocturne.plans.models import split_failures
from nocturne.sinks import models as sinks
from nocturne.sources.tables import read_table

T = 120


def smooth(y):
    return pd.Series(y).rolling(7, min_periods=1).mean().to_numpy()


def step(a, b, seed=0, at=60, sigma=0.5):
    rng = np.random.default_rng(seed)
    return np.where(np.arange(T) < at, a, b) + rng.normal(0, sigma, T)


def declines(fit, min_prob=0.1):
    out = []
    for c in fit.candidates:
        if not np.isfinite(c):
            continue
        pos = int(c) - 1
        fwd = fit.slope[pos:pos + 3].mean()
        if pos > 0 and fwd < 0 and fit.cp_occ[pos] >= min_prob:
            out.append(pos)
    return out


def test_a_fall_is_found_near_its_day():
    got = declines(decompose(smooth(step(30.0, 8.0))))
    assert got and all(54 <= p <= 67 for p in got[:1])


def test_the_start_of_a_rise_is_not_a_decline():
    got = declines(decompose(smooth(step(8.0, 30.0))))
    assert not any(54 <= p <= 62 for p in got)


def test_a_fall_with_missing_values():
    y = smooth(step(30.0, 8.0, seed=1))
    y[np.random.default_rng(2).random(T) < 0.3] = np.nan
    got = declines(decompose(y))
    assert any(abs(p - 60) <= 10 for p in got)


def test_a_fall_under_a_seasonal_cycle():
    y = smooth(step(30.0, 8.0, seed=3) + 5 * np.sin(2 * np.pi * np.arange(T) / 30))
    got = declines(decompose(y, period=30))
    assert any(abs(p - 60) <= 10 for p in got)
    assert all(abs(p - 60) <= 10 for p in declines(decompose(y, period=30), min_prob=0.5))


def test_a_constant_series_has_no_change_points():
    fit = decompose(np.full(T, 30.0))
    assert np.all(np.isnan(fit.candidates)) and np.allclose(fit.trend, 30.0)


def test_an_empty_series_is_quarantined_and_others_fit(spark):
    rows = [(0, 0, p, dt.date(2017, 1, 1) + dt.timedelta(days=p), float(v))
            for p, v in enumerate(smooth(step(30.0, 8.0)))]
    rows += [(1, 0, p, dt.date(2017, 1, 1) + dt.timedelta(days=p), None) for p in range(T)]
    df = spark.createDataFrame(rows, "gx int, gy int, pos int, date date, value double")
    fits = cp.decompose_series(df)
    ok, bad = cp.split_failures(fits)
    assert [r.gx for r in bad.collect()] == [1]
    assert [r.gx for r in ok.collect()] == [0]
    kept = cp.detect_declines(fits).collect()
    assert kept and all(r.gx == 0 for r in kept)


def fits_row(spark):
    dates = [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    trend = [10.0, 10.0, 10.0, 4.0, 4.0, 4.0, 10.0, 10.0]
    slope = [0.0, 0.0, 0.0, -6.0, 0.0, 0.0, 6.0, 0.0]
    occ = [0.0, 0.0, 0.05, 0.9, 0.1, 0.0, 0.8, 0.2]
    cands = [4.0, 7.0, 1.0, float("nan"), 3.0]
    row = (0, 0, dates, trend, slope, trend, cands, occ, 0.9, 1.0, 0.1, 8, None)
    schema = ("gx int, gy int, dates array<date>, trend array<double>, slope array<double>, "
              "fitted array<double>, candidates array<double>, cp_occ array<double>, r2 double, "
              "rmse double, mape double, n_obs int, error string")
    return spark.createDataFrame([row], schema)


def test_candidate_selection_by_position_slope_and_probability(spark):
    f = fits_row(spark)
    kept = [(r.pos, r.cp_prob) for r in cp.detect_declines(f).collect()]
    assert kept == [(3, 0.9)]
    shifted = sorted((r.pos, r.cp_prob) for r in cp.detect_declines(f, prob_offset=1).collect())
    assert shifted == [(2, 0.9), (3, 0.1)]


def test_out_of_range_candidates_drop_alone(spark):
    f = fits_row(spark).withColumn("candidates", F.array(*[F.lit(x) for x in (4.0, 99.0, -3.0)]))
    got = [(r.pos, r.cp_prob) for r in cp.locate_candidates(f).collect()]
    assert got == [(3, 0.9)]


def test_model_summary_arrays(spark):
    f = fits_row(spark)
    s = cp.model_summary(f, cp.detect_declines(f)).first()
    assert s.cp_index == [3] and s.cp_date == ["2017-01-04"] and s.cp_prob == [0.9] and s.n_cp == 1
    assert s.season_order is None and s.freq == 1 and math.isclose(s.r2, 0.9)


def test_every_fall_of_a_busy_series_is_found():
    days = np.arange(780)
    y = np.where(days // 60 % 2 == 0, 30.0, 10.0) + np.random.default_rng(4).normal(0, 0.5, days.size)
    assert sorted(declines(decompose(y), min_prob=0.5)) == list(range(60, 780, 120))


def test_a_short_series_keeps_its_slope():
    trend = decompose(10 - 5 * np.arange(19) / 18).trend
    assert math.isclose(trend[0] - trend[-1], 5.0, rel_tol=0.05)


def test_memory_grows_with_the_length_only():
    import tracemalloc

    def peak(days):
        y = np.random.default_rng(5).normal(0, 1, days)
        tracemalloc.start()
        decompose(y)
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    assert peak(1200) < 3 * peak(600)


def test_a_cell_without_a_valid_value_is_quarantined(spark, sf0001, tmp_path):
    obs = read_table(spark, sf0001, "pixel_obs")
    gx, gy = obs.select("gx", "gy").orderBy("gx", "gy").first()
    # One real cell is given the fill value on all its days, made up for the test.
    blank = (F.col("gx") == gx) & (F.col("gy") == gy)
    dn = F.when(blank, F.lit(65535)).otherwise(F.col("dn")).cast(obs.schema["dn"].dataType)
    obs.withColumn("dn", dn).write.parquet(str(tmp_path / "pixel_obs.parquet"))
    read_table(spark, sf0001, "granules").write.parquet(str(tmp_path / "granules.parquet"))
    found = {r["key"] for r in split_failures(spark, str(tmp_path)).where("kind = 'series'").collect()}
    before = {r["key"] for r in split_failures(spark, sf0001).where("kind = 'series'").collect()}
    assert found - before == {obs.where(blank).select(cell_id("gx", "gy")).first()[0]}


def test_model_stores_take_each_series_once(spark, tmp_path):
    fits = fits_row(spark)
    kept = cp.detect_declines(fits).selectExpr("'W1N1' as xy_id", "cp_date", "cp_prob")
    trends = fits.selectExpr("'W1N1' as xy_id", "*")
    points_store, trend_store = str(tmp_path / "points"), str(tmp_path / "trends")
    for _ in range(2):
        sinks.write_change_points(kept, points_store)
        sinks.write_trends(trends, trend_store)
    assert sinks.read_change_points(spark, points_store).count() == kept.count() > 0
    stored = spark.read.parquet(trend_store)
    assert stored.count() == 8
    assert sorted(r["trend"] for r in stored.collect()) == [4.0, 4.0, 4.0, 10.0, 10.0, 10.0, 10.0, 10.0]


def test_series_are_fitted_side_by_side_as_they_are_alone(monkeypatch):
    dice = np.random.default_rng(6)
    lengths = [T] * 40 + [T // 2] * 5
    series = [np.where(np.arange(n) < dice.integers(n), 30.0, 10.0) + dice.normal(0, 0.5, n) for n in lengths]
    series[3][:] = np.nan
    series[4][::7] = np.nan
    rows = pd.DataFrame([(k, dt.date(2017, 1, 1) + dt.timedelta(days=p), v)
                         for k, y in enumerate(series) for p, v in enumerate(y)], columns=["gx", "date", "value"])
    sizes, fit_all = [], cp.decompose_all
    monkeypatch.setattr(cp, "decompose_all", lambda values, **params: sizes.append(len(values)) or fit_all(values, **params))
    # The batches end inside of series.
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=501)
    out = pa.Table.from_batches(cp._fit_series(["gx"], "date", "value", {})(iter(batches))).to_pylist()
    assert sorted(sizes) == [5, 39]
    assert sorted(r["gx"] for r in out) == list(range(45))
    for r in out:
        assert len(r["dates"]) == lengths[r["gx"]]
        if r["gx"] == 3:
            assert r["error"] == "ValueError: series has no values" and r["trend"] is None
        else:
            alone = decompose(series[r["gx"]])
            assert r["error"] is None and r["n_obs"] == np.isfinite(series[r["gx"]]).sum()
            assert np.allclose(r["cp_occ"], alone.cp_occ, atol=1e-9) and np.allclose(r["trend"], alone.trend)
