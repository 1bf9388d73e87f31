"""Rows of several granule versions: the daily choice and the means, without moving the paths."""

import datetime as dt

import pytest

from nocturne.operators.observations import daily_radiance, masked_series, zonal_mean

DAY = dt.date(2017, 1, 1)
# Made-up observations: two versions of a day, an exact repeat, a fill value, a masked and a negative count.
ROWS = [("b", 1, 1, DAY, 20, 0, 0, 0), ("a", 1, 1, DAY, 10, 0, 0, 0), ("a", 1, 1, DAY, 10, 0, 0, 0),
        ("a", 2, 1, DAY, 65535, 0, 0, 0), ("b", 2, 1, DAY, 7, 0, 0, 0), ("a", 3, 1, DAY, 5, 0, 192, 0),
        ("c", 1, 1, DAY + dt.timedelta(1), -3, 0, 64, 0), ("a", 4, 1, None, None, 0, 0, 0), (None, 1, 1, DAY, 30, 1, 0, 0)]


@pytest.fixture
def obs(spark):
    return spark.createDataFrame(ROWS, "granule string, gx int, gy int, date date, dn int, quality_flag int, "
                                       "cloud_mask int, snow_flag int")


def _later_steps(df):
    """The plan of all steps after the versions have been looked up."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[:plan.index("Join")]


def test_zonal_mean_counts_repeats_once_and_moves_no_paths(obs):
    got = {(r.gx, r.date): (r.value, r.n_obs) for r in zonal_mean(obs).collect()}
    assert got[1, DAY] == (1.5, 2) and got[2, DAY] == (7 * 0.1, 1) and got[3, DAY] == (None, 0)
    assert "granule" not in _later_steps(zonal_mean(obs))


def test_daily_radiance_is_that_of_the_smallest_path_and_moves_no_paths(obs):
    key = lambda r: str(tuple(r))
    want = masked_series(obs, keep=()).select("gx", "gy", "date", "value").collect()
    assert sorted(daily_radiance(obs).collect(), key=key) == sorted(want, key=key)
    assert "granule" not in _later_steps(daily_radiance(obs))
