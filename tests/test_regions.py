import datetime as dt

from nocturne.operators import incidents as inc_ops
from nocturne.operators import regions as reg_ops
from nocturne.operators.series import calendar_axis


def test_windows_keep_days_once_and_no_window_keeps_all(spark):
    axis = calendar_axis(dt.date(2020, 1, 1), dt.date(2020, 1, 30))
    regions = spark.createDataFrame([("00001",), ("00002",)], "region_code string")
    def d(n):
        return dt.date(2020, 1, n)

    windows = spark.createDataFrame([("00001", d(5), d(10)), ("00001", d(8), d(12)), ("00003", d(1), d(2))],
                                    "region_code string, start_date date, end_date date")
    got = reg_ops.within_windows(regions, windows, axis).collect()
    one = sorted(r.date.day for r in got if r.region_code == "00001")
    two = sorted(r.date.day for r in got if r.region_code == "00002")
    assert one == list(range(5, 13)) and two == list(range(1, 31))


def test_calendar_marks_begin_days(spark):
    rows = [("A", "00001", dt.date(2020, 1, 2)), ("A", "00001", dt.date(2020, 1, 2)),
            ("B", "00002", dt.date(2020, 3, 1)), (None, "00003", None)]
    inc = spark.createDataFrame(rows, "region_name string, region_code string, date date")
    cal = inc_ops.incident_calendar(inc, dt.date(2020, 1, 1), dt.date(2020, 1, 3)).collect()
    by = {}
    for r in cal:
        by.setdefault((r.region_name, r.region_code), []).append((r.date.day, r.flag))
    assert sorted(by[("A", "00001")]) == [(1, 0), (2, 1), (3, 0)]
    assert sorted(by[("B", "00002")]) == [(1, 0), (2, 0), (3, 0)]
    assert sorted(by[(None, "00003")]) == [(1, 0), (2, 0), (3, 0)]


def test_matched_and_unmatched_requests(spark):
    from nocturne.functions.codes import SPACE_TAB

    req = reg_ops.request_codes(spark.createDataFrame([(" 1001",), ("12011",), ("99999",)], "county_code string"),
                                SPACE_TAB)
    feats = spark.createDataFrame([("01001", [1]), ("12011", [1]), ("55555", None)], "region_code string, geom array<int>")
    regions = reg_ops.region_codes(feats, SPACE_TAB)
    assert sorted(r[0] for r in reg_ops.matched_regions(req, regions).collect()) == ["01001", "12011"]
    assert [r[0] for r in reg_ops.unmatched_regions(req, regions).collect()] == ["99999"]
