"""Blackout alerts over batches in any order, with late rows, repeats and restarts."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from nocturne.plans.series import read_obs
from nocturne.streaming.alerts import alert_history, read_alerts, start_alerts, update_alerts, watched_rows

COUNTIES = 7


def _place(cells):
    """Counties made up for the test; every fifth cell is not watched."""
    return cells.where("gx % 5 <> 0").select(F.format_string("%05d", F.col("gy") % COUNTIES).alias("region_code"), "gx", "gy")


def _expected(path):
    return set(duckdb.sql(f"""
        with one as (select distinct gx, gy, date, granule, dn, quality_flag, cloud_mask, snow_flag from '{path}'
                     where gx % 5 <> 0 qualify rank() over (partition by gx, gy, date order by granule) = 1),
        valid as (select gx, gy, date, dn, median(dn) over (partition by gx, gy order by date
                    range between interval 28 days preceding and interval 1 day preceding) as usual
                  from one where quality_flag = 0 and (cloud_mask >> 6) & 3 <= 1 and snow_flag = 0 and dn <> 65535)
        select printf('%05d', gy % {COUNTIES}), date, count(*) as n_cells, count(*) filter (dn < usual / 2) as n_dark
        from valid where usual >= 5 group by all having n_dark > 0 and 2 * n_dark >= n_cells""").fetchall())


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, sf0001, tmp_path):
    alerts = str(tmp_path / "alerts")
    obs = read_obs(spark, sf0001)
    # Rows are dealt at random, the last batch repeats the first.
    parts = [obs.where(F.pmod(F.xxhash64("gx", "gy", "date", "granule"), F.lit(3)) == i) for i in (2, 0, 1)]
    for number, part in enumerate([*parts, parts[0]]):
        update_alerts(part, number, alerts, _place)
        if number == 1:
            half = _rows(read_alerts(spark, alerts))
            update_alerts(part, number, alerts, _place)
            assert _rows(read_alerts(spark, alerts)) == half
    want = _expected(os.path.join(sf0001, "pixel_obs.parquet"))
    assert want and _rows(read_alerts(spark, alerts)) == want != half

    last, seen = {}, set()
    for r in alert_history(spark, alerts).orderBy("batch_id").collect():
        key = r.region_code, r.date
        assert (key in last) == (r.action != "raised") and r.batch_id < 3
        seen.add(r.action)
        if r.action == "withdrawn":
            del last[key]
        else:
            last[key] = r.n_cells, r.n_dark
    assert {(*key, *numbers) for key, numbers in last.items()} == want
    assert seen == {"raised", "corrected", "withdrawn"}


def test_stream_resumes_after_a_stop(spark, sf0001, tmp_path):
    source, alerts, checkpoint = (str(tmp_path / name) for name in ("source", "alerts", "checkpoint"))
    obs = spark.read.parquet(os.path.join(sf0001, "pixel_obs.parquet"))
    for name, years in (("a", "= 2017"), ("b", "> 2017")):
        obs.where(f"year(ingested_at) {years}").coalesce(1).write.parquet(os.path.join(source, name))
        start_alerts(spark, source, alerts, checkpoint, _place).awaitTermination()
    assert _rows(read_alerts(spark, alerts)) == _expected(os.path.join(sf0001, "pixel_obs.parquet"))


def test_rows_of_other_cells_are_dropped_before_any_are_sorted(spark):
    day = dt.date(2017, 1, 1)
    # Made-up rows: two versions of one cell-day, a repeat, a cell that is not watched and one without a place.
    cells = [(1, 1, "b", 7), (1, 1, "a", 5), (1, 1, "a", 5), (2, 1, "a", 3), (None, 1, "a", 3)]
    batch = spark.createDataFrame([(gx, gy, day, granule, dn, 0, 0, 0) for gx, gy, granule, dn in cells],
                                  "gx int, gy int, date date, granule string, dn int, quality_flag int, cloud_mask int, snow_flag int")
    watched = spark.createDataFrame([(1, 1, "01001"), (1, 1, "01003"), (9, 9, "01001")], "gx int, gy int, region_code string")
    found = watched_rows(batch, watched)
    assert sorted((r.region_code, r.gx, r.gy, r.granule, r.dn) for r in found.collect()) == [
        ("01001", 1, 1, "a", 5), ("01003", 1, 1, "a", 5)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("LeftSemi") and "SortMergeJoin" not in plan[plan.rindex("Aggregate"):]
