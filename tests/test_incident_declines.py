"""Declines matched to incidents: exact against a brute-force match, and held-out
accuracy against the disaster record."""

import datetime as dt

from pyspark.sql import functions as F

from nocturne.functions.grid import cell_id
from nocturne.operators import changepoints as cp
from nocturne.operators.incidents import incident_declines
from nocturne.plans import models
from nocturne.plans.spatial import membership
from nocturne.sources import inputs
from nocturne.sources.tables import read_table


def test_matches_a_brute_force_scan(spark):
    # Small made-up rows: two counties, one cell in two counties, a null date,
    # a decline exactly 7 and 8 days away, and a tie for the nearest date.
    incidents = spark.createDataFrame(
        [(1, "01001", dt.date(2017, 3, 10), "Hurricane"),
         (2, "01001", None, "Flood"),
         (3, "02002", dt.date(2017, 3, 10), "Fire"),
         (4, "03003", dt.date(2017, 3, 10), "Tornado")],
        "incident_id long, region_code string, date date, incident_type string",
    )
    members = spark.createDataFrame(
        [(1, 1, "01001"), (2, 2, "01001"), (2, 2, "02002"), (3, 3, "02002")],
        "gx int, gy int, region_code string",
    )
    declines = spark.createDataFrame(
        [(1, 1, dt.date(2017, 3, 17), 0.4), (1, 1, dt.date(2017, 3, 18), 0.9),
         (2, 2, dt.date(2017, 3, 7), 0.2), (2, 2, dt.date(2017, 3, 13), 0.3),
         (3, 3, dt.date(2017, 3, 2), 0.8)],
        "gx int, gy int, cp_date date, cp_prob double",
    )
    got = {r["incident_id"]: r for r in incident_declines(incidents, declines, members).collect()}

    inc, mem, dec = incidents.toPandas(), members.toPandas(), declines.toPandas()
    for _, i in inc.iterrows():
        cells = set(map(tuple, mem[mem.region_code == i.region_code][["gx", "gy"]].to_numpy()))
        hits = [d for _, d in dec.iterrows()
                if i.date is not None and (d.gx, d.gy) in cells and abs((d.cp_date - i.date).days) <= 7]
        if i.date is None:
            assert i.incident_id not in got
            continue
        r = got[i.incident_id]
        assert r["n_cells"] == len({(d.gx, d.gy) for d in hits})
        if hits:
            best = min(hits, key=lambda d: (abs((d.cp_date - i.date).days), d.cp_date))
            assert r["nearest"] == best.cp_date
            assert r["max_prob"] == max(d.cp_prob for d in hits)
        else:
            assert r["nearest"] is None and r["max_prob"] is None
    assert got[1]["n_cells"] == 2 and got[1]["nearest"] == dt.date(2017, 3, 7)
    assert got[4]["n_cells"] == 0


def test_hurricanes_line_up_with_declines(spark, sf001):
    """Hurricanes dim the lights; most should meet a decline within a week, and the
    same incidents moved by 60 days should meet almost none."""
    kept = cp.detect_declines(models.fits(spark, sf001), ["gx", "gy"]).cache()
    members = membership(spark, sf001).cache()
    incidents = inputs.read_incidents(read_table(spark, sf001, "incidents")).where(
        (F.col("incident_type") == "Hurricane") & F.col("date").between("2017-01-15", "2018-12-15")
    )
    watched = incidents.join(members.select("region_code").distinct(), "region_code", "left_semi").cache()
    n = watched.count()
    assert n >= 5

    def hit_rate(inc):
        out = incident_declines(inc, kept, members)
        return out.where(F.col("n_cells") > 0).count() / n

    assert hit_rate(watched) >= 0.4
    assert hit_rate(watched.withColumn("date", F.date_add("date", 60))) <= 0.15
