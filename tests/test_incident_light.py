"""Incidents against daily county radiance, checked by brute force on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from nocturne.operators.incidents import disaster_effect, disaster_light_panel, incident_recovery

START = dt.date(2020, 1, 1)
INCIDENTS = "incident_id long, region_code string, date date"


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    daily = [(code, day(n), rng.choice([None, 0.0, 1.0, 2.5, 4.0]))
             for code in ("01001", "01003", "01005") for n in range(60) if rng.random() < 0.7]
    incidents = [(i, rng.choice(["01001", "01003", "99999", None]), day(rng.randrange(-20, 90))) for i in range(40)]
    incidents += [(100, *incidents[0][1:]), (101, "01001", None)]
    return daily, incidents


def test_panel_counts_days_to_the_nearest_incidents(spark, rows):
    daily, incidents = rows
    want = set()
    for code, date, value in daily:
        begins = [d for _, c, d in incidents if c == code and d]
        since = min(((date - d).days for d in begins if d <= date), default=None)
        until = min(((d - date).days for d in begins if d >= date), default=None)
        want.add((code, date, value, int(date in begins), since, until))
    got = disaster_light_panel(spark.createDataFrame(daily, "region_code string, date date, mean_value double"),
                               spark.createDataFrame(incidents, INCIDENTS)).collect()
    assert len(got) == len(daily)
    assert {tuple(r) for r in got} == want


def test_recovery_is_the_first_week_as_bright_as_the_one_before(spark, rows):
    daily, incidents = rows

    def mean(code, start):
        week = [v for c, d, v in daily if c == code and v is not None and 0 <= (d - start).days < 7]
        return sum(week) / len(week) if week else None

    want = {}
    for number, code, date in incidents:
        before = mean(code, date - dt.timedelta(days=7)) if date else None
        if before is None:
            continue
        later = (date + dt.timedelta(days=n) for n in range(90))
        back = next((s for s in later if (m := mean(code, s)) is not None and m >= before * (1 - 1e-6)), None)
        want[number] = (code, date, pytest.approx(before), back, (back - date).days if back else None)
    got = incident_recovery(spark.createDataFrame(incidents, INCIDENTS),
                            spark.createDataFrame(daily, "region_code string, date date, mean_value double")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want) > 5
    assert any(w[3] is None for w in want.values()) or any(w[4] for w in want.values())


def test_no_rows_give_no_rows(spark):
    daily = spark.createDataFrame([], "region_code string, date date, mean_value double")
    incidents = spark.createDataFrame([], INCIDENTS)
    assert disaster_light_panel(daily, incidents).count() == 0
    assert incident_recovery(incidents, daily).count() == 0


def test_effect_compares_struck_with_spared_counties(spark):
    rng = random.Random(8)
    codes = [f"0100{n}" for n in range(8)]
    light = {(code, day(n)): rng.choice([None, 0.0, 1.0, 2.5, 4.0]) for code in codes for n in range(150) if rng.random() < 0.8}
    light |= {(codes[7], day(n)): 0.0 for n in range(150)}
    events = {(rng.choice(["Flood", "Fire "]), rng.choice([*codes[:5], "99999"]), day(rng.randrange(-40, 200))) for _ in range(9)}
    struck = {(code, date) for _, code, date in events}

    def relative(code, date, n):
        base = [v for k in range(-30, 0) if (v := light.get((code, date + dt.timedelta(days=k)))) is not None]
        value = light.get((code, date + dt.timedelta(days=n)))
        return value / (sum(base) / len(base)) if base and sum(base) and value is not None else None

    found = {}
    for kind, code, date in events:
        spared = [c for c in codes if not any(c == other and -30 <= (d - date).days <= 60 for other, d in struck)]
        for n in range(-30, 61):
            own = relative(code, date, n)
            others = [r for c in spared if (r := relative(c, date, n)) is not None]
            if own is not None and others:
                found.setdefault((kind, n), []).append((own, sum(others) / len(others)))
    want = {key: (len(v), *[pytest.approx(sum(x) / len(v)) for x in zip(*v, strict=True)]) for key, v in found.items()}
    rows = [*events, *list(events)[:2], ("Flood", codes[6], None)]
    got = disaster_effect(spark.createDataFrame(rows, "incident_type string, region_code string, date date"),
                          spark.createDataFrame([(*k, v) for k, v in light.items()], "region_code string, date date, mean_value double"))
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want
    assert len(want) > 100
