"""Outages as connected groups of dark cell-days."""

import datetime as dt
import os
import random

import duckdb
import pytest

from nocturne.operators.components import connected_groups
from nocturne.operators.outages import dark_cell_days, outages
from nocturne.plans import maps

SCHEMA = "gx int, gy int, date date, dn int, usual double"
START = dt.date(2017, 1, 1)


def _groups(nodes, linked):
    """Connected groups by comparing all pairs."""
    left, out = set(nodes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            node = todo.pop()
            group.add(node)
            near = {other for other in left if linked(node, other)}
            left -= near
            todo.extend(near)
        out.append(group)
    return out


def _expected(rows):
    cell_days = {(x, y, date): (dn, usual) for x, y, date, dn, usual in rows}

    def linked(a, b):
        return abs(a[0] - b[0]) <= 10 and abs(a[1] - b[1]) <= 10 and abs((a[2] - b[2]).days) <= 3

    out = set()
    for group in _groups(cell_days, linked):
        first, x, y = min((date, x, y) for x, y, date in group)
        lost = sum(cell_days[c][1] - cell_days[c][0] for c in group)
        out.add((first, x, y, max(c[2] for c in group), len({c[:2] for c in group}), len(group), round(lost * 0.1, 6)))
    return out


def _found(df):
    return [(*r[:6], round(r[6], 6)) for r in df.collect()]


@pytest.mark.parametrize("seed,n,width,days", [(1, 400, 150, 60), (2, 700, 400, 25), (3, 300, 30, 400)])
def test_outages_match_all_pairs(spark, seed, n, width, days):
    draw = random.Random(seed)
    places = {(draw.randrange(width), draw.randrange(width), START + dt.timedelta(draw.randrange(days))) for _ in range(n)}
    rows = [(*place, draw.randrange(40), 100.5) for place in sorted(places)]
    got, want = _found(outages(spark.createDataFrame(rows, SCHEMA))), _expected(rows)
    assert len(got) == len(want) > 1 and set(got) == want


def test_links_end_at_ten_cells_and_three_days(spark):
    steps = {(10, 10, 3): 1, (-10, 10, 3): 1, (11, 0, 0): 2, (0, 11, 0): 2, (0, 0, 4): 2}
    # Pairs at several places of the boxes, each far from the others.
    starts = {(1000 * i + at, 60 + at, 8 + at): step for i, step in enumerate(steps, 1) for at in (0, 205, 410)}
    rows = [(x, y, START + dt.timedelta(t), 1, 10.0) for start, step in starts.items()
            for x, y, t in (start, tuple(a + b for a, b in zip(start, step)))]
    got = _found(outages(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == sum(steps[step] for step in starts.values()) and set(got) == _expected(rows)


def test_no_dark_day_is_no_outage(spark):
    assert outages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(2001, 2000), (2000, 2001), (5, 5), (3000, 3000)]
    found = {}
    for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect():
        found.setdefault(r.root, []).append(r.node)
    assert sorted(sorted(g) for g in found.values()) == [list(range(301)), list(range(1000, 1200)), [2000, 2001]]


def test_dim_and_invalid_days_are_left_out(spark):
    def day(x, t, dn, granule="b", quality=0):
        return (granule, "h09v06", x, 0, START + dt.timedelta(t), dn, quality, 0, 0)

    obs = [day(0, t, 100) for t in range(6)] + [day(0, 6, 49), day(0, 7, 50), day(0, 8, 1, quality=1)]
    # The smaller granule path counts although its value is invalid.
    obs += [day(0, 9, 1), day(0, 9, 100, "a", quality=1)]
    obs += [day(1, t, 4) for t in range(6)] + [day(1, 6, 1)] + [day(2, t, 100) for t in range(6)] + [day(2, 6, 1)]
    table = spark.createDataFrame(obs, "granule string, tile_id string, gx int, gy int, date date, dn int, "
                                       "quality_flag int, cloud_mask int, snow_flag int")
    cells = spark.createDataFrame([(0, 0), (1, 0)], "gx int, gy int")
    assert [tuple(r) for r in dark_cell_days(table, cells).collect()] == [(0, 0, START + dt.timedelta(6), 49, 100.0)]


def test_outages_of_the_tables(spark, odd):
    path = os.path.join(odd, "pixel_obs.parquet")
    rows = duckdb.sql(f"""
        with one as (select distinct gx, gy, date, granule, dn, quality_flag, cloud_mask, snow_flag from '{path}'
                     qualify rank() over (partition by gx, gy, date order by granule) = 1),
        valid as (select *, median(dn) over (partition by gx, gy) as usual, avg(dn) over (partition by gx, gy) as mean
                  from one where quality_flag = 0 and (cloud_mask >> 6) & 3 <= 1 and snow_flag = 0 and dn <> 65535)
        select gx, gy, date, dn, usual from valid where mean >= 5 and dn < usual / 2""").fetchall()
    urban = {(r.gx, r.gy) for r in maps.cells_in_mask(spark, odd).collect()}
    want = _expected([r for r in rows if r[:2] in urban])
    got = _found(maps.outage_events(spark, odd))
    assert len(got) == len(want) > 0 and set(got) == want
