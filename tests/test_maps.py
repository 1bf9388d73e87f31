"""GeoJSON layers and clusters of changed cells."""

import glob
import json
import math
import os
import random

import pytest

from nocturne.operators import hotspots
from nocturne.operators.spatial import GEOM_TYPE
from nocturne.plans import maps
from nocturne.sources.geojson import read_geojson, write_geojson

SHELL = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
HOLE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]


def _documents(path):
    for name in glob.glob(f"{path}/*/part-*"):
        with open(name, encoding="utf-8") as f:
            yield json.load(f)


def test_layers_come_back_whole_and_wound(spark, tmp_path):
    path = str(tmp_path / "layer")
    shapes = [("01", "01001", 1.5, [[SHELL[::-1], HOLE]]), ("01", "01003", None, [[SHELL], [HOLE]]), ("12", "12011", 2.0, None)]
    write_geojson(spark.createDataFrame(shapes, f"state string, code string, light double, geom {GEOM_TYPE}"), path, "state", "code")
    documents = sorted(_documents(path), key=lambda d: d["features"][0]["properties"]["code"])
    assert [[f["properties"] for f in d["features"]] for d in documents] == [
        [{"code": "01001", "light": 1.5}, {"code": "01003", "light": None}], [{"code": "12011", "light": 2.0}]]
    assert documents[1]["features"][0]["geometry"] is None
    got = {r.code: r.geom and [[[tuple(p) for p in ring] for ring in polygon] for polygon in r.geom]
           for r in read_geojson(spark, path, "code string").collect()}
    assert got == {"01001": [[SHELL, HOLE[::-1]]], "01003": [[SHELL], [HOLE]], "12011": None}


def test_files_of_other_programs_are_read(spark, tmp_path):
    text = {"type": "FeatureCollection", "name": "x", "features": [
        {"type": "Feature", "properties": {"code": "00007", "more": 1},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0, 9], [1, 0, 9], [1, 1.5, 9], [0, 0, 9]]]}},
        {"type": "Feature", "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}}]}
    (tmp_path / "a.geojson").write_text(json.dumps(text, indent=1))
    rows = {r.code: r.geom for r in read_geojson(spark, str(tmp_path), "code string").collect()}
    assert rows[None] is None and [tuple(p) for p in rows["00007"][0][0]] == [(0, 0), (1, 0), (1, 1.5), (0, 0)]
    (tmp_path / "b.geojson").write_text("no json")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_geojson(spark, str(tmp_path), "code string").collect()


def test_map_has_every_county(spark, sf0001, tmp_path):
    from nocturne.plans.spatial import read_polygons, urban_radiance_trend

    path = str(tmp_path / "map")
    rows = {r.region_code: r for r in maps.light_change_map(spark, sf0001, path).collect()}
    polygons = read_polygons(spark, sf0001).collect()
    assert set(rows) == {p.region_code for p in polygons}
    assert sum(len(r.geom) for r in rows.values()) == sum(len(p.geom) for p in polygons)
    days = {}
    for r in urban_radiance_trend(spark, sf0001).where("mean_value is not null").collect():
        days.setdefault((r.region_code, r.date.year), []).append(r.mean_value)
    for code, row in rows.items():
        for year, got in ((2017, row.light_2017), (2018, row.light_2018)):
            values = days.get((code, year))
            assert got == (pytest.approx(sum(values) / len(values)) if values else None)
    assert any(r.ratio for r in rows.values()) and sum(len(d["features"]) for d in _documents(path)) == len(rows)


def _scores(cells, radius):
    n = len(cells)
    mean = sum(cells.values()) / n
    spread = math.sqrt(sum((v - mean) ** 2 for v in cells.values()) / n)
    out = {}
    for x, y in cells:
        near = [v for (a, b), v in cells.items() if (a - x) ** 2 + (b - y) ** 2 <= radius * radius]
        k = len(near)
        out[x, y] = k, None if k == n or spread == 0 else (sum(near) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1)))
    return out


@pytest.mark.parametrize("equal", [False, True])
def test_scores_match_all_pairs(spark, equal):
    draw = random.Random(5)
    # Around a corner where four squares meet, and one cell far away.
    corner = 2 * hotspots.SQUARE
    cells = {(corner + draw.randrange(-60, 60), corner + draw.randrange(-60, 60)): 1.0 if equal else draw.random()
             for _ in range(500)} | {(5, 3): 1.0}
    rows = spark.createDataFrame([(*c, v) for c, v in cells.items()], "gx int, gy int, ratio double")
    got = {(r.gx, r.gy): (r.n_near, r.score) for r in hotspots.hotspots(rows).collect()}
    want = _scores(cells, 24)
    assert got.keys() == want.keys()
    for cell, (near, score) in want.items():
        assert got[cell] == (near, score if score is None else pytest.approx(score, abs=1e-9))


def test_lone_cell_has_no_score(spark):
    rows = spark.createDataFrame([(1, 1, 0.5)], "gx int, gy int, ratio double")
    assert [tuple(r) for r in hotspots.hotspots(rows).collect()] == [(1, 1, 0.5, 1, None)]


def test_hotspots_cover_lit_built_up_cells(spark, sf0001):
    rows = maps.decline_hotspots(spark, sf0001).collect()
    obs = os.path.join(sf0001, "pixel_obs.parquet")
    import duckdb

    ratios = duckdb.sql(f"""
        with one as (select distinct gx, gy, date, granule, dn, quality_flag, cloud_mask, snow_flag from '{obs}'
                     qualify rank() over (partition by gx, gy, date order by granule) = 1),
        valid as (select * from one where quality_flag = 0 and (cloud_mask >> 6) & 3 <= 1 and snow_flag = 0 and dn <> 65535)
        select gx, gy, avg(dn) filter (year(date) = 2018) / avg(dn) filter (year(date) = 2017) as ratio
        from valid group by gx, gy having avg(dn) filter (year(date) = 2017) >= 5 and ratio is not null""").fetchall()
    urban = {(r.gx, r.gy) for r in maps.cells_in_mask(spark, sf0001).collect()}
    want = {(x, y): ratio for x, y, ratio in ratios if (x, y) in urban}
    assert want and {(r.gx, r.gy): r.ratio for r in rows} == pytest.approx(want)
