"""Spatial joins against brute-force answers computed in plain Python.

Shapes are drawn in grid units and stored in degrees, as the county and
built-up layers are, including corners rounded to six decimals.
"""

import os
from fractions import Fraction

from nocturne.operators import spatial as geo


def deg(x, y, digits=6):
    return {"x": round(-180 + x / 240, digits), "y": round(90 - y / 240, digits)}


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Counties near the seam between tiles h09v06 and h10v06 (x = 24000).
SHAPES = {
    "01001": [box(23990, 15360, 23995, 15440)],
    "01003": [box(23995, 15364, 24000, 15440)],
    "12011": [box(23995, 15360, 24005, 15364)],
    "12086": [[(24000, 15364), (24010, 15364), (24010, 15369), (24000, 15364)]],
    "12099": [box(24005, 15360, 24010, 15364), box(24007, 15361, 24008, 15362)],
}
MASK = [box(23992, 15361, 23998, 15363)]


def layer(spark, shapes, srid=4326):
    rows = []
    for i, (code, rings) in enumerate(shapes.items()):
        rows.append((i, code, "QA", srid, [[[deg(x, y) for x, y in r] for r in rings]]))
    return spark.createDataFrame(
        rows, "feature_id long, region_code string, state string, srid int, "
              "geom array<array<array<struct<x:double,y:double>>>>")


def cells(spark):
    pts = [(x, y) for x in range(23985, 24015) for y in range(15355, 15375)]
    return spark.createDataFrame(pts, "gx int, gy int"), pts


def inside(px, py, rings):
    """Even-odd rule over all rings, exact arithmetic."""
    odd = False
    for r in rings:
        for (x1, y1), (x2, y2) in zip(r, r[1:]):
            if (y1 > py) != (y2 > py):
                xc = Fraction(x1) + (Fraction(py) - y1) * (x2 - x1) / (y2 - y1)
                if px < xc:
                    odd = not odd
    return odd


def seg_meets_box(p, q, x0, y0, x1, y1):
    """Closed segment meets closed box: sample-free exact test by clipping."""
    (ax, ay), (bx, by) = p, q
    t0, t1 = Fraction(0), Fraction(1)
    for a, d, lo, hi in ((ax, bx - ax, x0, x1), (ay, by - ay, y0, y1)):
        if d == 0:
            if not (lo <= a <= hi):
                return False
            continue
        ta, tb = Fraction(lo - a, d), Fraction(hi - a, d)
        t0, t1 = max(t0, min(ta, tb)), min(t1, max(ta, tb))
    return t0 <= t1


def test_centre_in_polygon_membership(spark):
    df, pts = cells(spark)
    got = {(r.region_code, r.gx, r.gy) for r in geo.clip_to_regions(df, geo.read_polygons(layer(spark, SHAPES))).collect()}
    want = {(code, x, y) for code, rings in SHAPES.items() for x, y in pts
            if inside(Fraction(2 * x + 1, 2), Fraction(2 * y + 1, 2), rings)}
    assert got == want
    # The hole of 12099 keeps its one cell out.
    assert ("12099", 24007, 15361) not in got and ("12099", 24006, 15361) in got


def test_cells_touching_the_mask(spark):
    df, pts = cells(spark)
    mask = layer(spark, {"m": MASK}).select("geom")
    got = {(r.gx, r.gy) for r in geo.cells_in_mask(df, mask).collect()}
    ring = MASK[0]
    want = set()
    for x, y in pts:
        touch = any(seg_meets_box(p, q, x, y, x + 1, y + 1) for p, q in zip(ring, ring[1:]))
        if touch or inside(Fraction(2 * x + 1, 2), Fraction(2 * y + 1, 2), [ring]):
            want.add((x, y))
    assert got == want
    assert len(got) == 32


def test_tiles_need_positive_overlap(spark):
    tiles = spark.createDataFrame([("h09v06", 9, 6), ("h10v06", 10, 6), ("h09v07", 9, 7)], "tile_id string, h int, v int")
    pairs = {(r.region_code, r.tile_id) for r in geo.region_tiles(geo.read_polygons(layer(spark, SHAPES)), tiles).collect()}
    assert pairs == {("01001", "h09v06"), ("01003", "h09v06"), ("12011", "h09v06"), ("12011", "h10v06"),
                     ("12086", "h10v06"), ("12099", "h10v06")}
    multi = geo.multi_tile_regions(spark.createDataFrame(sorted(pairs), "region_code string, tile_id string"))
    assert [r.region_code for r in multi.collect()] == ["12011"]


def test_polygon_inside_one_tile_without_edges_in_it(spark):
    # A county covering a whole tile and more: no edge enters the tile box.
    tiles = spark.createDataFrame([("h09v06", 9, 6)], "tile_id string, h int, v int")
    big = {"99001": [box(21000, 13000, 25000, 17000)]}
    pairs = geo.region_tiles(geo.read_polygons(layer(spark, big)), tiles).collect()
    assert [(r.region_code, r.tile_id) for r in pairs] == [("99001", "h09v06")]


def test_spurs_and_holes_have_no_area_in_a_tile(spark):
    tiles = spark.createDataFrame([("h09v06", 9, 6), ("h10v06", 10, 6)], "tile_id string, h int, v int")
    seam, y = 24000, 15000
    body = [(seam - 50, y), (seam - 50, y + 20), (seam - 10, y + 20)]
    shapes = {
        # Runs into the next tile and back on the same line.
        "00001": [[*body, (seam - 10, y + 10), (seam + 30, y + 15), (seam - 10, y + 10), (seam - 10, y)]],
        # Runs into it as a sliver, a thousandth of a cell wide, but slanting.
        "00002": [[*body, (seam - 10, y + 10), (seam + 30, y + 15), (seam - 10, y + 10.1), (seam - 10, y)][::-1]],
        # Has nothing there but a hole as large as the part of its shell.
        "00003": [[(seam - 50, y), (seam - 50, y + 20), (seam + 10, y + 20), (seam + 10, y)],
                  [(seam, y), (seam + 10, y), (seam + 10, y + 20), (seam, y + 20)]],
    }
    rows = [(1, code, "QA", 4326, [[[(x / 240 - 180, 90 - v / 240) for x, v in [*ring, ring[0]]] for ring in rings]])
            for code, rings in shapes.items()]
    features = spark.createDataFrame(rows, f"feature_id long, region_code string, state string, srid int, geom {geo.GEOM_TYPE}")
    pairs = {(r.region_code, r.tile_id) for r in geo.region_tiles(geo.read_polygons(features), tiles).collect()}
    assert pairs == {("00001", "h09v06"), ("00002", "h09v06"), ("00002", "h10v06"), ("00003", "h09v06")}


def test_mercator_features_are_converted(spark):
    import math

    r = 6378137.0

    def merc(x, y):
        lon, lat = -180 + x / 240, 90 - y / 240
        return {"x": math.radians(lon) * r, "y": r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))}

    rows = [(1, "01001", "QA", 3857, [[[merc(x, y) for x, y in SHAPES["01001"][0]]]])]
    df = spark.createDataFrame(rows, "feature_id long, region_code string, state string, srid int, "
                                     "geom array<array<array<struct<x:double,y:double>>>>")
    poly = geo.read_polygons(df).first()
    assert abs(poly.west - (-180 + 23990 / 240)) < 1e-9 and abs(poly.north - (90 - 15360 / 240)) < 1e-9
    c, pts = cells(spark)
    got = geo.clip_to_regions(c, geo.read_polygons(df)).count()
    assert got == sum(1 for x, y in pts if 23990 <= x < 23995 and 15360 <= y < 15440)


def test_unknown_reference_system_fails(spark):
    import pytest

    bad = layer(spark, {"01001": SHAPES["01001"]}, srid=2154)
    with pytest.raises(Exception, match="unsupported srid"):
        geo.read_polygons(bad).collect()


def test_grid_covers_extent_with_serial_index(spark):
    # Corners on eighths of a degree are exact in binary, so the extent is exactly 30 x 30 cells.
    shapes = {"01001": [box(23970, 15360, 24000, 15390)]}
    g = geo.build_grid(geo.read_polygons(layer(spark, shapes))).orderBy("index").collect()
    assert len(g) == 30 * 30
    assert (g[0].gx, g[0].gy, g[0]["index"]) == (23970, 15360, 0)
    assert (g[31].gx, g[31].gy) == (23971, 15361)
    assert g[-1]["index"] == 899 and (g[-1].gx, g[-1].gy) == (23999, 15389)


def test_urban_series_files_each_county_once(spark, sf0001, tmp_path):
    from nocturne.plans import spatial as jobs

    root = str(tmp_path / "urban")
    first = jobs.urban_series(spark, sf0001, out_root=root)
    by_region = os.path.join(root, "by_region")
    files = sorted(os.path.relpath(os.path.join(d, f), by_region)
                   for d, _, fs in os.walk(by_region) for f in fs if f.endswith(".parquet"))
    assert files
    filed = spark.read.option("basePath", by_region).schema(
        "xy_id string, gx int, gy int, date date, value double, state string, region_code string"
    ).parquet(by_region)
    members = jobs.membership(spark, sf0001)
    want = first.join(members, ["gx", "gy"]).select("region_code", "gx", "gy", "date")
    assert filed.select("region_code", "gx", "gy", "date").exceptAll(want).count() == 0
    assert want.exceptAll(filed.select("region_code", "gx", "gy", "date")).count() == 0

    n_first = first.count()
    again = jobs.urban_series(spark, sf0001, out_root=root)
    files_again = sorted(os.path.relpath(os.path.join(d, f), by_region)
                         for d, _, fs in os.walk(by_region) for f in fs if f.endswith(".parquet"))
    assert files_again == files
    assert again.count() == n_first
