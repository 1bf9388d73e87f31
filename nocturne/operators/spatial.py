"""Spatial joins between polygon layers, tile boxes and grid cells.

Everything works in grid units, ``x = 240 * (lon + 180)`` and
``y = 240 * (90 - lat)``, where a cell ``(gx, gy)`` is the square
``[gx, gx+1] x [gy, gy+1]``. Vertices within ``SNAP`` of a cell corner are
moved onto it, so that a polygon drawn along cell edges touches them exactly.

Joins never pair every cell with every polygon, and no cell meets a whole outline. Each edge is
handed to the grid rows that it crosses; a row's crossings, in order, give the spans of cells
inside the polygon. Cells then meet spans by an equi-join on the row and a stretch of ``STRETCH``
columns. Both sides are shuffled: Spark sizes the spans by the few polygons they come from and would
broadcast them however many they are.

Three predicates are kept apart, as they answer different questions:

* ``clip_to_regions``: the cell centre is inside (even-odd rule, holes out);
* ``region_tiles``: the intersection with a tile box has positive area;
* ``cells_in_mask``: the closed cell square shares any point with the polygon.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions.codes import CODE_STRIP, normalize_region_code
from nocturne.functions.grid import CELLS_PER_DEGREE, CELLS_PER_TILE, cell_id
from nocturne.session import shuffle_width

EARTH_RADIUS = 6378137.0
SNAP = 1e-3
# Columns of a grid row that share a join key.
STRETCH = 256
# In cells; what is smaller is a rounding error.
LEAST_AREA = 1e-6


# ---------------------------------------------------------------- reprojection

def _mercator_to_degrees(p: Column) -> Column:
    lon = F.degrees(p["x"] / F.lit(EARTH_RADIUS))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(p["y"] / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))
    return F.struct(lon.alias("x"), lat.alias("y"))


def map_vertices(geom: Column, fn) -> Column:
    """Apply ``fn`` to every vertex, keeping polygon, ring and vertex order."""
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)))


GEOM_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def reproject(geom: Column | str = "geom", srid: Column | str = "srid") -> Column:
    """Web Mercator (3857) metres to degrees; 4326 unchanged; any other system fails."""
    g = F.col(geom) if isinstance(geom, str) else geom
    s = F.col(srid) if isinstance(srid, str) else srid
    unsupported = F.raise_error(F.concat(F.lit("unsupported srid: "), s.cast("string"))).cast(GEOM_TYPE)
    return F.when(s == 4326, g).when(s == 3857, map_vertices(g, _mercator_to_degrees)).otherwise(unsupported)


def reproject_features(features: DataFrame) -> DataFrame:
    """Features in degrees; rows without a shape are dropped first."""
    return features.where(F.col("geom").isNotNull()).withColumn("geom", reproject("geom", "srid"))


def geom_extent(geom: Column | str = "geom") -> Column:
    """West, south, east, north over every vertex of a geometry in degrees."""
    g = F.col(geom) if isinstance(geom, str) else geom
    pts = F.flatten(F.flatten(g))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("west"), F.array_min(ys).alias("south"),
        F.array_max(xs).alias("east"), F.array_max(ys).alias("north"),
    )


def read_polygons(counties: DataFrame, chars: str = CODE_STRIP) -> DataFrame:
    """County features in degrees with normalised codes and extents."""
    feats = reproject_features(counties).withColumn(
        "region_code", normalize_region_code("region_code", chars)
    )
    ext = geom_extent("geom")
    return feats.select(
        F.col("feature_id").cast("bigint").alias("feature_id"), "region_code", "state", "geom",
        ext["west"].alias("west"), ext["south"].alias("south"),
        ext["east"].alias("east"), ext["north"].alias("north"),
    )


# ---------------------------------------------------------------- grid geometry

def _snap(v: Column, tol: float) -> Column:
    r = F.rint(v)
    return F.when(F.abs(v - r) <= F.lit(tol), r).otherwise(v)


def _to_grid(p: Column, tol: float) -> Column:
    x = (p["x"] + F.lit(180.0)) * F.lit(float(CELLS_PER_DEGREE))
    y = (F.lit(90.0) - p["y"]) * F.lit(float(CELLS_PER_DEGREE))
    return F.struct(_snap(x, tol).alias("x"), _snap(y, tol).alias("y"))


def _ring_edges(ring: Column) -> Column:
    """Edges of a ring, closing it if the last vertex is not the first."""
    n = F.size(ring)

    def edge(i):
        a = F.element_at(ring, i)
        b = F.element_at(ring, (i % n) + 1)
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))

    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), edge)).otherwise(
        F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
    )


def polygon_parts(features: DataFrame, keys: list[str], snap: float = SNAP) -> DataFrame:
    """One row per polygon of each feature, in grid units: its edges (shell and
    holes together, and by ring) and its bounding box. ``features.geom`` is in degrees."""
    parts = features.where(F.col("geom").isNotNull()).select(*keys, F.posexplode("geom").alias("part", "poly"))
    grid = parts.withColumn("poly", F.transform("poly", lambda r: F.transform(r, lambda p: _to_grid(p, snap))))
    rings = F.transform("poly", _ring_edges)
    pts = F.flatten("poly")
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return grid.select(
        *keys, "part", F.flatten(rings).alias("edges"), rings.alias("rings"),
        F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"),
    ).where(F.size("edges") > 0)


def area_in_box(edges: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Area that a ring shares with a box.

    Integrates, over the rows of the box, how far right of ``xmin`` each edge runs, at most to ``xmax``; edges
    that go down count against those that go up. What has no width adds nothing.
    """
    width = xmax - xmin

    def reach(u: Column) -> Column:
        """Integral from 0 to ``u`` of a value that follows ``u`` between 0 and ``width``."""
        inside = F.least(F.greatest(u, F.lit(0.0)), width)
        return inside * inside / 2 + F.greatest(u - width, F.lit(0.0)) * width

    def part(total: Column, e: Column) -> Column:
        low, high = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
        top, bottom = F.greatest(low, ymin), F.least(high, ymax)
        slope = (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        start, end = (e["x1"] + (y - e["y1"]) * slope - xmin for y in (top, bottom))
        level = F.least(F.greatest((start + end) / 2, F.lit(0.0)), width)
        across = F.when(F.abs(end - start) > 1e-9, (reach(end) - reach(start)) / (end - start)).otherwise(level)
        area = F.when(e["y2"] > e["y1"], across).otherwise(-across) * (bottom - top)
        return total + F.when((low < high) & (top < bottom), area).otherwise(0.0)

    return F.abs(F.aggregate(edges, F.lit(0.0), part))


def _blocks(lo: Column, hi: Column, size: int) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def _rows(lo: Column, hi: Column) -> Column:
    """The whole numbers from ``lo`` to ``hi``, none if ``hi`` is smaller."""
    first, last = F.ceil(lo).cast("int"), F.floor(hi).cast("int")
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _edges(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per edge, with its ends ``low`` and ``high`` in y."""
    return parts.select(*keys, F.inline("edges")).select(
        "*", F.least("y1", "y2").alias("low"), F.greatest("y1", "y2").alias("high"))


def _x_at(y: Column) -> Column:
    """Where an edge that is not level passes ``y``; exact at its ends and where whole numbers meet."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    return F.when(y == y2, x2).otherwise(x1 + (y - y1) * (x2 - x1) / (y2 - y1))


def inner_spans(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The cells whose centres lie in a polygon, as spans ``first`` to ``last`` of the row ``gy``.

    ``keys`` tell the polygons apart. Even-odd rule over all rings, so holes are left out. Edges are half-open
    in y and spans in x: a centre on a border that two polygons share belongs to exactly one of them.
    """
    # A row's centre line is crossed by edges that start on or before it and end beyond it.
    crossed = _edges(parts, keys).select("*", F.explode(_rows(F.col("low") - 0.5, F.col("high") - 0.5)).alias("gy"))
    centre = F.col("gy") + 0.5
    crossings = crossed.where(centre < F.col("high")).select(*keys, "gy", _x_at(centre).alias("x"))
    lines = crossings.groupBy(*keys, "gy").agg(F.sort_array(F.collect_list("x")).alias("xs"))
    pairs = lines.select(*keys, "gy", "xs", F.explode(F.sequence(F.lit(0), F.size("xs") - 2, F.lit(2))).alias("i"))
    start, end = F.get("xs", F.col("i")), F.get("xs", F.col("i") + 1)
    spans = pairs.select(*keys, "gy", F.ceil(start - 0.5).cast("int").alias("first"),
                         (F.ceil(end - 0.5) - 1).cast("int").alias("last"))
    return spans.where("first <= last")


def border_spans(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The cells whose closed squares an edge of a polygon meets, as spans ``first`` to ``last`` of the row ``gy``."""
    met = _edges(parts, keys).select("*", F.explode(_rows(F.col("low") - 1, F.col("high"))).alias("gy"))
    level = F.col("low") == F.col("high")
    above = F.when(level, F.col("x1")).otherwise(_x_at(F.greatest("low", F.col("gy").cast("double"))))
    below = F.when(level, F.col("x2")).otherwise(_x_at(F.least("high", F.col("gy") + 1.0)))
    return met.select(*keys, "gy", F.ceil(F.least(above, below) - 1).cast("int").alias("first"),
                      F.floor(F.greatest(above, below)).cast("int").alias("last"))


def _numbered(features: DataFrame, *keep: str) -> DataFrame:
    """Features with a number each, dealt over the tasks before they grow into edges and rows."""
    rows = features.select(*keep, "geom", F.monotonically_increasing_id().alias("feature"))
    return rows.repartition(shuffle_width(features.sparkSession), "feature")


def _meet(cells: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join distinct cells to the spans that hold them."""
    spans = spans.select("*", F.explode(_blocks(F.col("first"), F.col("last"), STRETCH)).alias("stretch"))
    spans = spans.withColumnRenamed("gy", "row").alias("s")
    cells = cells.select("gx", "gy").distinct()
    stretch = F.floor(F.col("gx") / STRETCH)
    return cells.join(spans.hint("merge"), (F.col("gy") == F.col("s.row")) & (stretch == F.col("s.stretch"))
                      & F.col("gx").between(F.col("s.first"), F.col("s.last")), how)


# ---------------------------------------------------------------- the joins

def clip_to_regions(cells: DataFrame, regions: DataFrame, snap: float = SNAP) -> DataFrame:
    """Cells whose centre lies inside a feature of the code (holes excluded).

    ``cells`` has gx, gy; ``regions`` has region_code and geom in degrees.
    One row per (region_code, gx, gy), however many features contain it.
    """
    numbered = _numbered(regions, "region_code")
    keys = ["region_code", "feature", "part"]
    spans = inner_spans(polygon_parts(numbered, keys[:2], snap), keys)
    return _meet(cells, spans, "inner").select("region_code", "gx", "gy").distinct()


def cells_in_mask(cells: DataFrame, mask: DataFrame, snap: float = SNAP) -> DataFrame:
    """Cells whose closed square shares any point with a mask polygon.

    Contact counts: an edge or corner touch, a polygon inside the cell, or the
    cell inside the polygon. Overlapping polygons never repeat a cell.
    """
    numbered = _numbered(mask)
    keys = ["feature", "part"]
    parts = polygon_parts(numbered, keys[:1], snap)
    spans = inner_spans(parts, keys).unionByName(border_spans(parts, keys))
    return _meet(cells, spans.select("gy", "first", "last").distinct(), "left_semi")


def tile_boxes(tiles: DataFrame) -> DataFrame:
    """Tile boxes in grid units from their h and v numbers."""
    return tiles.select(
        "tile_id", "h", "v",
        (F.col("h") * CELLS_PER_TILE).cast("double").alias("tx0"),
        (F.col("v") * CELLS_PER_TILE).cast("double").alias("ty0"),
        ((F.col("h") + 1) * CELLS_PER_TILE).cast("double").alias("tx1"),
        ((F.col("v") + 1) * CELLS_PER_TILE).cast("double").alias("ty1"),
    )


def region_tiles(regions: DataFrame, tiles: DataFrame, snap: float = SNAP) -> DataFrame:
    """Tiles whose box meets the code's pooled features with positive area.

    The union of a code's features overlaps a box with positive area exactly
    when one of its polygons does: its shell's area in the box less that of its holes. Touching
    along an edge or at a corner does not count, nor does a spur without width.
    Candidate tiles come from the bounding box, so the join is by tile key.
    """
    parts = polygon_parts(regions, ["region_code"], snap)
    cand = parts.select(
        "*",
        F.explode(_blocks(F.col("xmin"), F.col("xmax"), CELLS_PER_TILE)).alias("h"),
    ).select(
        "*",
        F.explode(_blocks(F.col("ymin"), F.col("ymax"), CELLS_PER_TILE)).alias("v"),
    )
    boxes = tile_boxes(tiles)
    pairs = cand.join(boxes, ["h", "v"])
    box = [F.col(c) for c in ("tx0", "ty0", "tx1", "ty1")]
    areas = F.transform("rings", lambda ring: area_in_box(ring, *box))
    area = 2 * F.get(areas, F.lit(0)) - F.aggregate(areas, F.lit(0.0), lambda total, a: total + a)
    return pairs.where(area > LEAST_AREA).select("region_code", "tile_id").distinct()


def multi_tile_regions(pairs: DataFrame, min_tiles: int = 2) -> DataFrame:
    """Codes paired with at least ``min_tiles`` distinct tiles."""
    return (
        pairs.groupBy("region_code")
        .agg(F.count_distinct("tile_id").alias("n_tiles"))
        .where(F.col("n_tiles") >= min_tiles)
    )


def build_grid(regions: DataFrame) -> DataFrame:
    """Cover each code's pooled extent with cells: a serial index and an id.

    Columns run from ``floor(240*(west+180))`` to ``ceil(240*(east+180)) - 1``
    and rows likewise from the north; ``index = row * ncols + col``. Each code's
    rows expand from one extent row, so the work is the grid size itself.
    """
    ext = regions.groupBy("region_code").agg(
        F.min("west").alias("west"), F.max("east").alias("east"),
        F.min("south").alias("south"), F.max("north").alias("north"),
    )
    c0 = F.floor((F.col("west") + 180.0) * CELLS_PER_DEGREE).cast("int")
    c1 = F.ceil((F.col("east") + 180.0) * CELLS_PER_DEGREE).cast("int") - 1
    r0 = F.floor((90.0 - F.col("north")) * CELLS_PER_DEGREE).cast("int")
    r1 = F.ceil((90.0 - F.col("south")) * CELLS_PER_DEGREE).cast("int") - 1
    bounds = ext.select("region_code", c0.alias("c0"), c1.alias("c1"), r0.alias("r0"), r1.alias("r1"))
    # A county's rows are spread over the full shuffle width before the columns
    # are expanded, so no single task builds a whole large county; the shuffle
    # moves one small row per grid row.
    rows = bounds.select("*", F.explode(F.sequence("r0", "r1")).alias("gy")).repartition(
        shuffle_width(regions.sparkSession), "region_code", "gy")
    cells = rows.select("*", F.explode(F.sequence("c0", "c1")).alias("gx"))
    ncols = F.col("c1") - F.col("c0") + 1
    index = (F.col("gy") - F.col("r0")).cast("bigint") * ncols + (F.col("gx") - F.col("c0"))
    return cells.select("region_code", index.alias("index"), "gx", "gy", cell_id("gx", "gy").alias("xy_id"))


def union_grids(*grids: DataFrame) -> DataFrame:
    """Per-tile grids of a county merged into one, without repeated cells."""
    if not grids:
        raise ValueError("union_grids needs at least one grid")
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g, allowMissingColumns=True)
    return out.dropDuplicates(["region_code", "xy_id"])


__all__ = [
    "build_grid",
    "cells_in_mask",
    "clip_to_regions",
    "geom_extent",
    "multi_tile_regions",
    "read_polygons",
    "region_tiles",
    "reproject",
    "reproject_features",
    "tile_boxes",
    "union_grids",
]
