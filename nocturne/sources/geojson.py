"""GeoJSON layers, as desktop mapping tools exchange them.

A shape is held as polygons, rings and vertices, as in the other layers: the first ring of a
polygon is its shell and the others are holes. Coordinates are degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTS = "array<array<double>>"
OPTIONS = {"ignoreNullFields": "false"}


def _turn(ring: Column) -> Column:
    """Twice the area of a closed ring: above 0 if it runs anticlockwise, seen with north up."""
    start = F.get(ring, F.lit(0))

    def piece(a: Column, b: Column) -> Column:
        return (a["x"] - start["x"]) * (b["y"] - start["y"]) - (b["x"] - start["x"]) * (a["y"] - start["y"])

    # The last vertex has none after it.
    pieces = F.zip_with(ring, F.slice(ring, F.lit(2), F.size(ring)), piece)
    return F.aggregate(pieces, F.lit(0.0), lambda total, p: total + F.coalesce(p, F.lit(0.0)))


def wind_rings(geom: Column) -> Column:
    """Shells anticlockwise and holes clockwise; a ring that is turned round keeps its first vertex."""
    def wound(ring: Column, place: Column) -> Column:
        wrong = F.when(place == 0, _turn(ring) < 0).otherwise(_turn(ring) > 0)
        return F.when(wrong, F.reverse(ring)).otherwise(ring)

    return F.transform(geom, lambda polygon: F.transform(polygon, wound))


def write_geojson(features: DataFrame, path: str, layer: str, key: str) -> None:
    """Write one GeoJSON file per value of ``layer``, its features in the order of ``key``, to a new folder.

    ``geom`` becomes the geometry and every other column but ``layer`` a property. Each file is a single document
    that is put together in memory, as the tools that open it do; choose ``layer`` so that this is possible.
    """
    names = [c for c in features.columns if c not in ("geom", layer)]
    vertices = F.transform(wind_rings(F.col("geom")), lambda polygon: F.transform(
        polygon, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))))
    shape = F.when(F.col("geom").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), vertices.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*names).alias("properties"), shape.alias("geometry"))
    rows = features.select(layer, F.struct(F.col(key).alias("key"), F.to_json(feature, OPTIONS).alias("json")).alias("row"))
    listed = F.transform(F.array_sort(F.collect_list("row")), lambda row: row["json"])
    text = F.concat(F.lit('{"type":"FeatureCollection","features":[\n'), F.array_join(listed, ",\n"), F.lit("\n]}"))
    rows.groupBy(layer).agg(text.alias("value")).write.partitionBy(layer).text(path)


def read_geojson(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """The features of the GeoJSON files under ``path``: the named properties, and ``geom``.

    ``properties`` lists names and types, such as ``region_code string, light double``; codes read as text
    keep their leading zeros. Polygons and multipolygons are read. A feature of another kind or without a geometry has
    a null ``geom``, and a file that is not JSON fails the job.
    """
    schema = (f"features array<struct<properties: struct<{properties}>, "
              "geometry: struct<type: string, coordinates: string>>>")
    files = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST") \
        .option("recursiveFileLookup", True).json(path)
    found = files.select(F.inline("features"))
    kind, text = F.col("geometry.type"), F.col("geometry.coordinates")
    polygons = (F.when(kind == "MultiPolygon", F.from_json(text, f"array<array<{POINTS}>>"))
                .when(kind == "Polygon", F.array(F.from_json(text, f"array<{POINTS}>"))))
    geom = F.transform(polygons, lambda polygon: F.transform(polygon, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return found.select("properties.*", geom.alias("geom"))
