"""Sinusoidal-tile grid arithmetic and quality flags as column expressions.

Grid units: a tile is ``CELLS_PER_TILE`` cells on a side and spans 10 degrees,
so one degree holds ``CELLS_PER_DEGREE`` cells. ``gx = h * 2400 + col`` and
``gy = v * 2400 + row``; a point ``(x, y)`` in grid units has
``lon = -180 + x / 240`` and ``lat = 90 - y / 240``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_TILE = 2400
TILE_DEGREES = 10
CELLS_PER_DEGREE = CELLS_PER_TILE // TILE_DEGREES

# Raw radiance fill value and the factor that turns counts into radiance.
FILL_DN = 65535
RADIANCE_SCALE = 0.1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_lon(x: Column | str) -> Column:
    return F.lit(-180.0) + _col(x).cast("double") / F.lit(float(CELLS_PER_DEGREE))


def grid_lat(y: Column | str) -> Column:
    return F.lit(90.0) - _col(y).cast("double") / F.lit(float(CELLS_PER_DEGREE))


def lon_to_x(lon: Column | str) -> Column:
    return (_col(lon) + F.lit(180.0)) * F.lit(float(CELLS_PER_DEGREE))


def lat_to_y(lat: Column | str) -> Column:
    return (F.lit(90.0) - _col(lat)) * F.lit(float(CELLS_PER_DEGREE))


def cell_center_lon(gx: Column | str) -> Column:
    return grid_lon(_col(gx).cast("double") + F.lit(0.5))


def cell_center_lat(gy: Column | str) -> Column:
    return grid_lat(_col(gy).cast("double") + F.lit(0.5))


def _five_decimals(halves: Column) -> Column:
    """A number of half cells in degrees, to five decimals. Whole numbers do this far faster than a format string."""
    # A half cell is 1/480 degree, or 625/3 of the last decimal, so no value lies halfway between two roundings.
    units = F.floor((halves * 1250 + 3) / 6)
    return F.concat(F.floor(units / 100_000).cast("string"), F.lit("."), F.lpad((units % 100_000).cast("string"), 5, "0"))


def cell_id(gx: Column | str = "gx", gy: Column | str = "gy") -> Column:
    """Hemisphere letters and absolute centre coordinates to five decimals,
    such as ``W80.03958N25.99792``."""
    east = _col(gx).cast("long") * 2 + 1 - 360 * CELLS_PER_DEGREE
    north = 180 * CELLS_PER_DEGREE - 1 - _col(gy).cast("long") * 2
    return F.concat(
        F.when(east < 0, "W").otherwise("E"), _five_decimals(F.abs(east)),
        F.when(north < 0, "S").otherwise("N"), _five_decimals(F.abs(north)),
    )


def tile_id(h: Column | str, v: Column | str) -> Column:
    """``hHHvVV`` with two-digit numbers."""
    return F.format_string("h%02dv%02d", _col(h), _col(v))


def cell_tile_id(gx: Column | str = "gx", gy: Column | str = "gy") -> Column:
    return tile_id(
        F.floor(_col(gx) / CELLS_PER_TILE).cast("int"),
        F.floor(_col(gy) / CELLS_PER_TILE).cast("int"),
    )


def tile_bounds(h: Column | str, v: Column | str) -> Column:
    """Tile box in degrees as a struct of west, south, east, north."""
    west = _col(h).cast("double") * TILE_DEGREES - 180.0
    north = 90.0 - _col(v).cast("double") * TILE_DEGREES
    return F.struct(
        west.alias("west"),
        (north - TILE_DEGREES).alias("south"),
        (west + TILE_DEGREES).alias("east"),
        north.alias("north"),
    )


def cloud_confidence(mask: Column | str) -> Column:
    """Bits 6-7 of the cloud mask: 0 confident clear to 3 confident cloudy."""
    return F.shiftright(_col(mask), 6).bitwiseAND(3)


def is_valid_observation(
    dn: Column | str = "dn",
    quality_flag: Column | str = "quality_flag",
    cloud_mask: Column | str = "cloud_mask",
    snow_flag: Column | str = "snow_flag",
    max_cloud: int = 1,
    fill_value: int | None = FILL_DN,
) -> Column:
    """Good quality, cloud confidence at most ``max_cloud``, no snow, not fill."""
    ok = (
        (_col(quality_flag) == 0)
        & (cloud_confidence(cloud_mask) <= max_cloud)
        & (_col(snow_flag) == 0)
    )
    if fill_value is not None:
        ok = ok & (_col(dn) != fill_value)
    return F.coalesce(ok, F.lit(False))


def radiance(dn: Column | str = "dn", factor: float = RADIANCE_SCALE) -> Column:
    """Raw count to radiance: the count as a double times ``factor``."""
    return _col(dn).cast("double") * F.lit(float(factor))
