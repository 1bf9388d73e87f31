"""Decoding granules into pixel rows.

Two routes, both cropped to a wanted extent so pixels outside it never become
rows:

* ``decode_granule_files``: the catalog's paths are decoded on the executors by
  a caller-supplied codec (path -> named 2-D band arrays) inside
  ``mapInArrow``, one granule at a time, so only pruned, selected granules are
  ever opened and no pixel passes through the driver.
* ``explode_band_arrays``: granules whose bands are already stored as aligned
  arrays (one row per granule) are cropped with ``filter`` and turned into rows
  with ``inline``, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.functions.grid import CELLS_PER_TILE

BANDS = ("dn", "quality_flag", "cloud_mask", "snow_flag")
PIXEL_SCHEMA = (
    "path string, tile_id string, date date, gx int, gy int, dn int, quality_flag int, "
    "cloud_mask int, snow_flag int, error string"
)


ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("tile_id", pa.string()), ("date", pa.date32()), ("gx", pa.int32()),
     ("gy", pa.int32())] + [(b, pa.int32()) for b in BANDS] + [("error", pa.string())]
)


def explode_band_arrays(granules: DataFrame, extent: tuple[int, int, int, int] | None = None) -> DataFrame:
    """Rows of (path, tile_id, date, gx, gy, band values) from array-stored bands.

    ``granules`` has path, tile_id, date and aligned arrays gx, gy, dn,
    quality_flag, cloud_mask, snow_flag. ``extent`` is (gx0, gy0, gx1, gy1),
    inclusive, in grid cells.
    """
    zipped = F.arrays_zip("gx", "gy", *BANDS)
    if extent is not None:
        x0, y0, x1, y1 = extent
        zipped = F.filter(zipped, lambda p: p["gx"].between(x0, x1) & p["gy"].between(y0, y1))
    return granules.select("path", "tile_id", "date", F.inline(zipped))


def _pixels(bands: dict, h: int, v: int, extent: tuple[int, int, int, int] | None) -> dict[str, np.ndarray]:
    """Cells and band values of a granule inside ``extent``, as flat arrays."""
    rows, cols = np.asarray(bands["dn"]).shape
    x, y = h * CELLS_PER_TILE, v * CELLS_PER_TILE
    x0, y0, x1, y1 = extent or (x, y, x + cols - 1, y + rows - 1)
    inside = slice(max(y0 - y, 0), max(y1 - y + 1, 0)), slice(max(x0 - x, 0), max(x1 - x + 1, 0))
    gy, gx = (np.arange(n, dtype=np.int32)[part] + at for n, part, at in ((rows, inside[0], y), (cols, inside[1], x)))
    return {"gx": np.tile(gx, len(gy)), "gy": np.repeat(gy, len(gx)),
            **{b: np.asarray(bands[b])[inside].ravel().astype(np.int32) for b in BANDS}}


def _decode_batches(codec: Callable[[str], dict], extent):
    def run(batches):
        for batch in batches:
            for granule in batch.to_pylist():
                try:
                    found = _pixels(codec(granule["path"]), granule["h"], granule["v"], extent)
                    error = None
                except Exception as exc:  # the granule is quarantined, the rest go on
                    found, error = {}, f"{type(exc).__name__}: {exc}"
                size = len(found["gx"]) if found else 1
                same = {"path": granule["path"], "tile_id": granule["tile_id"], "date": granule["date"], "error": error}
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(same[f.name], f.type), size) if f.name in same
                     else pa.array(found[f.name], f.type) if found else pa.nulls(1, f.type) for f in ARROW_SCHEMA],
                    schema=ARROW_SCHEMA)
    return run


def decode_granule_files(catalog: DataFrame, codec: Callable[[str], dict],
                         extent: tuple[int, int, int, int] | None = None) -> DataFrame:
    """Decode each catalog granule with ``codec`` into pixel rows; a granule that
    fails gives one row with ``error`` set instead of pixels.

    ``catalog`` has path, tile_id, h, v, date (see ``granule_catalog``); prune it
    (tiles, dates, one version per day) before calling, as decoding is the cost.
    """
    src = catalog.select("path", "tile_id", "h", "v", "date").repartition(F.col("path"))
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(PIXEL_SCHEMA)
    return src.mapInArrow(_decode_batches(codec, extent), schema)
