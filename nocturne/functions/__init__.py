"""Column -> Column building blocks: codes, dates, grid and flag arithmetic."""

from nocturne.functions.codes import normalize_region_code, strip_code
from nocturne.functions.dates import (
    INCIDENT_FORMATS,
    WINDOW_FORMATS,
    base_name,
    day_key,
    day_key_date,
    granule_date,
    iso_date,
    parse_date,
)
from nocturne.functions.grid import (
    cell_id,
    cell_tile_id,
    cloud_confidence,
    is_valid_observation,
    radiance,
    tile_bounds,
    tile_id,
)

__all__ = [
    "INCIDENT_FORMATS",
    "WINDOW_FORMATS",
    "base_name",
    "cell_id",
    "cell_tile_id",
    "cloud_confidence",
    "day_key",
    "day_key_date",
    "granule_date",
    "is_valid_observation",
    "iso_date",
    "radiance",
    "strip_code",
    "tile_bounds",
    "tile_id",
]
