"""Long <-> wide reshaping, column ordering and unions of per-tile tables."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.functions.dates import WINDOW_FORMATS


def pivot_wide(long: DataFrame, keys: Sequence[str], dates: Sequence, date_col: str = "date",
               value: str = "value", name=lambda d: d.isoformat()) -> DataFrame:
    """One row per key and one column per date (in the given order).

    Each key's values are gathered into a date -> value map, whose keys must be
    unique: two rows for one key and date fail the job. Reading the columns out
    of the map plans much faster than a pivot over thousands of dates.
    """
    keys = list(keys)
    per_key = long.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(date_col, value))).alias("_m"))
    cols = [F.try_element_at(F.col("_m"), F.lit(d)).alias(name(d)) for d in dates]
    return per_key.select(*keys, *cols)


def unpivot_wide(wide: DataFrame, keys: Sequence[str], date_columns: Sequence[str] | None = None,
                 value: str = "value", value_type: str = "double") -> DataFrame:
    """Back to long rows (key, date, value), NULL cells kept; undoes ``pivot_wide``."""
    keys = list(keys)
    date_columns = list(date_columns) if date_columns is not None else [c for c in wide.columns if c not in keys]
    typed = wide.select(*keys, *[F.col(f"`{c}`").cast(value_type).alias(c) for c in date_columns])
    long = typed.unpivot(keys, date_columns, "_name", value)
    return long.select(*keys, F.to_date("_name").alias("date"), value)


def _header_date(name: str) -> dt.date | None:
    for _, pattern, gy, gm, gd in WINDOW_FORMATS:
        m = re.match(pattern, name)
        if m:
            try:
                return dt.date(int(m.group(gy)), int(m.group(gm)), int(m.group(gd)))
            except ValueError:
                return None
    return None


def order_wide_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Keys first (as given), then columns whose names parse as dates in time
    order, then the rest by name. Works on the schema only."""
    keys = [k for k in keys if k in columns]
    rest = [c for c in columns if c not in keys]
    dated = sorted((c for c in rest if _header_date(c) is not None), key=lambda c: (_header_date(c), c))
    other = sorted(c for c in rest if _header_date(c) is None)
    return keys + dated + other


def union_tiles(*tables: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns a table lacks are NULL, repeats stay."""
    if not tables:
        raise ValueError("union_tiles needs at least one table")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
