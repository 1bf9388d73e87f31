"""Lenient date parsing and granule date tokens as column expressions.

Every parser matches the whole text with a regular expression first and then
builds the date from its parts with ``try_to_date`` on a canonical
``yyyy-MM-dd`` string, so impossible dates (30 February, day 366 of a common
year) give NULL instead of rolling over or raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats the input files use, in the order they are tried. Each entry is
# (name, whole-text pattern, group of year, group of month, group of day).
WINDOW_FORMATS = (
    ("yyyy-MM-dd", r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3),
    ("y/M/d H:mm", r"^(\d{1,4})/(\d{1,2})/(\d{1,2}) ([01]?\d|2[0-3]):([0-5]\d)$", 1, 2, 3),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2),
    ("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})$", 1, 2, 3),
)

# Incident files add ISO timestamps in UTC; only the date part is kept.
ISO_UTC = (
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    r"^(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)Z$",
    1, 2, 3,
)
INCIDENT_FORMATS = (WINDOW_FORMATS[0], ISO_UTC) + WINDOW_FORMATS[1:]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_date(year: Column, month: Column, day: Column) -> Column:
    """Date from integer parts; NULL when the parts do not form a real day."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.between(1, 9999), F.try_to_date(text, "yyyy-MM-dd"))


def _one_format(text: Column, pattern: str, gy: int, gm: int, gd: int) -> Column:
    def part(g: int) -> Column:
        return F.regexp_extract(text, pattern, g).cast("int")

    return F.when(text.rlike(pattern), ymd_date(part(gy), part(gm), part(gd)))


def parse_date(col: Column | str, formats=WINDOW_FORMATS) -> Column:
    """First whole-text match among ``formats``; anything else is NULL."""
    text = _col(col)
    return F.coalesce(*[_one_format(text, p, y, m, d) for _, p, y, m, d in formats])


def iso_date(col: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.date_format(_col(col), "yyyy-MM-dd")


# Granule names carry the acquisition day as ".AYYYYDDD.".
GRANULE_DATE_TOKEN = r"\.A(\d{7})\."


def year_day_date(digits: Column) -> Column:
    """Seven digits ``YYYYDDD`` to a date; day 000 or past the year's end is NULL."""
    year = F.substring(digits, 1, 4).cast("int")
    doy = F.substring(digits, 5, 3).cast("int")
    first = ymd_date(year, F.lit(1), F.lit(1))
    day = F.date_add(first, doy - 1)
    ok = digits.rlike(r"^\d{7}$") & (doy >= 1) & (F.year(day) == year)
    return F.when(ok, day)


def granule_date(name: Column | str) -> Column:
    """Acquisition date from the first ``.AYYYYDDD.`` token of a granule name."""
    digits = F.regexp_extract(_col(name), GRANULE_DATE_TOKEN, 1)
    return F.when(digits != "", year_day_date(digits))


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def day_key(name: Column | str) -> Column:
    """``d`` + the date token's seven digits, else ``d`` + the first seven digits
    of the name, right-padded with '_' to eight characters."""
    n = _col(name)
    token = F.regexp_extract(n, r"\.A(\d{7})", 1)
    digits = F.substring(F.regexp_replace(n, r"\D", ""), 1, 7)
    fallback = F.rpad(F.concat(F.lit("d"), digits), 8, "_")
    return F.when(token != "", F.concat(F.lit("d"), token)).otherwise(fallback)


def day_key_date(key: Column | str) -> Column:
    """Parse a ``dYYYYDDD`` key back to a date; padded keys give NULL."""
    k = _col(key)
    digits = F.substring(k, 2, 7)
    return F.when(k.rlike(r"^d\d{7}$"), year_day_date(digits))
