"""Reading comma-separated lines that may not match their header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nocturne.functions.dates import WINDOW_FORMATS, parse_date

BYTE_ORDER_MARK = "﻿"
# A field is any run of quoted parts and of characters other than quotes and commas.
FIELD = r',((?:[^",]++|"[^"]*+")*+)'

# Headers of delivered files also give dates with a time of day.
HEADER_FORMATS = WINDOW_FORMATS + ((
    "yyyy-MM-dd HH:mm:ss", r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$", 1, 2, 3),)
# A decimal number with white space of any kind around it.
NUMBER = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
MISSING = -9999.0


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files under ``path``: ``path``, ``line_no`` (from 1 in each file) and ``line``.

    Large files are read in splits by several tasks. The lines of the splits are counted first; each split
    then numbers its own lines from where the one before it ends. Lines end with a line feed, and
    a carriage return before it stays.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    # The ids of a split's lines follow one another.
    rows = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                       F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = rows.groupBy("path", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    shifts = splits.select("path", "start", (before - F.col("first") + 1).alias("shift"))
    return rows.join(shifts, ["path", "start"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def split_fields(line: Column) -> Column:
    """The fields of a line with paired quotes: unquoted, white space kept, empty ones null."""
    # A comma in front gives every field one of its own, so empty fields count too.
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))

    def plain(part: Column) -> Column:
        quoted = part.startswith('"') & part.endswith('"') & (F.length(part) > 1)
        inner = F.replace(F.substring(part, F.lit(2), F.length(part) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(part), F.lit(""))

    return F.transform(parts, plain)


def _text_lines(lines: DataFrame) -> DataFrame:
    """Lines without byte-order marks and carriage returns, blank ones dropped."""
    first = F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")
    text = F.regexp_replace(F.when(F.col("line_no") == 1, first).otherwise(F.col("line")), r"\r+$", "")
    return lines.select("path", "line_no", text.alias("line")).where(F.col("line").rlike(r"[^ \t]"))


def _headers(rows: DataFrame) -> DataFrame:
    """Each file's first line: its number ``top_no`` and its field ``names``."""
    return (rows.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("top"))
            .select("path", F.col("top.line_no").alias("top_no"), split_fields(F.col("top.line")).alias("names")))


def read_csv_tolerant(lines: DataFrame, key: str = "xy_id") -> DataFrame:
    """Every line below its file's header, as text fields with a ``status``.

    ``lines`` has ``path``, ``line_no`` and ``line``. ``status`` is ``broken`` for a line with an
    odd number of quotes, which has no fields; else ``ok``, ``short`` or ``long`` by the number
    of fields in the header. ``key`` is taken from the header's field of that name, or
    from the first field. Byte-order marks, carriage returns and blank lines are
    dropped; no line makes the read fail.
    """
    rows = _text_lines(lines)
    headers = _headers(rows).select(
        "path", "top_no", F.size("names").alias("width"), F.array_position("names", key).alias("at"))
    below = rows.join(headers, "path").where("line_no > top_no")
    broken = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    below = below.withColumn("fields", F.when(~broken, split_fields(F.col("line"))))
    size = F.size("fields")
    status = (F.when(F.col("fields").isNull(), "broken").when(size == F.col("width"), "ok")
              .when(size < F.col("width"), "short").otherwise("long"))
    at = F.greatest(F.coalesce("at", F.lit(1)), F.lit(1)).cast("int")
    return below.select("path", "line_no", status.alias("status"), F.get("fields", at - 1).alias(key), "fields")


def merge_series(parsed: DataFrame, lines: DataFrame, key: str = "xy_id") -> DataFrame:
    """One value per ``key`` and date from all whole lines, whatever date columns their files have.

    ``parsed`` is the result of ``read_csv_tolerant`` on ``lines``. Fields under a header that is
    no date are ignored. Anything but a finite number, and MISSING, is a missing value. Where
    several fields give a value, the smallest path counts, then the smallest line number,
    then the leftmost column; a date with nothing but missing fields gets a null.
    """
    dates = _headers(_text_lines(lines)).select(
        "path", F.transform("names", lambda name: parse_date(name, HEADER_FORMATS)).alias("dates"))
    whole = parsed.where((F.col("status") == "ok") & F.col(key).isNotNull())
    cells = (whole.join(dates, "path")
             .select(key, "path", "line_no", F.posexplode(F.arrays_zip("dates", "fields")).alias("place", "cell"))
             .where("cell.dates is not null"))
    number = F.regexp_extract("cell.fields", NUMBER, 1).try_cast("double")
    usable = (F.abs(number) < float("inf")) & (number != MISSING)
    cells = cells.select(key, F.col("cell.dates").alias("date"), "path", "line_no", "place",
                         F.when(usable, number).alias("value"))
    first = F.min(F.when(F.col("value").isNotNull(), F.struct("path", "line_no", "place", "value")))
    return cells.groupBy(key, "date").agg(first["value"].alias("value"))
