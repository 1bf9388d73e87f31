"""Reading cell-by-date CSV files whose headers are dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def _unquoted(field: Column) -> Column:
    """A field without its surrounding double quotes."""
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def read_wide_series(spark: SparkSession, paths: Sequence[str], id_col: str = "xy_id") -> DataFrame:
    """Long (id, date, value) rows from wide CSV files; empty cells become NULL values.

    Files may differ in their date columns, so each line is read as text with
    its file name, every file's header line (one per file, a byte-order mark
    dropped) is joined back to that file's data lines, and the fields are
    exploded against the header's dates. The dates are parsed once per file, not
    once per line. The plan is the same for one file or thousands, whatever their
    headers. Fields may be quoted but must not contain commas (ids and numbers never do).
    """
    lines = spark.read.text(list(paths)).select(
        F.input_file_name().alias("_file"), F.regexp_replace("value", "^" + BOM, "").alias("_line")
    ).where(F.length("_line") > 0)
    first = _unquoted(F.substring_index("_line", ",", 1))
    rest = F.slice(F.split("_line", ","), 2, 1 << 30)
    headers = lines.where(first == F.lit(id_col)).groupBy("_file").agg(F.first("_line").alias("_line"))
    dates = headers.select("_file", F.transform(rest, lambda name: F.to_date(_unquoted(name))).alias("date"))
    data = lines.where(first != F.lit(id_col)).select("_file", first.alias(id_col), rest.alias("cell"))
    rows = data.join(dates, "_file").select(id_col, F.inline(F.arrays_zip("date", "cell")))
    text = _unquoted(F.col("cell"))
    return rows.select(id_col, "date", F.when(F.length(text) > 0, text).cast("double").alias("value"))
