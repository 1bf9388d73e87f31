"""Typed readers for the job-control inputs: requests, windows, incidents, ledger.

Each reader takes a DataFrame with the file's columns as text (from Parquet or
from ``read_text_table`` over CSV) and returns typed, normalised rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.functions.codes import CODE_STRIP, SPACE_TAB, normalize_region_code
from nocturne.functions.dates import INCIDENT_FORMATS, WINDOW_FORMATS, parse_date


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, every column as text (codes must keep zeros)."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def read_region_requests(requests: DataFrame, code_col: str = "county_code") -> DataFrame:
    """Distinct requested codes: trimmed of spaces and tabs, padded to five, empties dropped."""
    code = normalize_region_code(code_col, SPACE_TAB)
    return requests.select(code.alias("region_code")).where(F.col("region_code").isNotNull()).distinct()


def read_date_windows(windows: DataFrame, chars: str = SPACE_TAB) -> DataFrame:
    """One typed row per window row; unparseable dates are NULL, reversed windows kept."""
    return windows.select(
        normalize_region_code("county_code", chars).alias("region_code"),
        parse_date("start_date", WINDOW_FORMATS).alias("start_date"),
        parse_date("end_date", WINDOW_FORMATS).alias("end_date"),
    )


def read_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with normalised codes and parsed begin dates."""
    return incidents.select(
        F.col("incident_id").cast("bigint").alias("incident_id"),
        F.col("county").alias("region_name"),
        normalize_region_code("county_code", CODE_STRIP).alias("region_code"),
        parse_date("begin_date", INCIDENT_FORMATS).alias("date"),
        "incident_type",
    )


def read_ledger(done_log: DataFrame) -> DataFrame:
    """Progress-file lines as typed (state, line_no, region_code); blank lines dropped.

    Lines are stripped of spaces, tabs, carriage returns and byte-order marks
    before padding, so a first line saved with a BOM still matches its code.
    """
    return done_log.select(
        "state",
        "line_no",
        normalize_region_code("line", CODE_STRIP).alias("region_code"),
    ).where(F.col("region_code").isNotNull())
