"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("pixel_obs", "granules", "counties", "tiles", "builtup", "county_requests",
          "date_windows", "incidents", "done_log", "output_files")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols):
    return [tuple(_norm(r[c], 9) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], 9) for c in cols))
    return out


def _sort_key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    a = sorted(spark_rows(df, cols), key=_sort_key)
    b = sorted(duck_rows(con, sql, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
