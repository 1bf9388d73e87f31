"""Merging delivered series files."""

import csv
import datetime as dt
import os

import duckdb

from nocturne.plans.selection import import_series_files
from nocturne.sources.ragged import merge_series, read_csv_tolerant, read_lines

FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M", "%m/%d/%Y", "%Y%m%d")


def _date(text):
    for form in FORMATS:
        try:
            return dt.datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def test_earlier_files_lines_and_columns_win(spark):
    # Made-up lines with repeated cells, repeated dates and damaged values.
    files = {
        "b.csv": ["xy_id,2020-01-01,note,1/2/2020,20200102", 'A,5,x,NaN, 7e0 ', "A,6,x,8,9", "B,-9999,x,,1e999"],
        "a.csv": ["﻿xy_id,2020/1/1 0:00,2020-01-03 00:00:00,2020-02-30\r", "A,,3.5,1", "A,1,2", 'C,"4,2,1', ",1,2,3"],
    }
    lines = spark.createDataFrame([(p, i + 1, text) for p, rows in files.items() for i, text in enumerate(rows)],
                                  "path string, line_no int, line string")
    got = merge_series(read_csv_tolerant(lines), lines).collect()
    first, second, third = (dt.date(2020, 1, n) for n in (1, 2, 3))
    assert sorted(map(tuple, got), key=str) == sorted(
        [("A", first, 5.0), ("A", second, 7.0), ("A", third, 3.5), ("B", first, None), ("B", second, None)], key=str)


def test_delivered_files_merge_as_a_plain_reader_would(spark, sf0001, tmp_path):
    table = os.path.join(sf0001, "series_lines.parquet")
    rows = duckdb.sql(f"select path, line_no, line from '{table}' order by path, line_no").fetchall()
    want, header, seen = {}, None, None
    damaged = set()
    for path, number, line in rows:
        line = line.lstrip("﻿").rstrip("\r")
        if not line.strip(" \t"):
            continue
        if path != seen:
            seen, header = path, next(csv.reader([line]))
            key = header.index("xy_id") if "xy_id" in header else 0
            continue
        fields = next(csv.reader([line])) if line.count('"') % 2 == 0 else []
        if len(fields) != len(header) or not fields[key]:
            damaged.add((path, number))
            continue
        for name, text in zip(header, fields):
            date = _date(name)
            if date is None:
                continue
            try:
                value = float(text)
            except ValueError:
                value = None
            if value is not None and (value != value or abs(value) == float("inf") or value == -9999):
                value = None
            cell = (fields[key], date)
            if want.get(cell) is None:
                want[cell] = value
    out = str(tmp_path / "import")
    got = import_series_files(spark, sf0001, out).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): r[2] for r in got} == want
    assert {tuple(r) for r in spark.read.parquet(out + "/damaged").select("path", "line_no").collect()} == damaged


def test_files_give_the_same_rows_as_their_table(spark, sf0001, tmp_path):
    table = spark.read.parquet(os.path.join(sf0001, "series_lines.parquet"))
    files = {}
    for row in table.orderBy("path", "line_no").collect():
        files.setdefault(row.path, []).append(row.line)
    folder = tmp_path / "delivered"
    folder.mkdir()
    for number, path in enumerate(sorted(files)):
        (folder / f"{number}.csv").write_bytes("".join(f"{line}\n" for line in files[path]).encode())
    names = {path: f"{number}.csv" for number, path in enumerate(sorted(files))}
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    # Splits far smaller than the files.
    spark.conf.set(size, "20000")
    try:
        got = {(os.path.basename(r.path), r.line_no, r.status, r.xy_id, tuple(r.fields or ()))
               for r in read_csv_tolerant(read_lines(spark, str(folder))).collect()}
    finally:
        spark.conf.set(size, usual)
    want = {(names[r.path], r.line_no, r.status, r.xy_id, tuple(r.fields or ()))
            for r in read_csv_tolerant(table).collect()}
    assert len(want) > 100 and got == want
