"""Web archives in WARC files, and an audit that finds where two copies of one differ.

Each copy gets a hash tree: the hashes of its records are combined by ordered ranges
of offsets, those by file, files by shelf, and shelves into one root. Equal roots end
the audit. Otherwise it follows only the branches whose hashes differ, down to the
damaged records, so record bytes are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import running_total, stored

# Every record starts with its version, WARC/1.0 or WARC/1.1, and ends with two line breaks.
START = "WARC/1."
END = "\r\n\r\n"
RANGES = (1 << 26, 1 << 20)
SHELVES = 256
# Offsets of a file are summed up in blocks of so many records.
BLOCK = 1000


def page_records(pages: DataFrame, date: str, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """One WARC resource record, ``record``, per row of ``pages``.

    A null URL leaves its header out, a null body is empty, and line breaks in a
    URL are removed. ``date`` is the time of capture, such as 2024-05-01T00:00:00Z.
    """
    block = F.coalesce(F.col(body), F.lit(""))
    headers = [
        F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]+", "")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return pages.select(F.concat(F.concat_ws("\r\n", *headers), F.lit(END), block).alias("record"))


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``record`` strings as WARC files, one per task, to a new folder."""
    records.select("record").write.option("lineSep", END).option("compression", compression).text(path)


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """The place and SHA-256 of every record of the WARC files under ``path``.

    Returns ``file``, ``offset`` and ``n_bytes`` (in the unpacked file), ``record_id``
    (empty if it has none) and ``digest``. Every byte belongs to one row: what precedes
    the first record is a row too, and a body that holds the start mark is cut there,
    alike in each copy. File names must be unique within ``path``; the random token that
    Spark puts into the names of its part files is left out.
    """
    lines = spark.read.option("lineSep", START).text(path)
    name = F.regexp_replace("_metadata.file_name", r"^(part-\d+)-[0-9a-f-]{36}", "$1")
    rows = stored(lines.select(
        name.alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length("value") + len(START)).cast("long").alias("n_bytes"),
        F.regexp_extract("value", r"(?i)WARC-Record-ID:\s*<([^>]*)>", 1).alias("record_id"),
        F.sha2("value", 256).alias("digest")), "record-hashes")
    block = F.struct("split", F.floor(F.col("place") / BLOCK))
    placed = running_total(rows, "n_bytes", block, ["place"], ["file"], "end")
    # The text before the first mark has no mark of its own; it is empty in a sound file.
    offset = F.col("end") - F.col("n_bytes") - len(START)
    first = offset < 0
    return (placed.withColumn("offset", F.greatest(offset, F.lit(0)))
            .withColumn("n_bytes", F.when(first, F.col("n_bytes") - len(START)).otherwise(F.col("n_bytes")))
            .where("n_bytes > 0").select("file", "offset", "n_bytes", "record_id", "digest"))


def _parent(path: str) -> Column:
    return F.slice(path, F.lit(1), F.size(path) - 1)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the tree over ``records``, the root first and the records last.

    A node's ``path`` names its shelf, file, offset ranges and offset, as far as its
    level goes; its ``digest`` covers the names and digests of its children in order.
    """
    steps = [F.pmod(F.crc32("file"), F.lit(SHELVES)), F.col("file"),
             *[F.floor(F.col("offset") / width) for width in RANGES], F.col("offset")]
    named = F.array(*[F.lpad(s.cast("string"), 20, "0") if s is not steps[1] else s for s in steps])
    levels = [stored(records.withColumn("path", named), "hash-tree")]
    child = F.struct(F.element_at("path", -1).alias("name"), "digest")
    listed = F.transform(F.array_sort(F.collect_list(child)), lambda c: F.concat_ws(" ", c["name"], c["digest"]))
    for _ in steps:
        above = levels[0].groupBy(_parent("path").alias("path")).agg(F.sha2(F.array_join(listed, "\n"), 256).alias("digest"))
        levels.insert(0, stored(above, "hash-tree"))
    return levels


def _matched(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """All records of both copies as structs ``a`` and ``b``, paired where they agree in file and ``by``.

    Of several that agree, the first is paired with the first, the second with the second, and so on; what
    is left over, or has a null there, stands alone beside a null. Records are numbered by ranges
    of offsets, so that a file full of equal records is spread over tasks.
    """
    sides = []
    for name, records in (("a", left), ("b", right)):
        record = F.struct("file", "offset", "n_bytes", "record_id", "digest").alias(name)
        rows = records.select("file", "offset", F.nullif(F.col(by).cast("string"), F.lit("")).alias("by"), record,
                              F.lit(1).alias("one"))
        numbered = running_total(rows, "one", F.floor(F.col("offset") / RANGES[0]), ["offset"], ["file", "by"], "nth")
        sides.append(numbered.select("file", "by", "nth", name))
    return stored(sides[0].join(sides[1], ["file", "by", "nth"], "full").select("a", "b"), "matched-records")


def _unmatched(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return pairs.where("b is null").select("a.*"), pairs.where("a is null").select("b.*")


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records that differ between two copies, each given by its ``record_hashes``.

    Returns ``file``, ``offset`` (in ``left``, or in ``right`` for an extra record), ``record_id``,
    ``left_bytes``, ``right_bytes`` and ``change``: changed, missing (only in ``left``) or extra (only in
    ``right``). A record that was merely moved within its file, as by the loss of an earlier one, is not
    reported. A changed record is known again by its id, or by its offset where the id is damaged too; if
    it has moved besides, it counts as one missing and one extra. Of repeated records, the last are taken for
    the missing or extra ones. Two equal or two empty copies give an empty result.
    """
    trees = [hash_tree(left), hash_tree(right)]
    branches = None
    for a, b in zip(*trees, strict=True):
        if branches is not None:
            if branches.isEmpty():
                break
            a, b = (t.join(branches, _parent("path") == F.col("branch"), "left_semi") for t in (a, b))
        pairs = a.alias("a").join(b.alias("b"), F.col("a.path") == F.col("b.path"), "full")
        pairs = pairs.where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        branches = stored(pairs.select(F.coalesce("a.path", "b.path").alias("branch")), "differing-branches")

    suspects = [t[-1].join(branches, F.col("path") == F.col("branch"), "left_semi") for t in trees]
    same_bytes = _matched(*suspects, "digest")
    same_id = _matched(*_unmatched(same_bytes), "record_id")
    same_place = _matched(*_unmatched(same_id), "offset")
    found = same_id.where("a is not null and b is not null").unionByName(same_place)
    either = [F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("file", "offset", "record_id")]
    change = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return found.select(*either, F.col("a.n_bytes").alias("left_bytes"), F.col("b.n_bytes").alias("right_bytes"),
                        change.alias("change"))


def audit_copies(spark: SparkSession, left: str, right: str) -> DataFrame:
    """The records that differ between the WARC files of two folders."""
    return differing_records(record_hashes(spark, left), record_hashes(spark, right))
