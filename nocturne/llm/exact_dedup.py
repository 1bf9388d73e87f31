"""Exact deduplication by sorting the contents.

Texts count as equal when they are identical after white space is removed.
Sampled splitters deal the normalised texts over range partitions, and each task
sorts its range, spilling to disk when it must. Equal texts then stand side by side: a group
begins where a text differs from its neighbour, compared in full, and its first row
stays. Large groups are sorted in slices, which a small table joins up again.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nocturne.llm.common import ROW, SPACES, documents, fields, keep_rows, stored, with_row_keys

# A group of copies with more than this share of all rows is sorted in slices.
# No more than 1 / HOT_SHARE groups can have it, which bounds the broadcast.
HOT_SHARE = 0.001
HEAD = 32


def _slices(rows: DataFrame) -> DataFrame:
    """The groups above HOT_SHARE, by a hash of the text, with the slices each needs."""
    counts = rows.groupBy(F.xxhash64("norm").alias("hot")).agg(F.count(F.lit(1)).alias("n"))
    per_slice = max(int(rows.count() * HOT_SHARE), 50)
    return (counts.where(F.col("n") > per_slice)
            .select("hot", F.ceil(F.col("n") / per_slice).alias("slices")))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its group of equal texts and the row of it that stays.

    Returns ``key``, ``keep_id`` (the row with the most code points in the
    original text, then the smallest key), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. A null text counts as empty, and all
    empty texts are one group. Rows that repeat a key are counted one by one and
    are marked alike; a null key sorts before all others. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.regexp_replace(whole, SPACES, "").alias("norm"), F.struct(
        (-F.length(whole)).alias("fewer"), F.col(key).alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank"))
    hot = F.broadcast(stored(_slices(rows), "hot-texts"))
    rows = rows.join(hot, F.xxhash64("norm") == F.col("hot"), "left")

    # The splitters are short: the head of a text, then a hash that spreads texts with the same
    # head and the slices of a large group. Neither decides whether texts are equal.
    part = F.coalesce(F.pmod(F.xxhash64("rank.id", "rank.row"), F.col("slices")), F.lit(0))
    rows = rows.withColumns({"head": F.left("norm", F.lit(HEAD)), "spread": F.xxhash64("norm", part)})
    equal = Window.partitionBy("head", "spread", "norm").orderBy("rank")
    first = F.first("rank").over(equal)
    begins = F.col("hot").isNotNull() & (F.row_number().over(equal) == 1)
    # The first row of each slice takes the text along, to find the other slices of its group.
    placed = stored(rows.repartitionByRange("head", "spread").select(
        F.col("rank.id").alias("id"), first.alias("first"), F.when(begins, F.col("norm")).alias("slice"),
        F.sha2("norm", 256).alias("text_sha256")), "sorted-texts")

    runs = placed.groupBy("first").agg(F.count(F.lit(1)).alias("group_size"), F.max("slice").alias("slice"))
    runs = stored(runs.select(F.col("first.row").alias("run"), F.col("first").alias("keep"), "group_size", "slice"), "runs")
    whole_group = Window.partitionBy("slice")
    joined = runs.where("slice is not null").select(
        "run", F.min("keep").over(whole_group).alias("keep"), F.sum("group_size").over(whole_group).alias("group_size"))
    groups = runs.where("slice is null").select("run", "keep", "group_size").union(joined)
    keep = F.col("keep.id")
    return placed.join(groups, F.col("first.row") == F.col("run")).select(
        F.col("id").alias(key), keep.alias("keep_id"), "group_size", F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Among rows that repeat a ``doc_id`` as well, any one stays. ``from_files`` is as in ``with_row_keys``.
    """
    keyed = with_row_keys(docs, from_files)
    rows = fields(keyed, "doc_id", "text").withColumn("key", F.struct("doc_id", ROW))
    marked = exact_duplicates(rows, "key")
    return keep_rows(keyed, marked.where("kept").select(F.col("key")[ROW].alias(ROW)))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_duplicates(documents(spark, tables_dir, "doc_id", "text"))
