"""Mixing sources to target weights by weighted fair queueing.

Every document waits in the queue of its source, in a random but repeatable
order. A copy's virtual finish time is the number of words its source has sent
once the copy is through, divided by the source's target. Sorting all copies by
that time serves the sources in proportion to their targets; the mix is cut where
the budget is used up. A copy counts as finished once half of it is through: the last one
that a source gives then misses its target by half a document at most, not by a whole one.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nocturne.llm.common import ROW, WORD, documents, fields, running_total, stored, with_row_keys

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give, from its total ``size``.

    Sources in code point order, null last, weigh WEIGHTS in turn. Together they
    give as many words as all documents have, none more than MAX_REPEATS times its
    own. A capped source's excess goes to the others by weight, so every source
    gets ``min(cap, level * weight)`` for one common level. Sources are taken in
    the order in which a rising level caps them; the level is final at the first
    one that it leaves uncapped. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (turn % len(WEIGHTS) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    rows = rows.withColumn("level", level).withColumn("place", F.row_number().over(order))
    uncapped = F.col("cap") >= F.col("level") * F.col("weight")
    first = F.min(F.when(uncapped, F.struct("place", "level"))).over(everything)
    return rows.withColumn("final", first["level"]).select(
        "source", "source_size", F.least(F.col("cap"), F.col("final") * F.col("weight")).alias("target"),
        F.sum("source_size").over(everything).alias("budget"))


def _row_copies(docs: DataFrame, row: Column, key: str, text: str, source: str) -> DataFrame:
    """``mix_sources`` with the key named ``id``, and ``row`` as the column ROW."""
    # Without a key the text gives the turn, or all such documents would stand in one place.
    turn = F.when(F.col(key).isNull(), F.xxhash64(text, F.lit(SEED))).otherwise(F.xxhash64(key, F.lit(SEED)))
    sizes = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), turn.alias("turn"), row.alias(ROW),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(sizes, "document-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    # Neither the blocks of the running sums nor the rows of a block become too many for one task.
    blocks = isqrt(sizes.count()) + 1

    # Turns are spread evenly over all longs, so equal stretches of them make blocks of like size in every source.
    place = [F.col("turn"), F.col("id"), F.col("size"), F.col(ROW)]
    queued = running_total(sizes, "size", F.floor(F.col("turn") / 2.0 ** 64 * blocks), place, ["source"], "sent")
    own = targets.withColumnRenamed("source", "_source")
    queued = queued.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    passes = F.least(F.ceil(F.col("target") / F.col("source_size")) + 1, F.lit(MAX_REPEATS))
    passes = F.when(F.col("size") > 0, passes).otherwise(1).cast("int")
    copies = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    time = (F.col("pass") * F.col("source_size") + F.col("sent") - F.col("size") / 2) / F.col("target")
    # Documents without words take no room; their turns spread them over the first half.
    early = F.col("turn") / 2.0 ** 65 + 0.25
    copies = copies.withColumn("finish", F.when(F.col("size") > 0, time).otherwise(early))
    # finish / (1 + finish) keeps the order and maps all times into 0 to 1.
    block = F.floor(F.col("finish") / (F.col("finish") + 1) * blocks)
    line = running_total(copies, "size", block, [F.col("finish"), *place, F.col("pass")])
    line = line.withColumn("in", (F.col("running") - F.col("size") / 2 <= F.col("budget")).cast("long"))
    return (line.groupBy(ROW, "id", "size", "source_size", "target").agg(F.sum("in").alias("copies"))
            .select(ROW, "id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``key``, ``size`` (words), ``source_size``, ``target``
    (of its source), ``copies`` (0 to MAX_REPEATS) and ``taken`` (words, repeats counted).
    A null text has size 0, documents without a source form a source, and documents
    without words are taken once. The order depends on the keys, and on the texts of
    rows without one, so reruns agree; only rows alike in key and size may change
    places. Other columns are ignored; an empty table gives an empty result.
    """
    return _row_copies(docs, F.monotonically_increasing_id(), key, text, source).drop(ROW).withColumnRenamed("id", key)


def mixed_documents(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, columns unchanged.

    ``from_files`` is as in ``with_row_keys``.
    """
    keyed = with_row_keys(docs, from_files)
    mix = _row_copies(fields(keyed, "doc_id", "text", "source"), F.col(ROW), "doc_id", "text", "source")
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return keyed.join(mix.where("copies > 0").select(ROW, "copies"), ROW).select("doc", each).select("doc.*")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    return mix_sources(documents(spark, tables_dir, "doc_id", "text", "source"))
