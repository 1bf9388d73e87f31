"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.session import scratch_path


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node with a link to another; connected nodes, and only they, share a root.

    ``links`` has columns ``a`` and ``b`` of a whole-number type, in either order, repeats allowed. Each node
    moves to the lowest node beside it, in an order drawn by hash, and the links between what is left are looked at
    again. At least about half of the nodes go each time, also along chains, so all rounds together cost little
    more than the first. Every round is written to the shared folder; Spark's driver only learns whether links are left.
    """
    spark = links.sparkSession
    levels = []
    links = links.select("a", "b").where("a <> b")
    while True:
        path = scratch_path(spark, "links")
        links.distinct().write.parquet(path)
        links = spark.read.parquet(path)
        if levels and links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        lowest = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("node"))
        moves = both.groupBy("a").agg(lowest.alias("lowest")).select(
            F.col("a").alias("node"), F.least("lowest", own)["node"].alias("root"))
        path = scratch_path(spark, "moves")
        moves.write.parquet(path)
        levels.append(spark.read.parquet(path))
        start, end = (levels[-1].select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        links = links.join(start, "a").join(end, "b").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).where("a <> b")
    groups = levels.pop()
    while levels:
        later = groups.select(F.col("node").alias("root"), F.col("root").alias("last"))
        groups = levels.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return groups
