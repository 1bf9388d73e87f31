"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.common import stored


def _point_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or to itself, if smaller)."""
    both = links.select(F.col("a").alias("n"), F.col("b").alias("m")).union(links.select("b", "a"))
    least = both.groupBy("n").agg(F.min("m").alias("least")).select("n", F.least("n", "least").alias("least"))
    return both.where("m > n").join(least, "n").select(F.col("m").alias("a"), F.col("least").alias("b"))


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Needs ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing
    changes: larger neighbours, then smaller ones, are re-linked to the smallest node
    in sight, so that every component shrinks to a star around its smallest
    node. Each round is written to the shared folder; only two totals
    per round reach Spark's driver. Loops and repeated links do no harm.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        total = F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))
        state = tuple(links.agg(F.count(F.lit(1)), total).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_point_smaller(_point_larger(links).distinct()).distinct(), "links")
