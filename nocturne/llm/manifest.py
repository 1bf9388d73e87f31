"""A hash-tree manifest of a dataset, with a proof for every document.

Each group of documents has a tree of digests over its documents in key order, and the
roots of all groups have one more tree above them. Whoever knows the top root can check a
single document from its proof, the siblings on its way up, without the rest of the data.

The trees are built by time-forward processing. A node waits in a queue, ordered by node
label, until the digests of all its children have been delivered; then it
is hashed and sends its own digest on to its parent. Afterwards the same labels
are swept in reverse, and every node hands the upper part of the proof down to its children.
Within a block of FAN ** LEVELS nodes the queue is a heap. Between blocks Spark's shuffle delivers
the digests, one for each block, so that no task holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nocturne.llm.common import ROW, running_total, stored

FAN = 3
LEVELS = 8
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a record's fields, each with its length in bytes; a null field is told from an empty one."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def tree_height(leaves: Column) -> Column:
    """How often so many nodes must be joined by FAN until one is left."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(33)), lambda k: F.pow(F.lit(float(FAN)), k) < leaves))


def send_up(digests: Sequence[str], levels: int) -> list[list[str]]:
    """The digests of all nodes up to ``levels`` above a row of nodes, level by level."""
    found = [list(digests)] + [[] for _ in range(levels)]
    queue = [(1, i // FAN, i, digest) for i, digest in enumerate(digests)] if levels else []
    while queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[3])
        digest = sha256("".join(children).encode()).hexdigest()
        found[level].append(digest)
        if level < levels:
            heappush(queue, (level + 1, node // FAN, node, digest))
    return found


def send_down(found: Sequence[Sequence[str]], above: tuple[str, ...]) -> list[tuple[str, ...]]:
    """For each node of the lowest level, the siblings before and after it on every level, then ``above``."""
    proofs = [above]
    for nodes in found[-2::-1]:
        below = []
        for i in range(len(nodes)):
            first = i - i % FAN
            below.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + FAN]), *proofs[i // FAN]))
        proofs = below
    return proofs


def _climb(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as nodes of the next round."""

    def up(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        levels = block["levels"][0].as_py()
        top = send_up(block["digest"].to_pylist(), min(levels, LEVELS))[-1]
        return pa.table({"tree": block["tree"][:1], "pos": block["block"][:1],
                         "levels": pa.array([max(levels - LEVELS, 0)], pa.int32()), "digest": top})

    return (nodes.select("tree", "pos", "levels", "digest", _block_of("pos")).groupBy("tree", "block")
            .applyInArrow(up, "tree long, pos long, levels int, digest string"))


def _block_of(pos: str) -> Column:
    return F.floor(F.col(pos) / BLOCK).alias("block")


def _descend(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``subroot`` and the whole ``proof`` that the top of their block hands down."""

    def down(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        above = tuple(chain.from_iterable((s["before"], s["after"]) for s in top["proof"][0].as_py()))
        found = send_up(block["digest"].to_pylist(), min(block["levels"][0].as_py(), LEVELS))
        proofs = send_down(found, above)
        flat = list(chain.from_iterable(proofs))
        steps = pa.StructArray.from_arrays([pa.array(flat[0::2], pa.string()), pa.array(flat[1::2], pa.string())],
                                           fields=list(_STEP))
        ends = np.cumsum([0, *(len(p) // 2 for p in proofs)], dtype=np.int32)
        return (block.drop_columns("block").append_column("subroot", pa.repeat(top["subroot"][0], len(block)))
                .append_column("proof", pa.ListArray.from_arrays(pa.array(ends), steps)))

    schema = T.StructType([*nodes.schema.fields, T.StructField("subroot", T.StringType()),
                           T.StructField("proof", T._parse_datatype_string(PROOF))])
    tops = tops.select("tree", F.col("pos").alias("block"), "subroot", "proof")
    return (nodes.select("*", _block_of("pos")).groupBy("tree", "block")
            .cogroup(tops.groupBy("tree", "block")).applyInArrow(down, schema))


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, and the tops of their blocks after each round, up to the roots."""
    rounds = [nodes]
    for _ in range(max(ceil(levels / LEVELS), 1)):
        rounds.append(stored(_climb(rounds[-1]), "tree-nodes"))
    return rounds


def _in_order(rows: DataFrame, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 on in ``order``, in each group of ``within``."""
    # Stored, since another run of the range partitioning may cut elsewhere.
    dealt = stored(rows.repartitionByRange(*within, *order).withColumn("part", F.spark_partition_id()), "ordered-rows")
    counted = running_total(dealt.withColumn("one", F.lit(1)), "one", F.col("part"), [F.col(c) for c in order],
                            within, "pos")
    return counted.withColumn("pos", F.col("pos") - 1).drop("one", "part")


def with_proofs(leaves: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` and ``proof``.

    A proof lists, from the leaf up to the root, the joined digests of the siblings
    before and after the node. Leaves stand in the order of ``key``, then of their digests; groups in
    the order of their names, and a missing name is a group of its own. Every FAN neighbours are
    joined; the last ones may be fewer. Repeated rows are leaves of their own. An
    empty table gives an empty result.
    """
    rows = leaves.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(group).alias("group"),
                         F.col(leaf).alias("digest"), F.monotonically_increasing_id().alias(ROW))
    rows = stored(rows, "leaves")
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    trees = stored(_in_order(sizes, ["group"]).select(
        F.col("group").alias("name"), F.col("pos").alias("tree"), tree_height(F.col("size")).alias("levels")), "trees")
    height, top_height = trees.agg(F.max("levels"), tree_height(F.count(F.lit(1)))).first()
    if height is None:
        return leaves.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                    (("subroot", "string"), ("root", "string"), ("proof", PROOF))])

    placed = _in_order(rows, ["key", "digest", ROW], ["group"])
    nodes = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", "pos", "levels", "digest", "row")
    lower = _rounds(stored(nodes, "leaf-nodes"), height)
    subroots = lower.pop().select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                  F.lit(top_height).alias("levels"), "digest")
    upper = _rounds(subroots, top_height)
    root = upper.pop()

    known = root.select("tree", "pos", F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(upper):
        known = stored(_descend(nodes, known), "proofs")
    known = known.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"),
                         F.col("digest").alias("subroot"), "proof")
    for nodes in lower[:0:-1]:
        known = stored(_descend(nodes, known), "proofs")
    return _descend(lower[0], known).select("row.*", "subroot", F.lit(root.first().digest).alias("root"), "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def verify_received(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check the texts that a receiver holds against the manifest of the documents as sent.

    ``docs`` has the columns of FIELDS as sent, and the text that arrived in the column ``received``.
    Returns one row per document: ``doc_id``, its ``leaf``, ``subroot``, ``root`` and ``proof`` as
    sent, ``proof_sha256`` (of all siblings), ``folded_root``, to which the received text
    leads, and ``verified``. Any field may be null, which differs from an empty one.
    Other columns are ignored; an empty table gives an empty result.
    """
    sent = [F.col(f) for f in FIELDS]
    arrived = [F.col(received) if f == "text" else F.col(f) for f in FIELDS]
    leaves = docs.select("doc_id", "source", record_digest(*sent).alias("leaf"), record_digest(*arrived).alias("arrived"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return with_proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", "proof", F.sha2(siblings, 256).alias("proof_sha256"),
        fold_proof(F.col("arrived"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
