"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint, the majority vote over the hashes of its
word shingles. Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

Distinct fingerprints are dealt into shards such that any two within the radius
meet in at least one. Each shard is held as a BK-tree: a child hangs on its parent by
their Hamming distance, and a search follows only the edges that can lead to a
fingerprint within the radius. A shard reports which of its fingerprints belong
together, as one link per fingerprint and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import ROW, documents, fields, keep_rows, stored, with_row_keys
from nocturne.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
WIDE, NARROW = 2, 5
FULL = 1_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 for a text without words.

    Only A-Z are lower-cased. A bit is set if it is set in over half of the
    shingles' hashes. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (a long with the same 64 bits) of every row."""
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, fingerprint long")


def tree_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the index of the first one in its group.

    Builds the BK-tree and searches it in one descent: a node's distances to all
    fingerprints still to be placed below it give its children, and those within
    the radius of an edge take part in the search below that edge.
    """
    label = np.arange(len(prints))
    # Each entry: the fingerprints of one subtree, and those searching in it.
    work = [(label.copy(), label.copy())]
    while work:
        below, seekers = work.pop()
        node, below = below[0], below[1:]
        away = np.bitwise_count(prints[seekers] ^ prints[node]).astype(np.int64)
        near = label[seekers[away <= radius]]
        if (near != label[node]).any():
            joined = np.unique(np.append(near, label[node]))
            label[np.isin(label, joined)] = joined[0]
        if not len(below):
            continue
        edge = np.bitwise_count(prints[below] ^ prints[node])
        order = np.argsort(edge, kind="stable")
        cuts = np.flatnonzero(np.diff(edge[order])) + 1
        for child in np.split(below[order], cuts):
            at = int(np.bitwise_count(prints[child[0]] ^ prints[node]))
            work.append((child, seekers[np.abs(away - at) <= radius]))
    return label


def _shard_keys(radius: int, agreeing: int) -> Column:
    """The shards of a fingerprint.

    Cut into ``radius + agreeing`` bands of bits, two fingerprints that differ in at most ``radius``
    bits agree on ``agreeing`` bands at least. Every choice of so many bands makes one shard of those that agree
    on them.
    """
    count = radius + agreeing
    cuts = [BITS * i // count for i in range(count + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(bands, agreeing)]
    return F.array(*[F.xxhash64(F.lit(agreeing), F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for i, mask in enumerate(masks)])


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shard and fingerprint columns of rows sorted by shard, never cut inside a shard."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        shard, prints = (batch.column(i).to_numpy() for i in (0, 1))
        cut = int(np.searchsorted(shard, shard[-1]))
        if cut or (held and held[-1][0][-1] != shard[-1]):
            held.append((shard[:cut], prints[:cut]))
            yield tuple(np.concatenate(c) for c in zip(*held))
            held = []
        held.append((shard[cut:], prints[cut:]))
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    Shards of fingerprints that agree on WIDE bands suffice for ordinary texts. Many variants of one text can fill a
    shard, though, and a tree of near neighbours has little to skip. The fingerprints of shards
    above FULL are therefore dealt again, to many more shards, whose members agree on NARROW bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, own in _whole_shards(batches):
            cuts = np.flatnonzero(np.diff(shard)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(shard)]))
            several = ends - starts > 1
            pairs = []
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                tree = own[a:b].view(np.uint64)
                label = tree_groups(tree, radius)
                moved = np.flatnonzero(label != np.arange(b - a))
                pairs.append((own[a:b][moved], own[a:b][label[moved]]))
            if pairs:
                a, b = (np.concatenate(c) for c in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def deal(part: DataFrame, agreeing: int) -> DataFrame:
        return part.select(F.explode(_shard_keys(radius, agreeing)).alias("shard"), "fingerprint")

    dealt = deal(prints, WIDE)
    full = stored(dealt.groupBy("shard").count().where(F.col("count") > FULL).select("shard"), "full-shards")
    again = stored(dealt.join(full, "shard", "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
    return (dealt.join(full, "shard", "left_anti").union(deal(again, NARROW))
            .repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest key of the group that links of at most
    ``radius`` bits connect; a text without links is its own group. Null and empty
    texts have fingerprint zero and are linked like any other. Rows that repeat a key are
    kept; null keys are ignored when the smallest is chosen. Other columns
    are ignored; an empty table gives an empty result.
    """
    prints = stored(simhash(docs, key, text, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    distinct = stored(distinct, "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged.

    It is the one with the smallest ``doc_id``; a row without one stays only if the whole group has none.
    ``from_files`` is as in ``with_row_keys``.
    """
    keyed = with_row_keys(docs, from_files)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    found = near_duplicates(fields(keyed, "doc_id", "text").withColumn("key", order), "key").where("key = component_id")
    return keep_rows(keyed, found.select(F.col("key")[ROW].alias(ROW)))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(documents(spark, tables_dir, "doc_id", "text"))
