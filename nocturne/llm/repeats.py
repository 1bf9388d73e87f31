"""Removal of long passages that occur more than once, by bucket-pointer refinement.

A suffix array orders all suffixes of a corpus; a passage of LENGTH bytes that occurs
twice shows up as two suffixes in one bucket at that depth. Buckets are refined as
in bucket-pointer refinement: suffixes start in buckets of equal q-grams, and a
bucket at twice the depth is named by a suffix's own bucket and the bucket of the
suffix that many bytes later, names being reused from level to level. Names are
64-bit ids made from the contents, so every task gives equal strings equal
names without exchanging ranks.

Only buckets with several members are refined, and not every position has to travel.
A string of LENGTH bytes is filed under the smallest q-gram in it. Neighbouring strings
mostly share that q-gram and form a run, and a corpus has one run for about 35 bytes:

1. q-grams that only one run is filed under are dropped: nothing in it repeats.
2. Runs left in a bucket are compared whole. Those that occur again, repeat whole.
3. Where whole runs differ inside one bucket, as at the edges of a shared passage,
   their single strings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import documents, stored, tidy_session

LENGTH = 200
GRAM = 128
# Strings whose smallest q-gram is the same one lie at most this far apart.
REACH = LENGTH - GRAM + 1
# Text is handled in pieces of up to 2**PLACE bytes, so that a q-gram's place fits into
# the low bits of its name; the rest of the name still tells q-grams apart.
PLACE = 18
PIECE = (1 << PLACE) - LENGTH
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class Runs(NamedTuple):
    """Runs of strings filed under one q-gram, by position in the batch's bytes."""

    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    whole: np.ndarray


def _pair(near: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The name of a bucket made of two: a suffix's own and that of a later offset."""
    name = near * _ODD[0]
    name ^= name >> np.uint64(29)
    name += later
    name *= _ODD[1]
    name ^= name >> np.uint64(32)
    return name


def _deeper(names: np.ndarray, offset: int) -> np.ndarray:
    return _pair(names[: len(names) - offset], names[offset:])


def _names(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names of all positions at depth GRAM and at depth LENGTH."""
    size = len(piece)
    padded = piece + bytes(16)
    depth8 = np.empty(size, np.uint64)
    for shift in range(min(8, size)):
        own = depth8[shift::8]
        own[:] = np.frombuffer(padded, "<u8", len(own), shift)
    names = depth8
    for depth in (8, 16, 32, 64):
        names = _deeper(names, depth)
    return names, _deeper(names, LENGTH - GRAM)


def _piece_runs(piece: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Runs of the texts at ``starts`` to ``ends`` of one piece, and the names of all its strings."""
    grams, strings = _names(piece)
    least = (grams >> np.uint64(PLACE) << np.uint64(PLACE)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (REACH - width)], least[REACH - width:])
    least, strings = least[: len(piece) - LENGTH + 1], strings[: len(piece) - LENGTH + 1]
    inside = np.zeros(len(least) + 1, np.int32)
    long_enough = ends - starts >= LENGTH
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, np.minimum(ends[long_enough] - LENGTH + 1, len(least)), -1)
    inside = np.cumsum(inside[:-1]) > 0
    cut = np.ones(len(least) + 1, bool)
    cut[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(cut)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    filed = least[first]
    whole = _pair(_pair(strings[first], strings[last]), (last - first).astype(np.uint64))
    return Runs(first, last, (filed >> np.uint64(PLACE)).astype(np.int64),
                whole.view(np.int64)), strings


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text begins, with the end of the last."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, Runs, np.ndarray]]:
    """For each piece of the texts: where it begins, its runs, the names of its strings.

    A text above PIECE bytes is cut into pieces that overlap, so that each of its strings
    lies in one piece. Cutting a run makes it differ from its copies; their
    strings are then compared one by one, with the same outcome.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        start = int(offsets[row])
        end = max(int(np.searchsorted(offsets, start + PIECE, "right")) - 1, row + 1)
        if offsets[end] - start <= PIECE:
            texts = offsets[row:end + 1] - start
            parts = [(start, int(offsets[end]), texts[:-1], texts[1:])]
        else:
            stop = int(offsets[end])
            step = PIECE - LENGTH + 1
            parts = [(a, min(a + PIECE, stop), np.zeros(1, np.int64), np.array([min(PIECE, stop - a)]))
                     for a in range(start, stop - LENGTH + 1, step)]
        for a, b, starts, ends in parts:
            if b - a >= LENGTH:
                yield a, *_piece_runs(data[a:b].tobytes(), starts, ends)
        row = end


def _filed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of a batch of texts: the row's key, the q-gram's name, the run's name."""
    for batch in batches:
        data, offsets = _text_bytes(batch.column(1))
        rows, grams, wholes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, runs, _ in _runs(data, offsets):
            rows.append(np.searchsorted(offsets, runs.first + start, "right") - 1)
            grams.append(runs.gram)
            wholes.append(runs.whole)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(grams)),
             pa.array(np.concatenate(wholes))], ["id", "gram", "whole"])


def _pool(column: pa.Array) -> np.ndarray:
    """The distinct numbers in a column of lists. Names tell contents, so rows can share them."""
    return np.unique(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def _in(values: np.ndarray, pool: np.ndarray) -> np.ndarray:
    if not len(pool):
        return np.zeros(len(values), bool)
    return pool[np.minimum(np.searchsorted(pool, values), len(pool) - 1)] == values


def _asked_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of the runs asked for."""
    for batch in batches:
        data, offsets = _text_bytes(batch.column(1))
        asked = _pool(batch.column(2))
        for start, runs, strings in _runs(data, offsets):
            chosen = np.flatnonzero(_in(runs.whole, asked))
            sizes = runs.last[chosen] - runs.first[chosen] + 1
            run = np.repeat(chosen, sizes)
            place = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + runs.first[run]
            rows = np.searchsorted(offsets, place + start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(runs.gram[run]), pa.array(strings[place].view(np.int64))],
                ["id", "gram", "string"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's repeated spans and what is left of it."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, offsets = _text_bytes(batch.column(1))
        whole, single = _pool(batch.column(2)), _pool(batch.column(3))
        edge = np.zeros(len(data) + 1, np.int32)
        for start, runs, strings in _runs(data, offsets):
            again = _in(runs.whole, whole)
            np.add.at(edge, runs.first[again] + start, 1)
            np.add.at(edge, runs.last[again] + start + LENGTH, -1)
            if len(single):
                lone = np.flatnonzero(~again)
                sizes = runs.last[lone] - runs.first[lone] + 1
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - runs.first[lone], sizes)
                place = place[_in(strings[place].view(np.int64), single)] + start
                np.add.at(edge, place, 1)
                np.add.at(edge, place + LENGTH, -1)
        covered = np.cumsum(edge[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = covered[a:b]
            if own.any():
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])])
                kept.append(data[a:b][~own].tobytes())
            else:
                spans.append([])
                kept.append(data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"])


def _by_id(left: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = lists.withColumnRenamed("id", "_id")
    return left.join(lists, left["id"].eqNullSafe(lists["_id"]), how).drop("_id")


def _or_none(column: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast("array<long>")).alias(column)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of LENGTH bytes starting anywhere else too.

    Returns one row per input row: ``key``, ``n_bytes``, ``spans`` (the longest
    stretches cut, as byte offsets) and ``kept`` (the other bytes, joined; a cut can fall
    inside a character, so they are binary). Strings never cross texts, those of the same
    text count, and all are judged on the input. A null text counts as empty. Rows
    that repeat a key are separate texts. Other columns are ignored; an empty table
    gives an empty result.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    runs = docs.mapInArrow(_filed_runs, f"id {id_type}, gram long, whole long")
    several = F.count(F.lit(1)) > 1
    shared = stored(runs.groupBy("gram").agg(several.alias("several")).where("several").select("gram"), "shared-grams")
    members = stored(runs.join(shared, "gram"), "shared-runs")

    classes = members.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("sample"))
    classes = stored(classes, "run-classes")
    # Buckets that hold different runs, some of them single: one run of each class is looked into.
    mixed = classes.groupBy("gram").agg(several.alias("several"), F.min("n").alias("least"))
    mixed = mixed.where("several and least = 1").select("gram", F.lit(True).alias("mixed"))
    classes = stored(classes.join(mixed, "gram", "left"), "bucket-classes")
    marks = members.join(classes, ["gram", "whole"]).groupBy("id").agg(
        F.collect_set(F.when(F.col("n") > 1, F.col("whole"))).alias("again"),
        F.collect_set(F.when(F.col("mixed") & F.col("id").eqNullSafe(F.col("sample")), F.col("whole"))).alias("asked"))
    marks = stored(marks, "marked-runs")

    asked = _by_id(docs, marks.where(F.size("asked") > 0).select("id", "asked"), "inner")
    strings = stored(asked.mapInArrow(_asked_strings, f"id {id_type}, gram long, string long"), "open-strings")
    twice = strings.groupBy("gram", "string").agg(several.alias("several")).where("several")
    twice = stored(twice.select("gram", "string"), "repeated-strings")
    found = strings.join(twice, ["gram", "string"]).groupBy("id").agg(F.collect_set("string").alias("strings"))

    marked = _by_id(_by_id(docs, marks.select("id", "again"), "left"), found, "left")
    return (marked.select("id", "text", _or_none("again"), _or_none("strings"))
            .mapInArrow(_cut_texts, f"id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", key))


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its repeated passages and a digest of the rest."""
    cut = repeated_spans(documents(tidy_session(spark), tables_dir, "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
