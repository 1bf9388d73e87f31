"""Encoding and decoding with a SentencePiece vocabulary of the merge type.

A text starts as single characters. An agenda holds every adjacent pair that forms a
piece; the pair with the best score, then the leftmost, is merged next, until
none is left. The agenda of a short stretch is a plain list, that of a long one a heap.
Stretches between which the vocabulary has no piece are encoded apart and
remembered, and every stretch that a process meets for the first time is checked
against the sentencepiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from nocturne.llm.common import documents

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Where no piece mixes letters with other characters, both can be encoded apart.
# Otherwise only the space sign, which begins a piece, separates stretches.
FINE = regex.compile(rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}]+|{SPACE}+")
COARSE = regex.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
# When a process remembers so many stretches, those it does not meet again before the next
# time are forgotten. Long ones are not remembered.
MEMORY = 250_000
LONGEST = 64
# Up to so many characters a list is searched faster than a heap is kept.
SHORT = 40
NEVER = float("inf")
TOGETHER = 500


class PieceEncoder:
    """Encodes as the library does, with the end id and without the begin id."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Stretches from inside a text must be checked without the space put before a whole text.
        plain = ModelProto.FromString(model)
        plain.normalizer_spec.add_dummy_prefix = False
        self.checker = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        ids = range(self.library.vocab_size())
        if any(map(self.library.is_unused, ids)):
            raise ValueError("vocabularies with unused pieces are not supported")
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.pieces = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        cores = [p.lstrip(SPACE) for p in self.pieces]
        if any(SPACE in core for core in cores):
            raise ValueError("a space sign inside a piece is not supported")
        self.stretches = FINE if all(FINE.fullmatch(core) for core in cores if core) else COARSE
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, stretch: str) -> tuple[int, ...]:
        """The ids of one stretch, by the agenda."""
        parts = self._merge_short(stretch) if len(stretch) <= SHORT else self._merge_long(stretch)
        try:
            return tuple([self.pieces[part] for part in parts])
        except KeyError:
            ids: list[int] = []
            for part in parts:
                ids.extend([self.pieces[part]] if part in self.pieces else [self.bytes[b] for b in part.encode("utf-8")])
            return tuple(ids)

    def _merge_short(self, stretch: str) -> list[str]:
        cost = self.costs.get
        parts = list(stretch)
        agenda = [cost(stretch[i:i + 2], NEVER) for i in range(len(stretch) - 1)]
        while agenda:
            best = min(agenda)
            if best == NEVER:
                break
            i = agenda.index(best)
            del agenda[i]
            pair = parts[i] + parts.pop(i + 1)
            parts[i] = pair
            if i:
                agenda[i - 1] = cost(parts[i - 1] + pair, NEVER)
            if i < len(agenda):
                agenda[i] = cost(pair + parts[i + 1], NEVER)
        return parts

    def _merge_long(self, stretch: str) -> list[str]:
        costs = self.costs
        parts = list(stretch)
        size = len(parts)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            pair = parts[i] + parts[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, i + 1, pair))
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not parts[left] or after[left] != right or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
                wider = pair + parts[after[left]]
                if wider in costs:
                    heappush(agenda, (costs[wider], left, after[left], wider))
            if before[left] >= 0:
                wider = parts[before[left]] + pair
                if wider in costs:
                    heappush(agenda, (costs[wider], before[left], left, wider))
        return [part for part in parts if part]

    def learn(self, stretches: set[str]) -> None:
        """Encode new stretches and compare each with the library."""
        new = list(stretches)
        for stretch, theirs in zip(new, self.checker.encode(new, num_threads=1)):
            ours = self.merge(stretch)
            if list(ours) != theirs:
                raise RuntimeError(f"{stretch!r} is encoded as {ours}, but as {theirs} by the library")
            self.known[stretch] = ours

    def encode(self, texts: Sequence[str | None]) -> Iterator[list[int]]:
        """The ids of each text; a null text counts as empty."""
        end = self.library.eos_id()
        for first in range(0, len(texts), TOGETHER):
            if len(self.known) > MEMORY:
                self.known, self.older = {}, self.known
            cut = [self.stretches.findall((SPACE + t).replace(" ", SPACE)) if t else []
                   for t in texts[first:first + TOGETHER]]
            new = set(chain.from_iterable(cut)).difference(self.known)
            again = self.older.keys() & new
            self.known.update((stretch, self.older[stretch]) for stretch in again)
            new -= again
            self.learn(new)
            for stretches in cut:
                ids = list(chain.from_iterable(map(self.known.__getitem__, stretches)))
                ids.append(end)
                yield ids
            for stretch in new:
                if len(stretch) > LONGEST:
                    del self.known[stretch]


_encoders: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model, with what it remembers from earlier tasks."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``ids`` (with the end id) and ``decoded``.

    ``decoded`` is the library's text for the ids. The model file is read on Spark's driver and
    broadcast; its size does not depend on the data. Null and empty texts have the end id
    alone. Repeated rows are encoded alike; other columns are ignored; an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                ids = list(own.encode(part.column(1).to_pylist()))
                flat = np.fromiter(chain.from_iterable(ids), np.int32)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = [own.library.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(decoded, pa.string())], [key, "ids", "decoded"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids, joined by single spaces."""
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256)


def encoded_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, the number of ids, and digests of the ids and of the decoded text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode_pieces(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, encoded and decoded again, as digests."""
    return encoded_digests(documents(spark, tables_dir, "doc_id", "text"))
