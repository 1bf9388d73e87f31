"""Token counts for a byte-level merge vocabulary.

Texts are cut into pre-tokens, and pre-tokens seen for the first time are merged together
in one ragged array: each round finds every sequence's pair of lowest rank and
merges it everywhere in that sequence, until no sequence has a pair left. Only
the number of symbols that survive is kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import documents

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
# The pattern by which byte-level vocabularies of this kind cut a text.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pre-tokens remembered per process, and the longest that are.
MEMORY = 500_000
LONGEST = 64
TOGETHER = 500
NEVER = np.iinfo(np.int64).max


def byte_signs() -> list[str]:
    """The character that stands for each byte: itself if it prints, else one above 255."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    signs = {b: chr(b) for b in prints}
    others = (b for b in range(256) if b not in signs)
    signs |= {b: chr(256 + i) for i, b in enumerate(others)}
    return [signs[b] for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizers library does, without tokens that it would add."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        cut, model = spec["pre_tokenizer"], spec["model"]
        if (spec["normalizer"], cut["type"], cut["add_prefix_space"], cut["use_regex"], model["type"]) != (
                None, "ByteLevel", False, True, "BPE"):
            raise ValueError("only plain byte-level merge vocabularies are supported")
        special = [t for t in spec["added_tokens"] if t["content"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError("added tokens that take in their surroundings are not supported")
        longest_first = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        ids = model["vocab"]
        self.first = np.array([ids[s] for s in byte_signs()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def survivors(self, tokens: Sequence[str]) -> np.ndarray:
        """How many symbols are left of each pre-token when all merges are done."""
        raw = [t.encode("utf-8") for t in tokens]
        sizes = np.array([len(r) for r in raw], np.int64)
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), sizes)
        counts = sizes.copy()
        while len(symbols) > 1:
            rank = np.append(np.where(owner[:-1] == owner[1:], self._rank(symbols[:-1], symbols[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            # A sequence without a pair is done and leaves the array.
            open_ = np.repeat(lowest < NEVER, lengths)
            symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
            if not len(symbols):
                break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths)[open_])
            # In a stretch such as "aaaa", every second pair overlaps the one before.
            fresh = np.diff(at, prepend=-2) != 1
            turn = np.arange(len(at))
            turn -= np.maximum.accumulate(np.where(fresh, turn, 0))
            at = at[turn % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            np.subtract.at(counts, owner[at], 1)
            symbols, owner = symbols[left], owner[left]
        return counts

    def count(self, texts: Sequence[str | None]) -> Iterator[int]:
        """The number of tokens of each text; 0 for a null one."""
        for first in range(0, len(texts), TOGETHER):
            if len(self.known) > MEMORY:
                self.known.clear()
            cut, extra = [], []
            for text in texts[first:first + TOGETHER]:
                parts = self.special.split(text or "")
                extra.append(len(parts) - 1)
                cut.append(list(chain.from_iterable(map(PRE_TOKEN.findall, parts))))
            new = list(set(chain.from_iterable(cut)).difference(self.known))
            if new:
                self.known.update(zip(new, self.survivors(new).tolist()))
            for tokens, n in zip(cut, extra):
                yield sum(map(self.known.__getitem__, tokens)) + n
            for token in new:
                if len(token) > LONGEST:
                    del self.known[token]


_counters: dict[str, TokenCounter] = {}


def counter(vocabulary: str) -> TokenCounter:
    """This process's counter for a vocabulary, with what it remembers from earlier tasks."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def count_tokens(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The strings of special tokens inside a text count as one token each, the library's
    default. The vocabulary file is read on Spark's driver and broadcast; its size does not
    depend on the data. Null and empty texts have no tokens. Repeated rows are counted
    alike; other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary.value)
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array(own.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], [key, "n_bytes", "n_tokens"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, and whether it exceeds a context of LIMIT tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(documents(spark, tables_dir, "doc_id", "text"), path).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
