"""A text classifier on learned vectors of words and of parts of words.

A text is the average of the vectors of its words, of their character n-grams and of
its word pairs, each found by hashing. A softmax layer turns the average into
probabilities. Vectors and layer are learned together by stochastic gradient
descent in numpy, on a bounded sample of labelled texts; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import documents
from nocturne.sources.tables import read_table

BUCKETS = 1 << 17
SIZE = 8
GRAM = 3
# The most labelled texts that are used for learning, and how often each is seen.
SAMPLE = 2000
EPOCHS = 4
RATE = 2.0
SEED = 5
# A text at or above this score counts as good.
THRESHOLD = 0.3
FOLDS = 5
# Words remembered while scoring, and texts scored together.
MEMORY = 400_000
TOGETHER = 500
# The bucket for a word followed by itself, whichever word it is.
SAME = 0


class Model(NamedTuple):
    """What scoring needs: each bucket's share in the log-odds of label 1, and their start."""

    odds: np.ndarray
    start: float


def word_buckets(word: bytes) -> list[int]:
    """The buckets of a word and of its character n-grams; the word's own comes first."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    grams = (marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1))
    return [crc32(part.encode("utf-8")) % BUCKETS for part in chain((marked,), grams)]


def pair_buckets(own: np.ndarray) -> np.ndarray:
    """The buckets of adjacent words, from the words' own buckets."""
    left, right = own[:-1].astype(np.int64), own[1:].astype(np.int64)
    return np.where(left == right, SAME, (left * 1_000_003 + right) % BUCKETS)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def text_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text, and how often each occurs."""
    words = split_words(text)
    known = {w: word_buckets(w) for w in set(words)}
    own = np.array([known[w][0] for w in words], np.int64)
    parts = np.fromiter(chain.from_iterable(known[w] for w in words), np.int64)
    return np.unique(np.concatenate((parts, pair_buckets(own))), return_counts=True)


def train(samples: Sequence[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    """Learn from (buckets, counts, label) of each text. Both labels weigh the same in total."""
    dice = np.random.default_rng(SEED)
    vectors = dice.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
    layer, bias = np.zeros((2, SIZE)), np.zeros(2)
    labels = np.array([label for *_, label in samples], np.int64)
    weight = len(labels) / np.maximum(2 * np.bincount(labels, minlength=2), 1)
    steps = EPOCHS * len(samples)
    for step, at in enumerate(chain.from_iterable(dice.permutation(len(samples)) for _ in range(EPOCHS))):
        buckets, counts, label = samples[at]
        if not len(buckets):
            continue
        rate = RATE * (1 - step / steps) * weight[label]
        share = counts / counts.sum()
        mean = share @ vectors[buckets]
        raw = layer @ mean + bias
        wrong = np.exp(raw - raw.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        back = wrong @ layer
        layer -= rate * 0.1 * np.outer(wrong, mean)
        bias -= rate * 0.01 * wrong
        # Steps by the root of a share: rare buckets would hardly move otherwise.
        vectors[buckets] -= rate * np.outer(np.sqrt(share) * 0.1, back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


class Scorer:
    """Scores texts; remembers what each word adds."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.known: dict[bytes, int] = {}
        self.own = np.zeros(MEMORY, np.int64)
        self.odds = np.zeros(MEMORY)
        self.parts = np.zeros(MEMORY)

    def _learn(self, new: set[bytes]) -> None:
        for at, word in enumerate(new, len(self.known)):
            buckets = word_buckets(word)
            self.own[at], self.odds[at], self.parts[at] = buckets[0], self.model.odds[buckets].sum(), len(buckets)
            self.known[word] = at

    def score(self, texts: Sequence[str | None]) -> Iterator[float]:
        """The probability of label 1 for each text; without words, that of an average of nothing."""
        for first in range(0, len(texts), TOGETHER):
            words = [split_words(t) for t in texts[first:first + TOGETHER]]
            every = set(chain.from_iterable(words))
            new = every.difference(self.known)
            if len(self.known) + len(new) > len(self.own):
                self.known.clear()
                new = every
                if len(new) > len(self.own):
                    self.own, self.odds, self.parts = np.zeros(len(new), np.int64), np.zeros(len(new)), np.zeros(len(new))
            self._learn(new)
            for own in words:
                at = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
                pairs = pair_buckets(self.own[at])
                total = self.odds[at].sum() + self.model.odds[pairs].sum(dtype=float)
                parts = self.parts[at].sum() + len(pairs)
                raw = self.model.start + (total / parts if parts else 0.0)
                yield float(1 / (1 + np.exp(-np.clip(raw, -50, 50))))


def held_out(key: Column) -> Column:
    """Whether a row is kept for testing: one in FOLDS, by the key alone."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_labels(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> Model:
    """Train on at most SAMPLE labelled texts that are not held out.

    The sample is the same in every run. What reaches Spark's driver is the sample's bucket
    counts, at most BUCKETS numbers for each text. Rows without a label are left out;
    without any labelled text every score is 0.5.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(F.col(key)))
              .select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [text_buckets(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"),
                 pa.array([c[0] for c in counted], pa.list_(pa.int32())),
                 pa.array([c[1] for c in counted], pa.list_(pa.int32()))], ["id", "label", "buckets", "counts"])

    rows = texts.mapInArrow(run, "id string, label int, buckets array<int>, counts array<int>").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
    return train([(b.values.to_numpy(), c.values.to_numpy(), y.as_py())
                  for b, c, y in zip(rows["buckets"], rows["counts"], rows["label"])])


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability of label 1, for every row.

    Only the text counts. A null text is scored like an empty one; repeated rows get the
    same score; other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Model(*shared.value))
        for batch in batches:
            scores = pa.array(scorer.score(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [key, "score"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, score double")


def quality_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the documents that are not held out."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    scored = score_texts(docs, learn_labels(docs, labels, "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
