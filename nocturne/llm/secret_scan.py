"""Finding secrets such as passwords, tokens and access keys in texts.

Fixed patterns find the known formats. What they miss is left to a small convolutional
network over characters: it reads every other string that could be a secret, together with
its surroundings. It learns from labelled findings; the patterns' own ones, all of them, serve when
there are no better. Many findings are learned in parallel shares, whose weights are averaged after
each round. Its scores are calibrated on findings it was not trained on, and
its thresholds keep the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import documents, stored

_VALUE = "[A-Za-z0-9+/_.=-]"
# Kind, pattern, the group that holds the secret, and its least length. Only A-Z ignore case.
PATTERNS = (
    ("assign", re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE}+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    # Shorter runs than 16 could never count, so the pattern skips them.
    ("hex", re.compile("[0-9a-f]{16,}"), 0, 16),
)
# A text without any of these in small letters has no assignment.
HINTS = ("passw", "secret", "token", "key")
LIKELY = "likely"
KINDS = (*(p[0] for p in PATTERNS), LIKELY)
# Strings that the network reads: long enough, and with a digit.
CANDIDATE = re.compile(_VALUE + "{12,}")
DIGIT = re.compile("[0-9]")
BEFORE, AFTER = 24, 12

# Longer strings are read in pieces, and the best score counts.
PIECE = 1_024
# From this many findings on they are learned in several shares, at most SHARES.
SHARE, SHARES = 4_000, 32

WIDTH, FILTERS = 5, 24
EPOCHS, BATCH, RATE = 12, 64, 0.05
RECALL = 0.95
SEED = 11
_INSIDE = bytes(range(128, 256)) * 2

_TEXT, _PLACE = pa.string(), pa.int32()
SPANS = pa.list_(pa.struct({"kind": _TEXT, "start": _PLACE, "end": _PLACE}))
SNIPPETS = pa.list_(pa.struct({"start": _PLACE, "end": _PLACE, "label": _PLACE, "before": _TEXT, "value": _TEXT,
                               "after": _TEXT}))
SPANS_SQL = "array<struct<kind:string,start:int,end:int>>"
SNIPPETS_SQL = "array<struct<start:int,end:int,label:int,before:string,value:string,after:string>>"


class Network(NamedTuple):
    """``table`` has the filters' weights for each place and character; ``out`` weighs the pooled filters.

    ``scale`` and ``shift`` turn the output into calibrated log-odds. ``thresholds`` are the
    probabilities from which a string of each shape counts as a secret.
    """

    table: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    thresholds: tuple[float, ...] = ()


def scan_text(text: str | None) -> tuple[list[dict], list[dict]]:
    """The spans that the patterns find, and snippets: the secrets in them and all other strings to judge."""
    text = text or ""
    low = text.lower()
    spans, places = [], {}
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(h in low for h in HINTS):
            continue
        for m in pattern.finditer(text):
            a, b = m.span(group)
            if b - a >= least:
                spans.append({"kind": kind, "start": m.start(), "end": m.end()})
                places[a, b] = 1
    spans.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
    known = end = 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while known < len(spans) and spans[known]["start"] < b:
            end = max(end, spans[known]["end"])
            known += 1
        if end <= a and DIGIT.search(text, a, b):
            places[a, b] = 0
    return spans, [{"start": a, "end": b, "label": label, "before": text[max(a - BEFORE, 0):a], "value": text[a:b],
                    "after": text[b:b + AFTER]} for (a, b), label in places.items()]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``spans`` and ``snippets`` of every row, as ``scan_text`` gives them."""
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], SPANS), pa.array([f[1] for f in found], SNIPPETS)],
                [key, "spans", "snippets"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, spans {SPANS_SQL}, snippets {SNIPPETS_SQL}")


def shape(value: str) -> int:
    """0 for digits alone, 1 for hexadecimal digits, 2 for anything else."""
    return 0 if value.isdigit() else 1 if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) else 2


def _pack(snippets: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all snippets in a row, and where each begins.

    Zeros keep neighbours apart. Characters of the value have codes from 128 on, those around it below.
    """
    gap = bytes(WIDTH - 1)
    parts = [gap + s["before"].encode("ascii", "replace") + s["value"].encode("ascii", "replace").translate(_INSIDE)
             + s["after"].encode("ascii", "replace") for s in snippets]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return np.frombuffer(b"".join(parts) + gap, np.uint8), starts


def _filters(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The positive part of every filter at every place: each place adds up the weights of the next WIDTH characters."""
    size = len(codes) - WIDTH + 1
    return np.maximum(sum(table[k][codes[k:k + size]] for k in range(WIDTH)), 0)


def _pool(active: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest and the mean value of each filter in each snippet, a constant, and the snippets' lengths."""
    lengths = np.diff(np.append(starts, len(active)))
    mean = np.add.reduceat(active, starts) / lengths[:, None]
    return np.hstack([np.maximum.reduceat(active, starts), mean, np.ones((len(starts), 1))]), lengths


def _outputs(net: Network, snippets: Sequence[dict]) -> np.ndarray:
    codes, starts = _pack(snippets)
    return _pool(_filters(net.table, codes), starts)[0] @ net.out


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _start(dice: np.random.Generator) -> list[np.ndarray]:
    """Random weights of the filters and of the output, and the sums of their squared steps so far."""
    table, out = dice.normal(0, 0.1, (WIDTH, 256, FILTERS)), dice.normal(0, 0.1, 2 * FILTERS + 1)
    return [table, out, np.full_like(table, 1e-6), np.full_like(out, 1e-6)]


def _learn(state: list[np.ndarray], snippets: Sequence[dict], secrets: float, dice: np.random.Generator) -> None:
    """One round over labelled snippets, by gradient steps that shrink with each weight's past ones.

    ``secrets`` is the share of label 1 among all snippets; both labels count the same in total.
    """
    table, out, *past = state
    labels = np.array([s["label"] for s in snippets], float)
    weights = np.where(labels > 0, 0.5 / max(secrets, 1e-9), 0.5 / max(1 - secrets, 1e-9))
    order = dice.permutation(len(snippets))
    for at in np.array_split(order, len(order) // BATCH + 1):
        codes, starts = _pack([snippets[i] for i in at])
        active = _filters(table, codes)
        pooled, lengths = _pool(active, starts)
        wrong = (_chance(pooled @ out) - labels[at]) * weights[at] / len(at)
        back = np.outer(wrong, out)
        highest = active == np.repeat(pooled[:, :FILTERS], lengths, axis=0)
        slope = np.repeat(back[:, FILTERS:-1] / lengths[:, None], lengths, axis=0)
        slope += highest * np.repeat(back[:, :FILTERS], lengths, axis=0)
        slope *= active > 0
        steps = np.zeros_like(table)
        for k in range(WIDTH):
            np.add.at(steps[k], codes[k:k + len(slope)], slope)
        for value, step, seen in ((table, steps, past[0]), (out, wrong @ pooled, past[1])):
            seen += step ** 2
            value -= RATE * step / np.sqrt(seen)


def _redrawn(snippet: dict, dice: np.random.Generator) -> dict:
    """The same finding as a format without a pattern would show it: other characters, and nothing telling before it."""
    digits, others = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    alphabet = digits if snippet["value"].isdigit() else others
    value = "".join(dice.choice(list(alphabet), len(snippet["value"])))
    return snippet | {"value": value, "before": snippet["before"][-2:]}


def _with_redrawn(snippets: Sequence[dict], dice: np.random.Generator) -> list[dict]:
    return [*snippets, *(_redrawn(s, dice) for s in snippets if s["label"])]


def _calibrated(net: Network, odds: np.ndarray, labels: np.ndarray, shapes: np.ndarray, counts: np.ndarray) -> Network:
    """``net`` with its scale and thresholds, from the outputs of findings it was not trained on.

    ``counts`` says how many findings each entry stands for. Each shape's threshold is one half, or less
    where that would lose more than 1 - RECALL of the secrets.
    """
    # Labels just short of 0 and 1, or the scale would grow without end where both are told apart.
    secrets, others = counts @ labels, counts @ (1 - labels)
    aim = np.where(labels > 0, 1 - 1 / (secrets + 2), 1 / (others + 2))
    inputs, line = np.column_stack([odds, np.ones_like(odds)]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = _chance(inputs @ line)
        bend = (inputs.T * (counts * chance * (1 - chance))) @ inputs + 1e-3 * np.eye(2)
        line -= np.linalg.solve(bend, inputs.T @ (counts * (chance - aim)) + 1e-3 * (line - [1.0, 0.0]))
    scores, thresholds = _chance(inputs @ line), []
    for own in range(3):
        at = np.flatnonzero((labels > 0) & (shapes == own))
        at = at[np.argsort(scores[at])]
        reached = np.cumsum(counts[at])
        lost = int((1 - RECALL) * (reached[-1] - 1)) if len(at) else 0
        thresholds.append(min(0.5, float(scores[at[np.searchsorted(reached, lost, "right")]])) if len(at) else 0.5)
    return net._replace(scale=float(line[0]), shift=float(line[1]), thresholds=tuple(thresholds))


def train(findings: Sequence[dict]) -> Network | None:
    """A calibrated network from a list of labelled snippets; None with fewer than two of a label.

    A quarter of the findings is kept from training, to calibrate the scores and find the thresholds.
    """
    dice = np.random.default_rng(SEED)
    labelled = [[s for s in findings if s["label"] == label] for label in (0, 1)]
    if min(map(len, labelled)) < 2:
        return None
    kept = [s for own in labelled for s in own[::4]]
    learned = _with_redrawn([s for own in labelled for i, s in enumerate(own) if i % 4], dice)
    state = _start(dice)
    for _ in range(EPOCHS):
        _learn(state, learned, sum(s["label"] for s in learned) / len(learned), dice)
    net = Network(*state[:2])
    return _calibrated(net, _outputs(net, kept), np.array([s["label"] for s in kept], float),
                       np.array([shape(s["value"]) for s in kept]), np.ones(len(kept)))


def train_on_all(findings: DataFrame) -> Network | None:
    """``train`` for a table of any size: every row of ``labelled_findings`` is learned from or calibrates.

    Each round, every share of the findings continues from the common weights; their results are averaged by
    the number of findings. The kept quarter is counted by output, in steps of a hundredth.
    """
    sizes = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    size, secrets = sum(sizes.values()), sizes.get(1, 0)
    if min(secrets, size - secrets) < 2:
        return None
    turn = F.xxhash64("value", "before", "after", F.lit(SEED))
    order = [turn, F.col("value"), F.col("before"), F.col("after")]
    if size <= SHARE:
        return train([r.asDict() for r in findings.orderBy("label", *order).collect()])
    spark, kept = findings.sparkSession, F.pmod(turn, F.lit(4)) == 0
    shares = min(SHARES, -(-size // SHARE))
    learned = findings.where(~kept).repartition(shares, turn).sortWithinPartitions(*order).persist()
    state = _start(np.random.default_rng(SEED))
    for number in range(EPOCHS):
        state = _common_round(learned, state, 2 * secrets / (size + secrets), number)
    learned.unpersist()
    net = Network(*state[:2])
    shared = spark.sparkContext.broadcast(tuple(net))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*shared.value)
        for batch in batches:
            snippets = batch.to_pylist()
            for first in range(0, len(snippets), BATCH):
                part = snippets[first:first + BATCH]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.floor(_outputs(own, part) * 100) / 100), pa.array([s["label"] for s in part], _PLACE),
                     pa.array([shape(s["value"]) for s in part], _PLACE)], ["odds", "label", "shape"])

    seen = findings.where(kept).mapInArrow(outputs, "odds double, label int, shape int")
    counted = seen.groupBy("odds", "label", "shape").count().orderBy("odds", "label", "shape").collect()
    odds, labels, shapes, counts = np.array(counted, float).reshape(-1, 4).T
    return _calibrated(net, odds, labels, shapes, counts)


def _common_round(learned: DataFrame, state: list[np.ndarray], secrets: float, number: int) -> list[np.ndarray]:
    """The weights after one round in which each partition of ``learned`` starts from ``state``, averaged."""
    shared = learned.sparkSession.sparkContext.broadcast(state)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = [a.copy() for a in shared.value], 0
        dice = np.random.default_rng([SEED, number, TaskContext.get().partitionId()])
        for batch in batches:
            if batch.num_rows:
                _learn(own, _with_redrawn(batch.to_pylist(), dice), secrets, dice)
                size += batch.num_rows
        if size:
            weights = np.concatenate([a.ravel() for a in own]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([weights])], ["size", "weights"])

    found = learned.mapInArrow(run, "size long, weights binary").collect()
    mean = sum(r["size"] * np.frombuffer(r["weights"]) for r in found) / sum(r["size"] for r in found)
    cuts = np.cumsum([a.size for a in state])[:-1]
    return [part.reshape(a.shape) for part, a in zip(np.split(mean, cuts), state)]


def judge(net: Network, snippets: Sequence[dict]) -> np.ndarray:
    """Whether each snippet's value is likely a secret."""
    verdicts = np.zeros(len(snippets), bool)
    pieces = [(i, s | {"value": s["value"][at:at + PIECE]}) for i, s in enumerate(snippets)
              for at in range(0, len(s["value"]), PIECE)]
    limits = np.array([net.thresholds[shape(s["value"])] for s in snippets])
    for first in range(0, len(pieces), BATCH):
        owner, part = zip(*pieces[first:first + BATCH])
        likely = _chance(_outputs(net, part) * net.scale + net.shift) >= limits[list(owner)]
        verdicts[np.array(owner)[likely]] = True
    return verdicts


def labelled_findings(scanned: DataFrame) -> DataFrame:
    """All different snippets (label, before, value, after); values longer than PIECE in pieces, as they are judged."""
    rows = scanned.select(F.inline("snippets"))
    place = F.explode(F.sequence(F.lit(1), F.length("value"), F.lit(PIECE))).alias("_at")
    rows = rows.select("label", "before", "value", "after", place)
    return rows.select("label", "before", F.substring("value", F.col("_at"), F.lit(PIECE)).alias("value"), "after").distinct()


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", findings: Sequence[dict] | None = None) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end; in characters, the end exclusive) of every row.

    Spans are in the order of their starts, then of KINDS. Those of kind LIKELY are the network's; they overlap no
    other. ``findings`` are labelled snippets (label, before, value, after) to train it on;
    by default they come from the texts, with what the patterns found as label 1. Without findings of
    both labels the patterns' spans are all. Null and empty texts have none; repeated rows
    are searched one by one; other columns are ignored; an empty table gives an empty result.
    """
    scanned = stored(scan(docs, key, text), "scanned-texts")
    net = train_on_all(labelled_findings(scanned)) if findings is None else train(findings)
    if net is None:
        return scanned.select(key, "spans")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*shared.value)
        for batch in batches:
            found = batch.column(1).to_pylist()
            new = [(i, s) for i, row in enumerate(batch.column(2).to_pylist()) for s in row if not s["label"]]
            for (i, s), likely in zip(new, judge(own, [s for _, s in new])):
                if likely:
                    found[i].append({"kind": LIKELY, "start": s["start"], "end": s["end"]})
            for spans in found:
                spans.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], [key, "spans"])

    kind = scanned.schema[key].dataType.simpleString()
    return scanned.mapInArrow(run, f"`{key}` {kind}, spans {SPANS_SQL}")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of secrets of each known format, and all spans found."""
    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != LIKELY)
    return find_secrets(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", *[of_kind(p[0]) for p in PATTERNS], F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
