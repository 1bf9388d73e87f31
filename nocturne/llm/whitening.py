"""Whitening of embeddings by a shifted CholeskyQR factorisation.

Whitened vectors have unit variance along every principal component, so that
cosine and Euclidean distances are no longer ruled by a few strong directions.

The principal components come from the triangular factor of the centred rows,
never from a covariance matrix, which would square their condition number. Each
pass sums up the small Gram matrix of the rows, orthogonalised by triangular solves with the
factors found so far, and its Cholesky factor is the next one. The first
pass adds a shift, so that it works for nearly dependent dimensions too. The
product of all factors is R; its singular values and vectors are those of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import stored
from nocturne.sources.tables import read_table

COMPONENTS = 32
# Entries are rounded down to steps of 1 / SCALE and moved by OFFSET: integers have exact sums.
SCALE = 64
OFFSET = 1_000_000
MAX_PASSES = 8
# Passes end when the rows are orthonormal up to this error.
ORTHONORMAL = 1e-12
# Directions this much weaker than the strongest one are rounding errors.
RANK = 1e-12
TOGETHER = 2_000


class Whitening(NamedTuple):
    """What whitening needs to know of all vectors; the columns of ``axes`` are the components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exact."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ (self.axes / np.sqrt(self.variances))


def on_grid(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE,
            offset: int = OFFSET) -> DataFrame:
    """``key`` and the integer vector ``x`` of every row whose vector is complete.

    Null and empty vectors, and those with a null, NaN or infinite entry, are left out.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(key, steps.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    flat = column.flatten().to_numpy()
    if len(flat) != len(column) * len(column[0]) or len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError("all vectors must have the same length")
    return flat.reshape(len(column), -1)


def _sum(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """The number of rows, and the sum of what ``part`` gives for their batches, as a flat array.

    Each task sends one array, and Spark adds them up; the driver gets the total alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                x = _matrix(batch.column(0).slice(first, TOGETHER))
                own = np.ravel(part(x))
                n, total = n + len(x), own if total is None else total + own
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)],
                ["cell", "n", "value"])

    cells = (rows.select("x").mapInArrow(run, f"cell long, n long, value {kind}")
             .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).toArrow().sort_by("cell"))
    counts = set(cells["n"].to_pylist())
    if len(counts) > 1:
        raise ValueError("all vectors must have the same length")
    return max(counts, default=0), cells["value"].to_numpy()


def solve_rows(a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``q`` with ``q @ r == a`` for an upper triangular ``r``, by substitution from the first column on."""
    q = np.empty_like(a)
    for j in range(a.shape[1]):
        q[:, j] = (a[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def cholesky_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``gram``, with a shift of its diagonal if asked for or needed."""
    size = len(gram)
    step = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(gram)
    shift = step if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, step)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest ``components`` principal components of the vectors ``x``; None without rows.

    Components without variance are left out, so there can be fewer.
    """
    n, sums = _sum(rows, lambda x: x.sum(axis=0), "long")
    if not n:
        return None
    size = len(sums)
    factors: tuple[np.ndarray, ...] = ()
    for _ in range(MAX_PASSES):

        def gram_part(x: np.ndarray, known: tuple[np.ndarray, ...] = factors) -> np.ndarray:
            q = reduce(solve_rows, known, (n * x - sums) / n)
            return q.T @ q

        gram = _sum(rows, gram_part, "double")[1].reshape(size, size)
        if not gram.any():
            return Whitening(n, sums, np.empty((size, 0)), np.empty(0), 0.0)
        factors += (cholesky_factor(gram, shifted=not factors),)
        # Dependent dimensions leave directions of length zero; the others must have length one.
        if len(factors) > 1 and np.abs(gram @ gram - gram).max() < ORTHONORMAL:
            break
    _, lengths, axes = np.linalg.svd(reduce(lambda r, factor: factor @ r, factors))
    variances = lengths ** 2 / n
    kept = min(components, int((lengths > RANK * lengths[0]).sum()))
    return Whitening(n, sums, axes[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    kept = len(model.variances)
    if not kept:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    return float(np.abs(_sum(rows, part, "double")[1].reshape(kept, kept) / model.n - np.eye(kept)).max())


def _squares(centred: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact; null where it does not fit 64 bits."""
    fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
    return pa.array(np.where(fits, (np.where(fits[:, None], centred, 0) ** 2).sum(axis=1), 0), mask=~fits)


def whitened_components(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """One row per vector and component: ``key``, ``component`` (from 1), ``deviation`` and ``whitened``.

    ``deviation`` is the vector's squared distance from the mean, times ``n`` squared; it is
    exact, and null where it does not fit a long.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tuple(model))
    kept = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Whitening(*shared.value)
        for batch in batches:
            for first in range(0, len(batch) if kept else 0, TOGETHER):
                part = batch.slice(first, TOGETHER)
                x = _matrix(part.column(1))
                each = pa.array(np.repeat(np.arange(len(x)), kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                     _squares(own.centred(x)).take(each), pa.array(own.whiten(x).ravel())],
                    [key, "component", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "x").mapInArrow(run, f"`{key}` {kind}, component int, deviation long, whitened double")


def whiten_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every complete vector, and how good the fit is.

    Adds to ``whitened_components`` the columns ``n`` (vectors fitted), ``explained`` (the
    component's share of the whole variance) and ``identity_error``. Vectors that are null,
    empty or not finite are left out; repeated rows count one by one; vectors of different lengths are an
    error. Other columns are ignored; without any complete vector, or if all are
    equal, the result is empty.
    """
    rows = stored(on_grid(vectors, key, vector), "grid-vectors")
    model = fit_whitening(rows, components)
    if model is None:
        model = Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whitened_components(rows, model, key).select(
        key, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its strongest whitened components."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
