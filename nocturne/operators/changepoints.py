"""Change-point decomposition as a Spark job, and candidate selection.

``decompose_series`` hashes and sorts the dense, cleaned series by cell and fits
them with the NumPy kernel in ``changepoint_model`` inside ``mapInArrow``, many
at once; a task holds SERIES_ROWS rows at a time, or one series if that is longer.
A series whose fit fails is kept as a row with ``error`` set,
so one bad series never stops the rest; ``split_failures`` separates them.

Everything after the fit works on the ``fits`` rows (one per series, arrays
along the axis) and is row-local.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from nocturne.operators.changepoint_model import decompose_all
from nocturne.session import data_width

FIT_FIELDS = [
    T.StructField("dates", T.ArrayType(T.DateType())),
    T.StructField("trend", T.ArrayType(T.DoubleType())),
    T.StructField("slope", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.ArrayType(T.DoubleType())),
    T.StructField("candidates", T.ArrayType(T.DoubleType())),
    T.StructField("cp_occ", T.ArrayType(T.DoubleType())),
    T.StructField("r2", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


# Rows that a task gathers before it fits the series in them side by side.
SERIES_ROWS = 1 << 16


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The row at which each series begins, in a table sorted by the keys."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        code = table[k].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        new[1:] |= code[1:] != code[:-1]
    return np.flatnonzero(new)


def _whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of whole series from batches that end anywhere."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= SERIES_ROWS:
            table = pa.Table.from_batches(held)
            last = int(_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            held, size = table.slice(last).to_batches(), size - last
    if held:
        yield pa.Table.from_batches(held)


def _numbers(values) -> pa.Array:
    """Numbers as Arrow has them, null where they are not finite."""
    values = np.asarray(values, dtype=float)
    return pa.array(values, mask=~np.isfinite(values))


def _lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _numbers(np.concatenate(arrays)))


def _fitted(values: np.ndarray, params: dict) -> dict[str, pa.Array]:
    """The fields of the fits of several series of one length."""
    fits = decompose_all(values, **params)
    lists = {f: _lists([getattr(fit, f) for fit in fits]) for f in ("trend", "slope", "fitted", "candidates", "cp_occ")}
    return lists | {f: _numbers([getattr(fit, f) for fit in fits]) for f in ("r2", "rmse", "mape")}


def _fit_series(keys: Sequence[str], date_col: str, value: str, params: dict):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_series(batches, keys):
            starts = _starts(table, keys)
            lengths = np.diff(starts, append=table.num_rows)
            values = table[value].to_numpy().astype(float)
            n_obs = np.add.reduceat(np.isfinite(values), starts, dtype=np.int32)
            dates = table[date_col].combine_chunks()

            def rows(some: np.ndarray, found: dict[str, pa.Array], error: str | None) -> pa.RecordBatch:
                size = int(lengths[some[0]])
                at = starts[some, None] + np.arange(size)
                fields = {k: table[k].take(pa.array(starts[some])).combine_chunks() for k in keys}
                fields["dates"] = pa.ListArray.from_arrays(
                    pa.array(np.arange(some.size + 1) * size, pa.int32()), dates.take(pa.array(at.ravel())))
                fields |= {"n_obs": pa.array(n_obs[some]), "error": pa.array([error] * some.size, pa.string())} | found
                kinds = {f.name: to_arrow_type(f.dataType) for f in FIT_FIELDS}
                names = [*keys, *kinds]
                return pa.RecordBatch.from_arrays(
                    [fields[n] if n in fields else pa.nulls(some.size, kinds[n]) for n in names], names)

            for size in np.unique(lengths):
                same = np.flatnonzero(lengths == size)
                empty, some = same[n_obs[same] == 0], same[n_obs[same] > 0]
                if empty.size:
                    yield rows(empty, {}, "ValueError: series has no values")
                if not some.size:
                    continue
                matrix = values[starts[some, None] + np.arange(size)]
                try:
                    yield rows(some, _fitted(matrix, params), None)
                except Exception:  # the series at fault is quarantined, the job goes on
                    for k, one in enumerate(some):
                        found, error = {}, None
                        try:
                            found = _fitted(matrix[k:k + 1], params)
                        except Exception as exc:
                            error = f"{type(exc).__name__}: {exc}"
                        yield rows(some[k:k + 1], found, error)

    return fit


def decompose_series(series: DataFrame, keys: Sequence[str] = ("gx", "gy"), order: str = "pos",
                     value: str = "value", date_col: str = "date", min_sep: int = 10,
                     max_order: int = 1, period: float | None = None) -> DataFrame:
    """Fit every series: trend, slope, fitted values, candidates, change probability
    per position and fit metrics (the ``fits`` table), one row per series."""
    keys = list(keys)
    # Fitting costs far more per row than moving the rows, so the series are
    # hashed by cell into a width that grows with the input; adaptive execution would
    # otherwise merge them by bytes into a few tasks.
    src = series.select(*keys, order, date_col, F.col(value).try_cast("double").alias(value))
    src = src.repartition(data_width(series), *keys).sortWithinPartitions(*keys, order)
    key_fields = [src.schema[k] for k in keys]
    schema = T.StructType(key_fields + FIT_FIELDS)
    params = dict(min_sep=min_sep, max_order=max_order, period=period)
    return src.mapInArrow(_fit_series(keys, date_col, value, params), schema)


def split_failures(fits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, quarantine): fitted series and those that failed with their error."""
    return fits.where(F.col("error").isNull()), fits.where(F.col("error").isNotNull())


def forward_mean_at(slope: Column, pos: Column, size: int = 3) -> Column:
    """Mean of ``slope`` at 0-based ``pos`` and the next ``size - 1`` positions that
    exist; NULL when any of them is missing."""
    window = F.slice(slope, pos + 1, size)
    total = F.aggregate(window, F.lit(0.0), lambda acc, s: acc + s)
    complete = F.forall(window, lambda s: s.isNotNull() & ~F.isnan(s))
    return F.when(complete & (F.size(window) > 0), total / F.size(window))


def locate_candidates(fits: DataFrame, keys: Sequence[str] = ("gx", "gy"), prob_offset: int = 0) -> DataFrame:
    """One row per usable candidate: its rank, 0-based ``pos``, date, probability
    and forward mean slope.

    Missing (NaN) candidates are dropped, the rest truncated to integers and
    turned from 1-based to 0-based. The date is taken at ``pos`` and the
    probability at ``pos + prob_offset``; a candidate whose date or probability
    falls outside the series is dropped on its own.
    """
    ok = fits.where(F.col("error").isNull())
    exploded = ok.select(*keys, "dates", "slope", "cp_occ", F.posexplode("candidates").alias("rank", "c"))
    usable = exploded.where(F.col("c").isNotNull() & ~F.isnan("c"))
    pos = F.col("c").try_cast("int") - 1
    located = usable.select(
        *keys, (F.col("rank") + 1).alias("rank"), pos.alias("pos"),
        F.get(F.col("dates"), pos).alias("cp_date"),
        F.get(F.col("cp_occ"), pos + prob_offset).alias("cp_prob"),
        forward_mean_at(F.col("slope"), F.when(pos >= 0, pos)).alias("fwd"),
    )
    return located.where(F.col("cp_date").isNotNull() & F.col("cp_prob").isNotNull())


def keep_declines(candidates: DataFrame, pos: str = "pos", fwd: str = "fwd") -> DataFrame:
    """Candidates after the first position whose forward mean slope is present and below 0."""
    return candidates.where((F.col(pos) > 0) & F.col(fwd).isNotNull() & ~F.isnan(fwd) & (F.col(fwd) < 0))


def keep_confident(candidates: DataFrame, prob: str = "cp_prob", min_prob: float = 0.1) -> DataFrame:
    """Candidates whose probability is at least ``min_prob``; NaN never passes."""
    return candidates.where(F.col(prob).isNotNull() & ~F.isnan(prob) & (F.col(prob) >= min_prob))


def detect_declines(fits: DataFrame, keys: Sequence[str] = ("gx", "gy"), min_prob: float = 0.1,
                    prob_offset: int = 0) -> DataFrame:
    """Kept change points: downward and confident candidates of every fitted series."""
    return keep_confident(keep_declines(locate_candidates(fits, keys, prob_offset)), min_prob=min_prob)


def model_summary(fits: DataFrame, kept: DataFrame, keys: Sequence[str] = ("gx", "gy"),
                  freq: int = 1) -> DataFrame:
    """One record per fitted series: kept change points as parallel arrays in
    candidate-rank order (``cp_index`` 0-based, ``cp_date`` ISO text,
    ``cp_prob``), their count, trend, fitted values and fit metrics.

    ``kept`` rows are few and keyed like ``fits``; grouping and joining them by
    the series keys reuses the fits' partitioning.
    """
    keys = list(keys)
    grouped = kept.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "pos", "cp_date", "cp_prob"))).alias("_cps")
    )
    ok = fits.where(F.col("error").isNull())
    joined = ok.join(grouped, keys, "left")
    cps = F.coalesce(F.col("_cps"), F.array().cast(grouped.schema["_cps"].dataType))
    return joined.select(
        *keys,
        "trend",
        "fitted",
        F.transform(cps, lambda c: c["pos"]).alias("cp_index"),
        F.transform(cps, lambda c: F.date_format(c["cp_date"], "yyyy-MM-dd")).alias("cp_date"),
        F.transform(cps, lambda c: c["cp_prob"]).alias("cp_prob"),
        "r2", "rmse", "mape",
        F.size(cps).alias("n_cp"),
        F.lit(None).cast("int").alias("season_order"),
        F.lit(freq).alias("freq"),
    )


def trend_rows(fits: DataFrame, keys: Sequence[str] = ("gx", "gy")) -> DataFrame:
    """One row per series and axis position: date, trend, slope and change probability."""
    ok = fits.where(F.col("error").isNull())
    z = F.arrays_zip("dates", "trend", "slope", "cp_occ")
    return ok.select(*keys, F.posexplode(z).alias("pos", "_z")).select(
        *keys, F.col("pos").cast("int").alias("pos"),
        F.col("_z.dates").alias("date"), F.col("_z.trend").alias("trend"),
        F.col("_z.slope").alias("slope"), F.col("_z.cp_occ").alias("cp_occ"),
    )
