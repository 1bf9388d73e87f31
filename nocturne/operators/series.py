"""Series operators: densify, mean, dim filter, despike, smoothing and slopes.

Positions count entries of the series axis, not calendar days, so every
window below runs over a dense series (one row per key and axis date). All
windows partition by the series keys; when the input is already hashed by
those keys (see ``observations.by_cell``) they add a sort within partitions
and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def observed_axis(df: DataFrame, date_col: str = "date") -> Column:
    """Sorted distinct dates of ``df``, null left out: the axis that positions count along.

    The result is a scalar subquery holding one array with an entry per day. It runs with
    the job that uses it; nothing is read while that job is being put together.
    """
    return df.agg(F.sort_array(F.collect_set(date_col))).scalar()


def group_axes(df: DataFrame, by: Sequence[str], date_col: str = "date") -> DataFrame:
    """An axis for each group of ``by``, such as each county: the dates on which it was observed, as ``axis``."""
    return df.groupBy(*by).agg(F.sort_array(F.collect_set(date_col)).alias("axis"))


def calendar_axis(start, end) -> list:
    """Every day from ``start`` to ``end`` inclusive, for ``axis="calendar"``."""
    import datetime as dt

    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)]


def axis_column(axis: Column | Sequence) -> Column:
    """The axis as an array column, from a list of dates or from a column that is one already."""
    if isinstance(axis, Column):
        return axis
    return F.array(*[F.lit(d) for d in axis]) if axis else F.array().cast("array<date>")


def align_periods(series: DataFrame, axis: Column | Sequence | DataFrame, keys: Sequence[str] = ("gx", "gy"),
                  value: str = "value", date_col: str = "date", min_mean: float | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Give every key every axis date: ``pos``, ``date`` and ``value`` (NULL where absent).

    Each key's observations are gathered into a date -> value map (bounded by
    the axis length) and the axis is exploded against it. A repeated
    (key, date) fails the job, as the map refuses duplicate keys. With
    ``min_mean`` set, keys whose non-null mean is below it (or that have no
    value) are dropped before densifying. With the result of ``group_axes`` as ``axis``, each
    series gets the dates of its own group; ``keys`` must hold the columns that name the group.
    """
    keys = list(keys)
    aggs = [F.map_from_entries(F.collect_list(F.struct(date_col, value))).alias("_m")]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in carry]
    if min_mean is not None:
        aggs.append(F.avg(value).alias("_mean"))
    per_key = series.groupBy(*keys).agg(*aggs)
    if min_mean is not None:
        per_key = per_key.where(F.col("_mean") >= F.lit(float(min_mean)))
    if isinstance(axis, DataFrame):
        per_key = per_key.join(axis.withColumnRenamed("axis", "_axis"), [c for c in axis.columns if c != "axis"])
    else:
        per_key = per_key.withColumn("_axis", axis_column(axis))
    return per_key.select(
        *keys, *carry, F.posexplode("_axis").alias("pos", date_col), "_m"
    ).select(
        *keys, *carry, F.col("pos").cast("int").alias("pos"), date_col,
        F.try_element_at(F.col("_m"), F.col(date_col)).alias(value),
    )


def series_mean(series: DataFrame, keys: Sequence[str] = ("gx", "gy"), value: str = "value") -> DataFrame:
    """Mean of each key's non-null values, their count, and the number of rows."""
    return series.groupBy(*keys).agg(
        F.avg(value).alias("mean_value"),
        F.count(value).alias("n_valid"),
        F.count(F.lit(1)).alias("n_dates"),
    )


def drop_dim_series(dense: DataFrame, keys: Sequence[str] = ("gx", "gy"), value: str = "value",
                    min_mean: float = 0.5) -> DataFrame:
    """Keep whole series whose non-null mean is at least ``min_mean``.

    NaN is treated as missing, so it can never pass the threshold.
    """
    v = F.when(~F.isnan(value), F.col(value))
    mean = F.avg(v).over(Window.partitionBy(*keys))
    return dense.withColumn("_mean", mean).where(F.col("_mean") >= F.lit(float(min_mean))).drop("_mean")


def _median(values: Sequence[Column], n: Column) -> Column:
    """Median of the ``n`` doubles among ``values`` that are not null; even counts average the middle two."""
    s = F.sort_array(F.array(*values))  # nulls come first
    start = F.lit(len(values)) - n
    lo = F.get(s, start + F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, start + F.floor(n / 2).cast("int"))
    return (lo + hi) / F.lit(2.0)


def despike_mad(dense: DataFrame, keys: Sequence[str] = ("gx", "gy"), order: str = "pos",
                value: str = "value", k: float = 5.0, min_valid: int = 3, max_offset: int = 3) -> DataFrame:
    """Blank local outliers judged by the median absolute deviation of an
    adaptive neighbourhood.

    For each present value, the present values at offsets +-1, then +-2, ...
    up to ``max_offset`` are gathered, stopping after the first offset that
    brings the count to ``min_valid``; the value itself is never included.
    With fewer neighbours the value stays. Otherwise, with ``m`` the
    neighbours' median and ``mad`` the median of their absolute deviations
    (no scale factor), the value becomes NULL when ``mad > 0`` and
    ``|value - m| > k * mad``. Neighbours always come from the input.

    A deviation of exactly ``k * mad`` stays. The values are compared as the doubles they are,
    so for radiances scaled by 0.1 rounding settles such a tie.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.col(value)
    near = [f"_nb{off}" for off in range(-max_offset, max_offset + 1) if off]
    out = dense.withColumns({c: F.lag(v, -int(c[3:])).over(w) for c in near})
    n = F.lit(0)
    for off in range(1, max_offset + 1):
        # Once there are enough neighbours, those further away count as missing.
        pair = {c: F.when(n < min_valid, F.col(c)) for c in (f"_nb{-off}", f"_nb{off}")}
        more = sum((F.col(c).isNotNull().cast("int") for c in pair), F.lit(0))
        out = out.withColumns(pair | {"_n": n + F.when(n < min_valid, more).otherwise(0)})
        n = F.col("_n")
    out = out.withColumn("_m", F.when(n >= min_valid, _median([F.col(c) for c in near], n)))
    out = out.withColumn("_mad", _median([F.abs(F.col(c) - F.col("_m")) for c in near], n))
    spike = (F.col("_mad") > 0) & (F.abs(v - F.col("_m")) > F.lit(float(k)) * F.col("_mad"))
    return out.withColumn(value, F.when(~F.coalesce(spike, F.lit(False)), v)).drop(*near, "_n", "_m", "_mad")


def trailing_mean(dense: DataFrame, keys: Sequence[str] = ("gx", "gy"), order: str = "pos",
                  value: str = "value", size: int = 7) -> DataFrame:
    """Mean of the non-null values at this and the previous ``size - 1`` positions."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(size - 1), 0)
    return dense.withColumn(value, F.avg(value).over(w))


def trend_slope(trends: DataFrame, keys: Sequence[str] = ("xy_id",), order: str = "pos",
                trend: str = "trend", slope: str = "slope") -> DataFrame:
    """First difference of the trend along the axis; 0 at the first position."""
    w = Window.partitionBy(*keys).orderBy(order)
    first = F.lag(F.lit(1), 1).over(w).isNull()
    diff = F.col(trend) - F.lag(trend, 1).over(w)
    return trends.withColumn(slope, F.when(first, F.lit(0.0)).otherwise(diff))


def forward_slope(slopes: DataFrame, keys: Sequence[str] = ("xy_id",), order: str = "pos",
                  slope: str = "slope", out: str = "fwd", size: int = 3) -> DataFrame:
    """Mean slope over this and the next ``size - 1`` positions, cut short at
    the end; NULL when any slope in that frame is missing."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, size - 1)
    complete = F.count(slope).over(w) == F.count(F.lit(1)).over(w)
    return slopes.withColumn(out, F.when(complete, F.avg(slope).over(w)))
