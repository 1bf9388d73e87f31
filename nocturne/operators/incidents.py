"""Disaster incidents: distinct counties, the daily calendar, radiance change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nocturne.session import shuffle_width

CALENDAR_START = dt.date(2012, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

PAIR = ("region_name", "region_code")


def distinct_regions(incidents: DataFrame) -> DataFrame:
    """Distinct (name, code) pairs with their incident counts; NULL names group together."""
    return incidents.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_incidents"))


def incident_calendar(incidents: DataFrame, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per (name, code) pair and day from ``start`` to ``end``: flag 1 when
    an incident of the pair began that day, else 0.

    Each pair's begin dates in range are gathered into a set (bounded by the
    calendar width) and the pair's row expands over the calendar, so no cross
    join is planned. Pairs whose incidents are all undated or out of range keep
    all-zero rows; NULL names are a pair of their own.
    """
    lo, hi = F.lit(start), F.lit(end)
    in_range = F.when(F.col("date").between(lo, hi), F.col("date"))
    pairs = incidents.groupBy(*PAIR).agg(F.collect_set(in_range).alias("_days"))
    # Few small rows become thousands each: without this, one task would build them all.
    pairs = pairs.repartition(shuffle_width(incidents.sparkSession), *PAIR)
    days = pairs.select(*PAIR, "_days", F.explode(F.sequence(lo, hi)).alias("date"))
    return days.select(*PAIR, "date", F.array_contains("_days", F.col("date")).cast("int").alias("flag"))


def incident_radiance_change(incidents: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of a county's daily means in the ``days`` days before an incident
    began (d-7..d-1) and from that day on (d..d+6); ``ratio`` = after / before.

    ``daily`` has region_code, date, mean_value. Each incident expands to its
    ``2 * days`` calendar days and meets the daily means by an equi-join on
    (code, day), so the work is linear in the incidents and no incident is
    paired with a county's whole history. Incidents without a date, or with no
    mean on either side, are left out.
    """
    inc = incidents.where(F.col("date").isNotNull()).select("incident_id", "region_code", "date")
    span = F.sequence(F.date_sub("date", days), F.date_add("date", days - 1))
    around = inc.select("incident_id", "region_code", "date", F.explode(span).alias("_day"))
    d = daily.select("region_code", F.col("date").alias("_day"), "mean_value")
    joined = around.join(d, ["region_code", "_day"], "inner")
    before = F.avg(F.when(F.col("_day") < F.col("date"), F.col("mean_value")))
    after = F.avg(F.when(F.col("_day") >= F.col("date"), F.col("mean_value")))
    out = joined.groupBy("incident_id", "region_code", "date").agg(
        before.alias("before"), after.alias("after")
    )
    out = out.where(F.col("before").isNotNull() & F.col("after").isNotNull())
    return out.withColumn("ratio", F.when(F.col("before") != 0, F.col("after") / F.col("before")))


def incident_declines(incidents: DataFrame, declines: DataFrame, members: DataFrame,
                      days: int = 7) -> DataFrame:
    """Match each dated incident with the declines detected in its county's cells.

    ``declines`` has one row per kept change point ``(gx, gy, cp_date, cp_prob)``
    and ``members`` places cells in counties ``(gx, gy, region_code)``. A decline
    matches an incident when it lies within ``days`` days of the begin date.
    Each incident is expanded to its ``2·days + 1`` dates and meets the declines
    by an equi-join on (county, date), so a county with many cells never pairs
    all its declines with all its incidents. Per incident: ``n_cells`` with a
    matching decline (0 when none), the ``nearest`` decline date (the earlier
    one on a tie) and the highest matching probability.
    """
    dated = incidents.where(F.col("date").isNotNull() & F.col("region_code").isNotNull())
    window = dated.select(
        "incident_id", "region_code", F.col("date").alias("begin"),
        F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))).alias("cp_date"),
    )
    located = declines.join(members.select("gx", "gy", "region_code"), ["gx", "gy"]).select(
        "region_code", "gx", "gy", "cp_date", "cp_prob"
    )
    hits = window.join(located, ["region_code", "cp_date"]).groupBy("incident_id").agg(
        F.count_distinct("gx", "gy").alias("n_cells"),
        F.min_by("cp_date", F.struct(F.abs(F.datediff("cp_date", "begin")), "cp_date")).alias("nearest"),
        F.max("cp_prob").alias("max_prob"),
    )
    return dated.join(hits, "incident_id", "left").select(
        "incident_id", "region_code", "date", "incident_type",
        F.coalesce("n_cells", F.lit(0)).cast("int").alias("n_cells"), "nearest", "max_prob",
    )


def incident_calendar_wide(incidents: DataFrame, start: dt.date = CALENDAR_START,
                           end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar in wide form: region_name, region_code, then one 0/1 column
    per day from ``start`` to ``end`` in date order, named by the ISO date.

    Built from each pair's set of begin dates, one row per pair, so no long
    table is pivoted. The flags are computed as one array along the calendar
    and the thousands of day columns are named in a single SQL projection,
    which plans in a moment where one Column object per day would not.
    """
    lo, hi = F.lit(start), F.lit(end)
    in_range = F.when(F.col("date").between(lo, hi), F.col("date"))
    pairs = incidents.groupBy(*PAIR).agg(F.collect_set(in_range).alias("_days"))
    flags = F.transform(F.sequence(lo, hi), lambda d: F.array_contains("_days", d).cast("int"))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    day_cols = [f"_flags[{i}] AS `{d.isoformat()}`" for i, d in enumerate(days)]
    return pairs.select(*PAIR, flags.alias("_flags")).selectExpr(*PAIR, *day_cols)


def disaster_light_panel(daily: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every row of ``daily`` with its distance in days to the county's incidents.

    ``daily`` has region_code, date, mean_value. ``incident`` is 1 on days an incident
    began, ``days_since`` counts from the latest one up to that day and ``days_until`` to the
    next one from that day on; both are 0 on the day itself and null without such an
    incident. Undated incidents are ignored and repeated ones count once.
    """
    begins = incidents.where("date is not null").select(
        "region_code", "date", F.lit(None).cast("double").alias("mean_value"), F.col("date").alias("_begin")).distinct()
    days = daily.select("region_code", "date", "mean_value", F.lit(None).cast("date").alias("_begin"),
                        F.lit(True).alias("_observed"))
    both = days.unionByName(begins.withColumn("_observed", F.lit(False)))
    # Range frames hold all rows of the same day, so an incident reaches the row of its own day.
    county = Window.partitionBy("region_code")
    up_to = county.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_then = county.orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.datediff("date", F.max("_begin").over(up_to))
    until = F.datediff(F.min("_begin").over(from_then), "date")
    near = both.withColumns({"days_since": since, "days_until": until}).where("_observed")
    return near.select("region_code", "date", "mean_value",
                       F.coalesce((F.col("days_since") == 0).cast("int"), F.lit(0)).alias("incident"),
                       "days_since", "days_until")


def incident_recovery(incidents: DataFrame, daily: DataFrame, days: int = 7, tolerance: float = 1e-6) -> DataFrame:
    """When a county's light was back at the mean of the ``days`` days before an incident.

    ``daily`` has region_code, date, mean_value. Means are taken over ``days`` calendar days
    in a row, of the days that have a value. ``recovered_on`` is the first day of the earliest
    such span, from the incident's date on, whose mean reaches ``before``; a shortfall
    under the share ``tolerance`` is none. Incidents without a date, or without any value
    in the days before, are left out.

    Each day counts towards the ``days`` spans that hold it. A county's spans form one
    list no longer than its calendar, which each distinct date of an incident searches.
    """
    starts = F.sequence(F.date_sub("date", days - 1), F.col("date"))
    spans = (daily.where("mean_value is not null").select("region_code", "mean_value", F.explode(starts).alias("start"))
             .groupBy("region_code", "start").agg(F.avg("mean_value").alias("mean")))
    calendar = spans.groupBy("region_code").agg(F.sort_array(F.collect_list(F.struct("start", "mean"))).alias("_spans"))
    dated = incidents.where("date is not null").select("incident_id", "region_code", "date")

    own = F.filter("_spans", lambda s: s["start"] == F.date_sub("date", days))
    found = dated.select("region_code", "date").distinct().join(calendar, "region_code")
    found = found.withColumn("before", F.get(own, F.lit(0))["mean"]).where("before is not null")
    enough = F.col("before") - F.abs("before") * tolerance
    back = F.filter("_spans", lambda s: (s["start"] >= F.col("date")) & (s["mean"] >= enough))
    found = found.select("region_code", "date", "before", F.get(back, F.lit(0))["start"].alias("recovered_on"))
    return dated.join(found, ["region_code", "date"]).select(
        "incident_id", "region_code", "date", "before", "recovered_on",
        F.datediff("recovered_on", "date").alias("days_dark"))


def disaster_effect(incidents: DataFrame, daily: DataFrame, before: int = 30, after: int = 60) -> DataFrame:
    """The light of struck counties around each type of incident, beside that of counties spared at the time.

    ``daily`` has region_code, date, mean_value; ``incidents`` has incident_type, region_code, date. Light is
    ``relative`` to the county's mean over the ``before`` days before the incident. A county is spared if no
    incident began in it from ``before`` days before to ``after`` days after. Per incident type and ``day``: the
    number of events, their mean light, and the mean over the events of the spared counties' mean light. An event
    needs a relative of its own and of a spared county on that day. Repeated incidents count once.

    Each day of a county goes to the dates of incidents that it lies around, so groups hold at most
    ``before + after + 1`` rows, and no incident is paired with all counties but by their days.
    """
    events = incidents.where("date is not null").select("incident_type", "region_code", F.col("date").alias("begin")).distinct()

    def around(date: str, back: int, ahead: int):
        return F.explode(F.sequence(F.date_sub(date, back), F.date_add(date, ahead))).alias("begin")

    lit = daily.where("mean_value is not null").select("region_code", "date", "mean_value", around("date", after, before))
    lit = lit.join(events.select("begin").distinct(), "begin", "left_semi")
    day = F.datediff("date", "begin")
    base = F.avg(F.when(day < 0, F.col("mean_value"))).over(Window.partitionBy("region_code", "begin"))
    light = lit.select("region_code", "begin", day.alias("day"), "mean_value", base.alias("base")).where("base != 0")
    light = light.select("region_code", "begin", "day", (F.col("mean_value") / F.col("base")).alias("relative"))

    struck = events.select("region_code", F.col("begin").alias("struck_on")).select("region_code", around("struck_on", after, before))
    spared = light.join(struck.distinct(), ["region_code", "begin"], "left_anti").groupBy("begin", "day").agg(
        F.avg("relative").alias("spared"))
    return light.join(events, ["region_code", "begin"]).join(spared, ["begin", "day"]).groupBy("incident_type", "day").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("relative").alias("affected"), F.avg("spared").alias("spared"))
