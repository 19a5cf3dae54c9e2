"""Calls during alarms: an as-of join of calls with each station's outages.

Alarms of a station that overlap or touch are one outage, so outages are disjoint, and the only one
that can hold a moment is the last that began by then.  A (station, day) with calls gets the
outages begun on that day and the last one begun before it.  An outage is one row however long it
lasts, and no list is longer than one station's outages of one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.functions.columns import ntz

ALARM = "Авария"
NO_ALARM = "Нет"


def _joined(spans: DataFrame, keys: list) -> DataFrame:
    """One row for spans [s, e] that overlap or touch, per ``keys``."""
    named = [F.col(k) for k in keys]
    spans = spans.groupBy(*keys, "s").agg(F.max("e").alias("e"))
    order = Window.partitionBy(*named).orderBy("s")
    until = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("_begins", F.coalesce(F.col("s") > until, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_outage", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_outage").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("_outage")


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Disjoint spans [s, e] per ``keys``, first merged per day of their start so that a busy station is many tasks' work."""
    daily = _joined(spans.select(*keys, "s", "e", F.to_date("s").alias("_day")), [*keys, "_day"])
    return _joined(daily.drop("_day"), keys)


def alarm_spans(alarms: DataFrame, start=None, end=None) -> DataFrame:
    """site_id, s and e of each alarm, ended when it stopped or else was forecast to stop.

    Alarms with neither end, or one before their start, are left out.  With a time range only
    alarms that overlap it are kept.
    """
    a = alarms.select("site_id", F.col("alarm_time_start").alias("s"), F.coalesce("alarm_time_stop", "prdv_time_stop_webmap").alias("e"))
    a = a.filter(F.col("e") >= F.col("s"))
    if end is not None:
        a = a.filter(F.col("s") <= ntz(end))
    if start is not None:
        a = a.filter(F.col("e") >= ntz(start))
    return a


def alarm_intervals(alarms: DataFrame, start=None, end=None) -> DataFrame:
    """The outages [s, e] of each site."""
    return merged_spans(alarm_spans(alarms, start, end), ["site_id"])


def cell_alarm_intervals(cells: DataFrame, alarms: DataFrame, start=None, end=None) -> DataFrame:
    """The outages [s, e] of each listed cell ``(thelac, cellid)``: times when any of its sites had an alarm."""
    sites = cells.select(F.col("lac").alias("thelac"), F.col("cell_id").alias("cellid"), "site_id").distinct()
    return merged_spans(sites.join(alarm_intervals(alarms, start, end), "site_id"), ["thelac", "cellid"])


def last_outages(days: DataFrame, outages: DataFrame, keys: list[str]) -> DataFrame:
    """For each row (keys, day) of ``days``, the outages begun that day and the last begun before it; none: no row."""
    begun = outages.groupBy(*keys, F.to_date("s").alias("day")).agg(F.collect_list(F.struct("s", "e")).alias("begun"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("wanted", F.lit(True)).join(begun, [*keys, "day"], "full").withColumn(
        "last", F.last(F.array_max("begun"), ignorenulls=True).over(earlier))
    return known.filter(F.col("wanted") & (F.col("begun").isNotNull() | F.col("last").isNotNull())).select(
        *keys, "day", F.array_compact(F.concat(F.coalesce("begun", F.array()), F.array("last"))).alias("outages"))


def with_day_outages(places: DataFrame, outages: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``outages``: those of the ``keys`` that may hold a moment of ``first_day`` or ``last_day``; NULL if none does."""
    ends = ["first_day", "last_day"]
    days = places.select(*keys, F.explode(F.array(*ends)).alias("day")).dropna().distinct()
    reaching = F.filter("outages", lambda o: F.to_date(o["e"]) >= F.col("day"))
    listed = last_outages(days, outages, keys).withColumn("outages", reaching).filter(F.size("outages") > 0)
    for end in ends:
        places = places.join(listed.withColumnsRenamed({"day": end, "outages": f"_{end}"}), [*keys, end], "left")
    both = F.coalesce(F.array_union(*(f"_{end}" for end in ends)), *(f"_{end}" for end in ends))
    return places.withColumn("outages", both).drop(*(f"_{end}" for end in ends))


def with_alarm_flag(calls: DataFrame, outages: DataFrame | None = None, keys: list[str] | None = None, out: str = "alarms",
                    overlap: bool = False, listed: str | None = None) -> DataFrame:
    """Add ``out``: 'Авария' if the call's start or end lies in an outage of its ``keys``, ends included, else 'Нет'.

    With ``overlap`` any common moment counts, so an outage wholly inside the call is found too.
    ``listed`` names a column of the calls with the outages of their first and last day (see
    ``with_day_outages``), which takes the place of ``outages`` and ``keys``.
    """
    times = ["end"] if overlap else ["start", "end"]

    def inside(name: str, time: str) -> Column:
        first = F.col("start" if overlap else time)
        return F.coalesce(F.exists(name, lambda o: (o["s"] <= F.col(time)) & (o["e"] >= first)), F.lit(False))

    flag, flagged = F.lit(False), calls
    if listed:
        for time in times:
            flag |= inside(listed, time)
        return calls.withColumn(out, F.when(flag, ALARM).otherwise(NO_ALARM)).drop(listed)
    days = calls.select(*keys, F.explode(F.array(*(F.to_date(t) for t in times))).alias("day")).dropna().distinct()
    found = last_outages(days, outages, keys)
    for time in times:
        own = found.select(*(F.col(k).alias(f"_{time}_{k}") for k in keys), F.col("day").alias(f"_{time}_day"), F.col("outages").alias(f"_{time}_outages"))
        match = F.to_date(time) == F.col(f"_{time}_day")
        for k in keys:
            match &= F.col(k) == F.col(f"_{time}_{k}")
        flagged = flagged.join(own, match, "left")
        flag |= inside(f"_{time}_outages", time)
    return flagged.withColumn(out, F.when(flag, ALARM).otherwise(NO_ALARM)).select(*calls.columns, out)
