"""What base stations go through: outages, subscriber flows, and the week before a complaint.

A few stations hold a large share of all alarms, calls and complaints.  Ordered steps
therefore run per station and month or day over rows that were first combined per
second, so a task's rows are bounded by the seconds of its period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.functions.columns import month_start_date
from cellstats.operators.history import NO_VALUE
from cellstats.operators.monthly import call_outcomes
from cellstats.plans.sequences import with_neighbours

LOOK_BACK = _dt.timedelta(days=7)
MEASURES = ["succ_calls", "drop_calls", "alarms_started", "alarms_ended"]


def alarm_end() -> Column:
    """When an alarm stopped, else when it was forecast to stop; NULL with neither."""
    return F.coalesce("alarm_time_stop", "prdv_time_stop_webmap")


# --- outages ------------------------------------------------------------------------------


def site_downtime(alarms: DataFrame) -> DataFrame:
    """Per site and calendar month: outages, whole seconds down, and availability.

    Alarms that overlap or touch are one outage.  Each alarm is first cut at the starts of
    months; the outages of a month are then those of its pieces, whatever lies outside it.
    Alarms without an end after their start are left out.
    """
    a = alarms.select("site_id", F.col("alarm_time_start").alias("s"), alarm_end().alias("e")).filter("e > s")
    months = F.sequence(month_start_date(F.col("s")), month_start_date(F.col("e")), F.expr("interval 1 month"))
    a = a.withColumn("month", F.explode(months))
    next_month = F.add_months("month", 1)
    a = a.select("site_id", "month", F.greatest("s", F.col("month").cast("timestamp_ntz")).alias("s"),
                 F.least("e", next_month.cast("timestamp_ntz")).alias("e")).filter("e > s")
    a = a.groupBy("site_id", "month", "s").agg(F.max("e").alias("e"))
    earlier = Window.partitionBy("site_id", "month").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("down_until", F.max("e").over(earlier))
    added = F.timestamp_diff("MICROSECOND", F.greatest("s", "down_until"), F.greatest("e", "down_until"))
    out = a.groupBy("site_id", "month").agg(
        F.count_if(F.col("down_until").isNull() | (F.col("s") > F.col("down_until"))).alias("outages"),
        F.floor(F.sum(added) / 1_000_000).alias("down_seconds"))
    month_seconds = F.date_diff(next_month, "month") * 86400
    return out.withColumn("availability", 1 - F.col("down_seconds") / month_seconds)


# --- movement -----------------------------------------------------------------------------


def site_movement(vlr: DataFrame, cells: DataFrame) -> DataFrame:
    """Per day and pair of sites: moves between them and the subscribers who made them.

    A move is two successive location records of a subscriber at different sites; it
    belongs to the later record's day.  Records without a number or a listed cell are left
    out; a cell listed for several sites counts for the lowest site id.
    """
    sites = cells.groupBy("lac", F.col("cell_id").alias("cellid")).agg(F.min("site_id").alias("site_id"))
    rows = (vlr.select("record_id", "date_occurrence", "msisdn", "lac", "cellid").filter(F.col("msisdn").isNotNull())
            .dropDuplicates(["record_id"]).join(sites, ["lac", "cellid"])
            .select("record_id", "date_occurrence", "msisdn", "site_id"))
    rows = with_neighbours(rows, "msisdn", [F.col("date_occurrence"), F.col("record_id")], "date_occurrence",
                           prev={"from_site": "site_id"})
    moves = rows.filter(F.col("from_site") != F.col("site_id")).select(
        F.to_date("date_occurrence").alias("day"), "from_site", F.col("site_id").alias("to_site"), "msisdn")
    per_subscriber = moves.groupBy("day", "from_site", "to_site", "msisdn").agg(F.count(F.lit(1)).alias("n"))
    return per_subscriber.groupBy("day", "from_site", "to_site").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("subscribers"))


# --- the week before a complaint ----------------------------------------------------------


def _zeros(*given: str) -> list[Column]:
    return [F.lit(0).cast("bigint").alias(m) for m in MEASURES if m not in given]


def site_events(voice: DataFrame, clear_codes: DataFrame, alarms: DataFrame, cells: DataFrame,
                sites: DataFrame) -> DataFrame:
    """Per site of ``sites`` and moment: calls that succeeded or dropped, alarms that started or ended."""
    listed = cells.select("lac", F.col("cell_id").alias("cellid"), "site_id").distinct().join(sites, "site_id", "left_semi")
    calls = (call_outcomes(voice, clear_codes).join(listed, ["lac", "cellid"])
             .groupBy("site_id", F.col("event_date").alias("at"), "record_id")
             .agg(F.max(F.col("succeeded").cast("int")).alias("s"), F.max(F.col("dropped").cast("int")).alias("d"))
             .select("site_id", "at", F.col("s").cast("bigint").alias("succ_calls"), F.col("d").cast("bigint").alias("drop_calls"),
                     *_zeros("succ_calls", "drop_calls")))
    spans = (alarms.select("alarm_id", "site_id", F.col("alarm_time_start").alias("s"), alarm_end().alias("e"))
             .filter("e >= s").dropDuplicates(["alarm_id"]).join(sites, "site_id", "left_semi"))
    one = F.lit(1).cast("bigint")
    started = spans.select("site_id", F.col("s").alias("at"), one.alias("alarms_started"), *_zeros("alarms_started"))
    ended = spans.select("site_id", F.col("e").alias("at"), one.alias("alarms_ended"), *_zeros("alarms_ended"))
    events = calls.unionByName(started).unionByName(ended)
    return events.groupBy("site_id", "at").agg(*[F.sum(m).alias(m) for m in MEASURES])


def totals_before(events: DataFrame, moments: DataFrame) -> DataFrame:
    """For each row ``(site_id, at)`` of ``moments``, the site's totals of all events before ``at``.

    The running sums are taken per site and day; each day's start is the sum of the site's
    earlier days, of which there are few.
    """
    moments = moments.select("site_id", "at").distinct()
    rows = (events.withColumn("asked", F.lit(False))
            .unionByName(moments.select("site_id", "at", *_zeros(), F.lit(True).alias("asked")))
            .withColumn("day", F.to_date("at")))
    # Moments sort before events of the same time, which they leave out.
    so_far = (Window.partitionBy("site_id", "day").orderBy("at", F.col("asked").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    in_day = rows.select("site_id", "day", "at", "asked", *[F.sum(m).over(so_far).alias(m) for m in MEASURES]).filter("asked")
    before = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("site_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES]).select(
        "site_id", "day", *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"earlier_{m}") for m in MEASURES])
    return in_day.join(days, ["site_id", "day"]).select(
        "site_id", "at", *[(F.col(m) + F.col(f"earlier_{m}")).alias(m) for m in MEASURES])


def complaint_investigation(assigned: DataFrame, voice: DataFrame, clear_codes: DataFrame, alarms: DataFrame,
                            cells: DataFrame, problem_dict: DataFrame, look_back: _dt.timedelta = LOOK_BACK) -> DataFrame:
    """Every complaint with its site's calls, drop rate and alarms in the time before it, and known problem.

    ``assigned`` holds ``inquiry_id``, ``registration_date`` and ``site_id`` (NULL for no site:
    counts 0 and the text of problem index 0).  Calls count from ``look_back`` before the
    complaint up to it; an alarm counts when it started before the complaint and had not ended
    before that period.  Both are differences of running totals at the period's two ends, so
    the work does not grow with complaints times calls.
    """
    c = assigned.select("inquiry_id", "registration_date", "site_id",
                        (F.col("registration_date") - F.lit(look_back)).alias("since"))
    with_site = c.filter(F.col("site_id").isNotNull())
    events = site_events(voice, clear_codes, alarms, cells, with_site.select("site_id").distinct())
    moments = with_site.select("site_id", F.explode(F.array("registration_date", "since")).alias("at"))
    totals = totals_before(events, moments)
    upto = totals.select("site_id", F.col("at").alias("registration_date"), *[F.col(m).alias(f"upto_{m}") for m in MEASURES])
    since = totals.select("site_id", F.col("at").alias("since"), *[F.col(m).alias(f"since_{m}") for m in MEASURES])
    problems = cells.groupBy("site_id").agg(F.min("problem_index").alias("problem_index"))
    j = (c.join(upto, ["site_id", "registration_date"], "left").join(since, ["site_id", "since"], "left")
         .join(problems, "site_id", "left").withColumn("problem_index", F.coalesce("problem_index", F.lit(0)))
         .join(problem_dict.select("problem_index", "problem_desc_short"), "problem_index", "left"))

    def within(first: str, last: str) -> Column:
        return F.coalesce(F.col(f"upto_{first}") - F.col(f"since_{last}"), F.lit(0))

    j = j.select("inquiry_id", "registration_date", "site_id", within("succ_calls", "succ_calls").alias("succ_calls"),
                 within("drop_calls", "drop_calls").alias("drop_calls"),
                 within("alarms_started", "alarms_ended").alias("alarms"),
                 F.coalesce("problem_desc_short", F.lit(NO_VALUE)).alias("problem_desc_short"))
    rate = F.try_divide(F.col("drop_calls"), F.col("drop_calls") + F.col("succ_calls"))
    return j.select("inquiry_id", "registration_date", "site_id", "succ_calls", "drop_calls", rate.alias("drop_rate"),
                    "alarms", "problem_desc_short")
