"""Monthly call quality: successful, dropped and zero-duration calls per number and cell.

Calls and zero-duration attempts are unioned and aggregated once per
``(month, msisdn, cellid, lac)``; Spark combines the partial counts map-side, so a
number with a huge share of calls never reaches one task whole.  Readiness of a
month comes from the daily preparation log; the monthly close publishes a month
only when its preparation is complete.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import month_start_date, ntz

# Clear-code categories of successful and of dropped calls.
SUCCESS_CATEGORIES = ["Ok", "error_Sub", "error_Other"]
DROP_CATEGORIES = ["error_Bss", "error_Nss", "error_Ext"]
# Record types counted for each.
SUCCESS_REC_TYPES = [1, 2, 3]
DROP_REC_TYPES = [1, 2, 3, 17]

STATS_COLUMNS = ["mmonth", "msisdn", "cellid", "lac", "succ_calls", "drop_calls", "zero_calls"]

# Daily preparation fields of the call-statistics log.
DAY_FIELDS = ["status_calls", "status_zerocalls", "is_stats_merged", "is_stats_transfered"]
DAY_LOG_REPORT = "call_stats_day"


def calls_with_category(voice: DataFrame, clear_codes: DataFrame) -> DataFrame:
    """Call records with their clear-code category and duration (copies not yet removed)."""
    calls = voice.select("record_id", "event_date", "rec_type", "msisdn", "cause_for_termination",
                         "mcz_duration", "az_duration", "lac", "cellid")
    codes = clear_codes.select(F.col("clearcode").alias("cause_for_termination"), "category")
    return (calls.join(codes, on="cause_for_termination", how="left")
            .withColumn("duration", F.coalesce("mcz_duration", "az_duration")))


def call_outcomes(voice: DataFrame, clear_codes: DataFrame) -> DataFrame:
    """Call records of positive duration that ``succeeded`` or ``dropped``, by category and record
    type (copies not yet removed)."""
    calls = calls_with_category(voice, clear_codes)
    positive = F.col("duration") > 0
    succ = positive & F.col("category").isin(*SUCCESS_CATEGORIES) & F.col("rec_type").isin(*SUCCESS_REC_TYPES)
    drop = positive & F.col("category").isin(*DROP_CATEGORIES) & F.col("rec_type").isin(*DROP_REC_TYPES)
    return calls.withColumn("succeeded", succ).withColumn("dropped", drop).filter(succ | drop)


def monthly_call_stats(voice: DataFrame, clear_codes: DataFrame, zero_calls: DataFrame,
                       month: _dt.date | None = None) -> DataFrame:
    """Per calendar month and ``(msisdn, cellid, lac)``: successful, dropped and zero calls.

    ``succ_calls``/``drop_calls`` count calls of positive duration by category and
    record type; ``zero_calls`` counts distinct zero-call rows and is NULL for keys
    without any.  A key exists when it has a qualifying call or a zero-call row; a
    NULL number forms a key of its own that counts 0.  ``month`` limits the job to
    one month (and the scans are filtered to it).

    Redelivered calls (same record id, same values) are collapsed by a first
    aggregation keyed by the stats key plus the record id; both aggregations hold only
    numeric buffers and combine map-side, and the record id spreads a busy number
    over all tasks.
    """
    calls = call_outcomes(voice, clear_codes)
    zeros = zero_calls.select("call_start_time", "direction_number", "a_lac", "cell_id")
    if month is not None:
        lo = _dt.datetime(month.year, month.month, 1)
        hi = _dt.datetime(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        calls = calls.filter((F.col("event_date") >= ntz(lo)) & (F.col("event_date") < ntz(hi)))
        zeros = zeros.filter((F.col("call_start_time") >= ntz(lo)) & (F.col("call_start_time") < ntz(hi)))
    has_number = F.col("msisdn").isNotNull()
    per_record = (calls
                  .select(month_start_date(F.col("event_date")).alias("mmonth"), "msisdn", "cellid", "lac", "record_id",
                          F.when(F.col("succeeded") & has_number, 1).otherwise(0).alias("s"),
                          F.when(F.col("dropped") & has_number, 1).otherwise(0).alias("d"))
                  .groupBy("mmonth", "msisdn", "cellid", "lac", "record_id")
                  .agg(F.max("s").alias("s"), F.max("d").alias("d"))
                  .select("mmonth", "msisdn", "cellid", "lac", "s", "d", F.lit(None).cast("int").alias("z")))
    zero_rows = (zeros.filter(F.col("call_start_time").isNotNull())
                 .groupBy(month_start_date(F.col("call_start_time")).alias("mmonth"),
                          F.col("direction_number").alias("msisdn"), F.col("cell_id").alias("cellid"),
                          F.col("a_lac").alias("lac"), "call_start_time").count()
                 .select("mmonth", "msisdn", "cellid", "lac", F.lit(0).alias("s"), F.lit(0).alias("d"),
                         F.when(F.col("msisdn").isNotNull(), 1).otherwise(0).alias("z")))
    u = per_record.unionByName(zero_rows)
    out = u.groupBy("mmonth", "msisdn", "cellid", "lac").agg(
        F.sum("s").cast("bigint").alias("succ_calls"), F.sum("d").cast("bigint").alias("drop_calls"),
        F.sum("z").cast("bigint").alias("zero_calls"))
    return out.select(STATS_COLUMNS)


def _rate(drop, total):
    return F.when(total > 0, drop.cast("double") / total.cast("double"))


def cell_monthly_quality(stats: DataFrame) -> DataFrame:
    """Per month and cell: distinct callers, call counts and drop rate.

    Stats rows are unique per number within a cell and month, so distinct callers
    are a conditional count rather than a distinct aggregate.
    """
    s = F.coalesce(F.col("succ_calls"), F.lit(0))
    d = F.coalesce(F.col("drop_calls"), F.lit(0))
    z = F.coalesce(F.col("zero_calls"), F.lit(0))
    out = stats.groupBy("mmonth", "lac", "cellid").agg(
        F.count(F.when(F.col("msisdn").isNotNull() & ((s + d) > 0), F.lit(1))).alias("subscribers"),
        F.sum(s).cast("bigint").alias("succ_calls"), F.sum(d).cast("bigint").alias("drop_calls"),
        F.sum(z).cast("bigint").alias("zero_calls"))
    return out.withColumn("drop_rate", _rate(F.col("drop_calls"), F.col("succ_calls") + F.col("drop_calls")))


def subscriber_monthly_profile(stats: DataFrame) -> DataFrame:
    """Per month and number: cells used, call counts and drop rate (one stats row per cell)."""
    s = F.coalesce(F.col("succ_calls"), F.lit(0))
    d = F.coalesce(F.col("drop_calls"), F.lit(0))
    z = F.coalesce(F.col("zero_calls"), F.lit(0))
    out = stats.groupBy("mmonth", "msisdn").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(s).cast("bigint").alias("succ_calls"), F.sum(d).cast("bigint").alias("drop_calls"),
        F.sum(z).cast("bigint").alias("zero_calls"))
    return out.withColumn("drop_rate", _rate(F.col("drop_calls"), F.col("succ_calls") + F.col("drop_calls")))


def month_readiness(log: DataFrame, fields=DAY_FIELDS, report_name: str = DAY_LOG_REPORT) -> DataFrame:
    """Per month with any day-log row, times each field: days not ``Ok`` and readiness.

    ``not_ok`` is NULL when the month has no row of that field; ``ready`` is true only
    when ``not_ok`` is 0.  One aggregation per month computes all fields, then the
    fields are unpivoted.
    """
    rows = log.filter(F.col("report_name") == report_name).withColumn("month", month_start_date(F.col("report_time")))
    aggs = []
    for f in fields:
        is_f = F.col("feed") == f
        aggs.append(F.count(F.when(is_f, F.lit(1))).alias(f"n_{f}"))
        aggs.append(F.count(F.when(is_f & ~F.coalesce(F.col("status") == "Ok", F.lit(False)), F.lit(1))).alias(f"b_{f}"))
    per = rows.groupBy("month").agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.when(F.col(f"n_{f}") > 0, F.col(f"b_{f}")).cast("bigint").alias("not_ok")) for f in fields]))
    out = per.select("month", pairs.alias("p")).select("month", "p.field", "p.not_ok")
    return out.withColumn("ready", F.coalesce(F.col("not_ok") == 0, F.lit(False)))


def previous_month(as_of: _dt.datetime) -> _dt.date:
    first = _dt.date(as_of.year, as_of.month, 1)
    prev = first - _dt.timedelta(days=1)
    return _dt.date(prev.year, prev.month, 1)


def is_month_ready(log: DataFrame, month: _dt.date, fields=("status_calls", "status_zerocalls")) -> bool:
    """Whether every field is ready for the month (one tiny aggregate, read on the driver)."""
    r = (month_readiness(log, list(fields)).filter(F.col("month") == F.lit(month))
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ready")).alias("ok")).collect()[0])
    return r["n"] == len(fields) and r["ok"] == len(fields)


def mark_days(log: DataFrame, month: _dt.date, fields=("is_stats_merged", "is_stats_transfered"),
              status: str = "Ok", report_name: str = DAY_LOG_REPORT) -> DataFrame:
    """The day log with the given fields set to ``status`` for every day of ``month``.

    A day of the month that has no row for a field gets one, so that the month's
    marks are complete.
    """
    in_month = (F.col("report_name") == report_name) & (month_start_date(F.col("report_time")) == F.lit(month))
    target = in_month & F.col("feed").isin(*fields)
    updated = log.withColumn("status", F.when(target, F.lit(status)).otherwise(F.col("status")))
    days = log.filter(in_month).select("report_time").distinct()
    have = log.filter(target).select("report_time", "feed").distinct()
    wanted = days.select("report_time", F.explode(F.array(*[F.lit(f) for f in fields])).alias("feed"))
    missing = wanted.join(have, ["report_time", "feed"], "left_anti")
    extra = missing.select("report_time", F.lit(report_name).alias("report_name"), "feed",
                           F.lit(status).alias("status"), F.lit(None).cast("bigint").alias("flag"),
                           F.col("report_time").alias("stop_time"), F.lit(None).cast("string").alias("comments"))
    return updated.unionByName(extra.select(updated.columns))


def status_summary(log: DataFrame, start: _dt.datetime, end: _dt.datetime, status: str | None = None) -> DataFrame:
    """Per report name within ``[start, end]``: rows, rows not ``DONE`` and rows with ``status``."""
    rows = log.filter(F.col("report_time").between(ntz(start), ntz(end)))
    return rows.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.coalesce(F.col("status") == "DONE", F.lit(False)), F.lit(1))).alias("not_done"),
        F.count(F.when(F.col("status").eqNullSafe(F.lit(status).cast("string")), F.lit(1))).alias("with_status"))
