"""Stored daily sums and subscriber summaries against counting everything anew; added rows are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cellstats.plans import day_sums, queries as q, subscriber_summaries as summaries
from cellstats.plans.storage import list_partitions, read_store
from cellstats.session import work_location
from cellstats.sources.tables import Tables


def test_a_late_call_recounts_only_its_day(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    base = work_location(spark, "test_day_sums")
    days, months = f"{base}/days", f"{base}/months"
    calls = day_sums.counted_calls(t.voice_cdr, t.clear_codes)
    day = dt.date(2026, 4, 9)
    late = calls.filter(F.col("day") == F.lit(day)).orderBy("record_id").limit(1)
    day_sums.store_days(calls.join(late, "record_id", "left_anti"), days)
    day_sums.write_partitions(day_sums.monthly_sums(read_store(spark, days, day_sums.DAY_SCHEMA)), months, "mmonth")

    def files(table, column):
        return {k: sorted(os.listdir(path.removeprefix("file:"))) for k, path in list_partitions(spark, table, column).items()}

    before = files(days, "day")
    changed = day_sums.correct_months(calls, [day], days, months).collect()
    assert len(changed) == 1 and changed[0].new_succ_calls + changed[0].new_drop_calls == changed[0].old_succ_calls + changed[0].old_drop_calls + 1
    assert {k for k, names in files(days, "day").items() if names != before[k]} == {str(day)}
    full = {tuple(r) for r in day_sums.monthly_sums(calls.groupBy("day", *day_sums.KEYS).agg(*(F.sum(f).alias(f) for f in day_sums.FIGURES))).collect()}
    assert {tuple(r) for r in read_store(spark, months, day_sums.MONTH_SCHEMA).select("mmonth", *day_sums.KEYS, *day_sums.FIGURES).collect()} == full


def test_area_subscribers_are_close_and_days_can_be_renewed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, root)
    seen = t.vlr_records.select(F.col("date_occurrence").alias("at"), "lac", "msisdn").unionByName(t.data_sessions.select(F.col("open_time").alias("at"), "lac", "msisdn"))
    exact = {(r.month, r.lac): r.n for r in seen.dropna(subset=["at", "msisdn"]).groupBy(F.trunc("at", "month").alias("month"), "lac").agg(
        F.count_distinct("msisdn").alias("n")).collect()}
    got = {(r.month, r.lac): r.subscribers_est for r in q.area_subscribers(spark, root).collect()}
    errors = [abs(got[k] / n - 1) for k, n in exact.items()]
    assert got.keys() == exact.keys() and max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    small, store = Tables(spark, os.path.join(data_dir, "sf0.001")), work_location(spark, "test_summaries") + "/days"
    summaries.store_days(small.vlr_records, small.data_sessions, store)
    at = dt.datetime(2026, 4, 9, 5)
    late = spark.createDataFrame([(-k, at, f"late{k}", None, 1, 1) for k in range(1, 41)] + [(-99, at, "", None, 1, 1)], small.vlr_records.schema)
    summaries.store_days(small.vlr_records.unionByName(late), small.data_sessions, store, [at.date()])
    april = {r.lac: r.subscribers_est for r in summaries.monthly_area_subscribers(summaries.read_summaries(spark, store)).filter("month = '2026-04-01'").collect()}
    assert round(april[1]) == 41
    assert len(list_partitions(spark, store, "day")) > 80
