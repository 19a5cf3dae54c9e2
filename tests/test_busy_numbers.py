"""Very busy numbers in the ordered steps; the calls are made up for the test."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from cellstats.operators.history import call_sequence_features, collapse_call_legs, ordered_calls
from cellstats.plans.sequences import busy_buckets
from cellstats.session import Stages
from cellstats.sources.ingest import VOICE_SCHEMA

T0 = dt.datetime(2026, 3, 1)
CALLS = ("record_id long, subscriber string, rec_type int, msisdn string, called_number string, number_c string, "
         "start timestamp_ntz, end timestamp_ntz, duration long")


def calls_with_a_busy_hour(spark, n=20_000):
    """Half of all calls have no number and start within one hour, a quarter of those in one minute."""
    r = random.Random(3)
    rows = []
    for k in range(n):
        if k % 2:
            who, at = None, 7200 + (r.randrange(60) if k % 8 == 1 else r.randrange(3600))
        else:
            who, at = f"s{r.randrange(500)}", r.randrange(86400)
        lasts = r.choice([0, 2, 40])
        start = T0 + dt.timedelta(seconds=at)
        rows.append((k, who, r.choice([1, 2, 11, 12, 17, None]), f"m{k % 7}", f"c{k % 11}", "-", start, start + dt.timedelta(seconds=lasts), lasts))
    return spark.createDataFrame(rows, CALLS)


def test_only_busy_periods_get_shorter_buckets(spark):
    calls = calls_with_a_busy_hour(spark)
    bucket = busy_buckets(calls, "subscriber", ["start", "end"], busy_rows=1000)["start"]
    rows = calls.select("subscriber", "start", bucket.alias("b")).collect()
    lengths = Counter()
    for r in rows:
        hour, minute = r.start.replace(minute=0, second=0), r.start.replace(second=0)
        if r.subscriber is not None:
            assert r.b == hour
        else:
            assert r.b == (r.start if minute == T0 + dt.timedelta(hours=2) else minute)
        lengths[r.subscriber, r.b] += 1
    assert max(lengths.values()) < 250


def test_a_busy_hour_is_shared_by_all_tasks(spark):
    calls = calls_with_a_busy_hour(spark)
    bucket = busy_buckets(calls, "subscriber", ["start"], busy_rows=1000)["start"]
    placed = calls.withColumn("b", bucket).repartition(16, "subscriber", "b")
    rows = sorted(r["count"] for r in placed.groupBy(F.spark_partition_id().alias("task")).count().collect())
    assert len(rows) == 16 and rows[-1] < 2 * rows[8]


def test_shorter_buckets_change_no_result(spark):
    calls = calls_with_a_busy_hour(spark, 6000)
    buckets = busy_buckets(calls, "subscriber", ["start", "end"], busy_rows=300)
    results = []
    for options in ({"bucket_seconds": None}, {"buckets": buckets}):
        kept = collapse_call_legs(calls, number_as="id", **options)
        features = call_sequence_features(kept, **options)
        results.append(features.select("record_id", "id", "prev_b_num", "weight").orderBy("record_id").collect())
    assert results[0] == results[1] and 500 < len(results[0]) < 6000


def test_calls_are_shuffled_once_and_busy_numbers_give_the_same(spark, capsys):
    r = random.Random(4)
    rows = [(k, T0 + dt.timedelta(seconds=r.randrange(20_000)), r.choice([1, 2, 11, 17, None]), r.choice([None, "", "71", "72", f"7{r.randrange(900)}"]),
             f"7{r.randrange(9)}", r.choice([0, 3, 40])) for k in range(3000)]
    made = spark.createDataFrame(rows + rows[:200], "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, called_number string, mcz_duration long")
    voice = made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in VOICE_SCHEMA)).withColumn(
        "forwarding_number", F.col("called_number"))

    def steps(calls, **how):
        return call_sequence_features(collapse_call_legs(calls, number_as="id", **how), **how)

    with Stages(spark, "test") as stages:
        quiet = ordered_calls(voice, stages, steps)
        quiet.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        columns = ["record_id", "subscriber", "id", "prev_b_num", "weight"]
        want = quiet.select(columns).orderBy("record_id").collect()
        assert ordered_calls(voice, stages, steps, busy_rows=300).select(columns).orderBy("record_id").collect() == want and len(want) > 1000


def test_no_calls_have_no_busy_periods(spark):
    calls = spark.createDataFrame([], CALLS)
    buckets = busy_buckets(calls, "subscriber", ["start", "end"])
    assert collapse_call_legs(calls, buckets=buckets).count() == 0
