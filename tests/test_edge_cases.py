"""Hand-worked cases: odd numbers, alarms around long calls, quarantine and large periods."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from cellstats.functions.columns import numeric_flag
from cellstats.operators.history import ALARM, NO_ALARM, alarm_intervals, with_alarm_flag
from cellstats.plans.storage import Policy, write_time_partitioned
from cellstats.session import Stages
from cellstats.sources.ingest import _quarantine


def test_a_number_followed_by_a_line_end_is_invalid(spark):
    df = spark.createDataFrame([("55.1",), ("55.1\n",), (" 55.1 ",), ("55,1",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(numeric_flag(F.col("x"))).collect()] == ["Y", "N", "Y", "N", "Y", "Y"]


def test_an_alarm_on_the_middle_day_of_a_call_overlaps_it(spark):
    day = dt.datetime(2026, 3, 1)
    alarms = spark.createDataFrame([(1, 5, day + dt.timedelta(hours=30), day + dt.timedelta(hours=31), None)],
                                   "alarm_id long, site_id long, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz, prdv_time_stop_webmap timestamp_ntz")
    calls = spark.createDataFrame([(1, 5, day, day + dt.timedelta(hours=60)), (2, 5, day, day + dt.timedelta(hours=29)), (3, None, day, day)],
                                  "record_id long, site_id long, start timestamp_ntz, end timestamp_ntz")
    for overlap, want in ((True, {1: ALARM, 2: NO_ALARM, 3: NO_ALARM}), (False, {1: NO_ALARM, 2: NO_ALARM, 3: NO_ALARM})):
        got = with_alarm_flag(calls, alarm_intervals(alarms), ["site_id"], overlap=overlap)
        assert dict(got.select("record_id", "alarms").collect()) == want


def test_bad_rows_are_quarantined_once(spark):
    stages = Stages(spark, "quarantine_test")
    bad = spark.createDataFrame([(None, "no id"), (None, "no id"), (3, "no time")], "record_id long, reason string")
    for _ in range(2):
        _quarantine(bad, stages.path("bad"))
    assert spark.read.parquet(stages.path("bad")).count() == 2


def test_quarantined_rows_of_a_day_share_a_folder(spark):
    path = Stages(spark, "quarantine_days_test").path("bad")
    day = dt.datetime(2026, 3, 1, 5)
    rows = [(1, day), (1, day), (2, day + dt.timedelta(days=1)), (None, None), (None, None)]
    bad = spark.createDataFrame(rows, "record_id long, event_date timestamp_ntz")
    _quarantine(bad.limit(0), path, "event_date")
    for load in (bad.filter("record_id = 1"), bad, bad, bad.filter("event_date IS NULL")):
        _quarantine(load, path, "event_date")
    assert spark.read.parquet(path).count() == 3
    folders = {f.rsplit("=", 1)[1] for f in glob.glob(path.removeprefix("file://") + "/bad_day=*")}
    assert folders == {"2026-03-01", "2026-03-02", "__HIVE_DEFAULT_PARTITION__"}


def test_a_large_period_is_written_by_several_tasks(spark):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        path = Stages(spark, "spread_test").path("table")
        rows = spark.range(200_000, numPartitions=8).select("id", F.lit(dt.datetime(2026, 3, 1, 5)).cast("timestamp_ntz").alias("ts"))
        write_time_partitioned(rows, path, "ts", Policy(period="DAY"))
        assert len(glob.glob(path.removeprefix("file://") + "/*/*.parquet")) > 1
        assert spark.read.parquet(path).count() == 200_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
