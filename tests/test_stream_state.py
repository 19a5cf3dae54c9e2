"""The stream's state over many batches; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from cellstats.plans.reports import read_report
from cellstats.plans.storage import list_partitions
from cellstats.session import work_location
from cellstats.streaming.cell_activity import SlotEmitter, slots_to_backfill

BATCH = "feed string, record_id long, ts timestamp_ntz, msisdn string, imei string, lac long, cellid long, rec_type int"
T0 = dt.datetime(2026, 3, 1)


def rows_at(number, hour, who="a"):
    return [(feed, 10 * number + k, T0 + dt.timedelta(hours=hour), who, None, 1, 2, 1) for k, feed in enumerate(("location", "data", "voice"))]


def test_state_stays_bounded_and_late_rows_count(spark):
    base = work_location(spark, "test_state")
    handsets = spark.createDataFrame([], "tac string, device_type string, marketing_name string, model_name string, band string")
    cells = spark.createDataFrame([(7, 1, 2, "GSM", 1.0, 1.0)], "site_id long, lac long, cell_id long, bs_type string, latitude double, longitude double")
    emitter = SlotEmitter(handsets, cells, f"{base}/report", f"{base}/state", horizon=dt.timedelta(days=2), merge_after=3)
    for number in range(16):  # six hours a batch: four days
        late = rows_at(100, 6 * number - 40, "late") if number == 9 else []  # closed long ago, within the horizon
        lost = rows_at(200, 1, "too late") if number == 15 else []
        batch = spark.createDataFrame(rows_at(number, 6 * number + 1) + late + lost, BATCH)
        emitter(batch, number)
        if number in (8, 12):
            emitter(batch, number)  # a batch that is run again changes nothing
    parts = [p for table in (emitter.landing, emitter.merged) for day in list_partitions(spark, table, "slot_day").values()
             for p in list_partitions(spark, day, "batch_id")]
    assert len(list_partitions(spark, emitter.landing, "slot_day")) <= 4 and len(parts) <= 4 * 4
    assert len(list_partitions(spark, emitter.progress, "batch_id")) == 2
    counts = {r["report_time"]: (r["vlr_count"], r["data_count"], r["voice_count"]) for r in read_report(spark, f"{base}/report").collect()}
    assert counts.pop(T0 + dt.timedelta(hours=15)) == (2, 2, 2)  # with the late row
    assert len(counts) == 14 and set(counts.values()) == {(1, 1, 1)}  # the last slot is open; the row too late changed none
    assert [r[0] for r in slots_to_backfill(spark, f"{base}/state").collect()] == [T0 + dt.timedelta(hours=3)]
    assert spark.read.parquet(emitter.landing).filter(F.col("slot_day") < F.lit(dt.date(2026, 3, 2))).isEmpty()
