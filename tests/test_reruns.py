"""Jobs that must be safe to run again: backfill, clustering rounds, monthly close."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellstats.operators import slots
from cellstats.plans import reports
from cellstats.plans.clustering import add_scores, cluster_round, cluster_rounds, read_assigned
from cellstats.plans.monthly_jobs import close_month, read_archive
from cellstats.plans.storage import TASK_LOG_SCHEMA, read_store
from cellstats.session import work_location
from cellstats.sources.ingest import COMPLAINT_SCHEMA
from cellstats.sources.tables import Tables
from cellstats.streaming.complaints import stream_complaint_rounds

START, END = dt.datetime(2026, 3, 1), dt.datetime(2026, 6, 1)


def test_backfill_twice_rebuilds_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    base = work_location(spark, "test_backfill")
    store, log_path = f"{base}/report", f"{base}/log"
    t.task_log.select(TASK_LOG_SCHEMA.names).write.parquet(log_path)
    first = reports.backfill(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites,
                             read_store(spark, log_path, TASK_LOG_SCHEMA), START, END, store, log_path)
    assert first.count() > 0
    after = reports.read_report(spark, store).count()
    log = read_store(spark, log_path, TASK_LOG_SCHEMA)
    assert slots.report_holes(log, START, END).count() == 0
    second = reports.backfill(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites, log, START, END,
                              store, log_path)
    assert second.count() == 0 and reports.read_report(spark, store).count() == after


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cluster_round_twice_leaves_the_table_unchanged(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    path = work_location(spark, "test_rounds") + "/assigned"
    start, end = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    first = _rows(cluster_round(t.complaints, t.cell_sites, path, start, end))
    assert first and len({r[3] for r in first}) == len(first)
    assert _rows(cluster_round(t.complaints, t.cell_sites, path, start, end)) == first
    assert _rows(read_assigned(spark, path)) == first


@pytest.mark.parametrize("newest_first", [False, True])
def test_complaint_stream_equals_rounds_in_any_order(spark, data_dir, newest_first):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    base = work_location(spark, "test_complaint_stream")
    origin = dt.datetime(2026, 5, 1)
    cut = dt.datetime(2026, 5, 12)
    raw = spark.read.schema(COMPLAINT_SCHEMA).parquet(os.path.join(data_dir, "sf0.1", "complaints.parquet"))
    parts = [raw.filter(F.col("registration_date") < F.lit(cut)), raw.filter(F.col("registration_date") >= F.lit(cut))]
    for part in reversed(parts) if newest_first else parts:
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream_complaint_rounds(spark, f"{base}/in", t.cell_sites, f"{base}/state", f"{base}/assigned",
                                f"{base}/checkpoint", origin).awaitTermination()
    last = raw.agg(F.max("registration_date")).first()[0]
    weeks = (last - dt.timedelta(days=1) - origin) // dt.timedelta(days=7)
    want = cluster_rounds(raw, t.cell_sites, f"{base}/batch", origin, origin + weeks * dt.timedelta(days=7),
                          dt.timedelta(days=7))
    got = _rows(read_assigned(spark, f"{base}/assigned"))
    assert got and got == _rows(want)


def test_slot_status_and_scores_of_two_loads(spark):
    base = work_location(spark, "test_merges")
    slot = dt.datetime(2024, 1, 1, 3)
    schema = "report_time timestamp_ntz, report_name string, feed string, status string"
    for feeds in (["data", "voice"], ["voice", "location"]):
        log = spark.createDataFrame([(slot, "cell_activity", f, "DONE") for f in feeds], schema)
        status = reports.update_slot_status(log, f"{base}/status")
    assert [tuple(r) for r in status.collect()] == [(slot, 111, "READY", ["data", "location", "voice"])]
    for rows in ([(1, 2.0, 3), (2, None, 1)], [(1, 0.5, 1), (2, 1.0, 1), (3, 4.0, 2)]):
        scores = add_scores(spark.createDataFrame(rows, "site_id long, e double, inquiries long"), f"{base}/scores")
    assert _rows(scores) == [(1, 2.5, 4), (2, None, 2), (3, 4.0, 2)]


def test_monthly_close_twice_same_archive(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    base = work_location(spark, "test_close")
    for i in range(2):
        month = close_month(t.voice_cdr, t.clear_codes, t.zero_calls, t.task_log, dt.datetime(2026, 4, 5),
                            f"{base}/archive", f"{base}/log{i}")
    arch = read_archive(spark, f"{base}/archive")
    assert arch.filter(F.col("mmonth") == F.lit(month)).count() == arch.count() > 0
    marked = spark.read.parquet(f"{base}/log1").filter(
        (F.col("feed").isin("is_stats_merged", "is_stats_transfered"))
        & (F.trunc(F.to_date("report_time"), "month") == F.lit(month)))
    assert marked.count() > 0 and marked.filter(F.col("status") != "Ok").count() == 0
