"""Cell activity report jobs: build, store, log and backfill report slots.

The store is a Parquet table partitioned by ``report_time``; each job replaces
exactly the slots it recomputed and appends one completion row per feed and slot to
the task log, which is what the gap finder reads to decide what is missing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.operators.activity import REPORT_COLUMNS, Slots, cell_activity_report, last_closed_slot
from cellstats.operators.slots import merge_slot_status, report_holes
from cellstats.plans.storage import (append_log, completion_rows, read_latest, read_store, replace_slots,
                                     write_version)
from cellstats.session import ensure_checkpoint_dir, materialize
from cellstats.sources.tables import scan_window

REPORT_SCHEMA = T.StructType([
    T.StructField("report_time", T.TimestampNTZType()), T.StructField("branch", T.StringType()),
    T.StructField("site_id", T.LongType()), T.StructField("lac", T.LongType()),
    T.StructField("cellid", T.LongType()), T.StructField("bs_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
] + [T.StructField(c, T.LongType()) for c in REPORT_COLUMNS[8:]])

STATUS_SCHEMA = T.StructType([
    T.StructField("report_time", T.TimestampNTZType()), T.StructField("flag", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("loaded_feeds", T.ArrayType(T.StringType())),
])


def update_slot_status(log: DataFrame, path: str) -> DataFrame:
    """Merge the loads of new task-log rows into the stored slot status table and return it."""
    spark = log.sparkSession
    write_version(merge_slot_status(read_latest(spark, path, STATUS_SCHEMA), log), path)
    return read_latest(spark, path, STATUS_SCHEMA)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store, REPORT_SCHEMA).select(REPORT_COLUMNS)


def _feeds_in_range(vlr, sessions, voice, start, end):
    return (scan_window(vlr, "date_occurrence", start, end),
            scan_window(sessions, "open_time", start, end),
            scan_window(voice, "event_date", start, end))


def feed_time_range(vlr: DataFrame, sessions: DataFrame, voice: DataFrame):
    """``[first, last + 1 s)`` over the three feeds' times (a scan of the time columns only)."""
    parts = [vlr.select(F.col("date_occurrence").alias("t")), sessions.select(F.col("open_time").alias("t")),
             voice.select(F.col("event_date").alias("t"))]
    lo, hi = [], []
    for p in parts:
        r = p.agg(F.min("t"), F.max("t")).first()
        if r[0] is not None:
            lo.append(r[0])
            hi.append(r[1])
    if not lo:
        return None, None
    return min(lo), max(hi) + _dt.timedelta(seconds=1)


def slots_in_range(spark: SparkSession, start: _dt.datetime, end: _dt.datetime, hours: int = 3) -> DataFrame:
    """Ends of the midnight-aligned slots whose window overlaps ``[start, end)``."""
    first = start.replace(hour=(start.hour // hours) * hours, minute=0, second=0, microsecond=0)
    ends = []
    t = first + _dt.timedelta(hours=hours)
    while t - _dt.timedelta(hours=hours) < end:
        ends.append((t,))
        t += _dt.timedelta(hours=hours)
    return spark.createDataFrame(ends, "report_time timestamp_ntz")


def build_report(vlr: DataFrame, sessions: DataFrame, voice: DataFrame, handsets: DataFrame, cells: DataFrame,
                 store: str, log_path: str | None, start=None, end=None, slots=Slots()) -> DataFrame:
    """Compute the report for every slot of ``[start, end)`` (all slots of the feeds when
    no range is given), replace those slots in the store, and log each feed's completion
    per slot.  Returns the per-slot summary."""
    v, s, c = _feeds_in_range(vlr, sessions, voice, start, end)
    report = cell_activity_report(v, s, c, handsets, cells, slots)
    spark = vlr.sparkSession
    listed = None if start is None or end is None else slots_in_range(spark, start, end, slots.hours)
    summary = replace_slots(report, store, listed)
    if log_path:
        append_log(completion_rows(summary.select("report_time")), log_path)
    return summary


def build_latest_slot(vlr, sessions, voice, handsets, cells, as_of: _dt.datetime, store: str,
                      log_path: str | None) -> DataFrame:
    """The scheduled run: the slot that closed an hour before the hour of ``as_of``."""
    slot = last_closed_slot(as_of)
    v, s, c = _feeds_in_range(vlr, sessions, voice, slot.start, slot.end)
    report = cell_activity_report(v, s, c, handsets, cells, slot)
    spark = vlr.sparkSession
    slot_df = spark.createDataFrame([(slot.end,)], "report_time timestamp_ntz")
    summary = replace_slots(report, store, slot_df)
    if log_path:
        append_log(completion_rows(slot_df), log_path)
    return summary


def backfill(vlr, sessions, voice, handsets, cells, log: DataFrame, start: _dt.datetime, end: _dt.datetime,
             store: str, log_path: str | None, step_hours: int = 3, recollect: bool = False) -> DataFrame:
    """Rebuild every slot with missing feeds (or every candidate slot when ``recollect``).

    The slots to rebuild are fixed first (checkpointed), so the log rows appended at
    the end cannot change them.  Feed rows are restricted to those slots with a
    broadcast semi-join; slots already complete are not touched.
    """
    holes = report_holes(log, start, end, step_hours, include_complete=recollect).select("report_time")
    ensure_checkpoint_dir(log.sparkSession)
    holes = materialize(holes, "holes")
    slots = Slots(hours=step_hours)
    hole_set = F.broadcast(holes)
    lo = start.replace(hour=0, minute=0, second=0, microsecond=0) - _dt.timedelta(hours=step_hours)
    v, s, c = _feeds_in_range(vlr, sessions, voice, lo, end)
    v = v.join(hole_set, slots.label(F.col("date_occurrence")) == hole_set["report_time"], "left_semi")
    s = s.join(hole_set, slots.label(F.col("open_time")) == hole_set["report_time"], "left_semi")
    c = c.join(hole_set, slots.label(F.col("event_date")) == hole_set["report_time"], "left_semi")
    report = cell_activity_report(v, s, c, handsets, cells, slots)
    summary = replace_slots(report, store, holes)
    if log_path:
        append_log(completion_rows(holes), log_path)
    return summary

