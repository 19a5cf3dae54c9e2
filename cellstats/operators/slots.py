"""Slot bookkeeping from the task log: which feeds have loaded for which report slot.

A feed's load counts once per slot however often it was logged (data 1, location
10, voice 100, so a complete slot has flag 111).  Gaps are searched over candidate
slots generated from the range, so slots with no log rows at all are found too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import ntz

FEED_WORTH = {"data": 1, "location": 10, "voice": 100}
ALL_FEEDS = sorted(FEED_WORTH)
COMPLETE_FLAG = sum(FEED_WORTH.values())


def _worth(feed):
    expr = None
    for name, w in FEED_WORTH.items():
        expr = F.when(feed == name, F.lit(w)) if expr is None else expr.when(feed == name, F.lit(w))
    return expr.otherwise(F.lit(0))


def _flag_of(feeds):
    return F.aggregate(feeds, F.lit(0).cast("bigint"), lambda acc, f: acc + _worth(f).cast("bigint"))


def loaded_feeds(log: DataFrame, report_name: str = "cell_activity") -> DataFrame:
    """Per slot of the report: the sorted distinct feeds with a ``DONE`` load."""
    rows = log.filter(F.col("report_name") == report_name)
    ok = (F.col("status") == "DONE") & F.col("feed").isin(*ALL_FEEDS)
    return (rows.groupBy("report_time")
            .agg(F.array_sort(F.collect_set(F.when(ok, F.col("feed")))).alias("loaded_feeds")))


def slot_completeness(log: DataFrame, report_name: str = "cell_activity") -> DataFrame:
    """Per slot with any log row: feed flag, ``READY`` at 111 else ``WAIT``, and the loaded feeds."""
    per = loaded_feeds(log, report_name).withColumn("flag", _flag_of(F.col("loaded_feeds")))
    state = F.when(F.col("flag") == COMPLETE_FLAG, F.lit("READY")).otherwise(F.lit("WAIT"))
    return per.select("report_time", "flag", state.alias("state"), "loaded_feeds")


def merge_slot_status(stored: DataFrame | None, log: DataFrame, report_name: str = "cell_activity") -> DataFrame:
    """The slot status table after merging new log rows: one row per slot, loads from
    both the stored status and the log counted once."""
    new = loaded_feeds(log, report_name)
    if stored is not None:
        new = (stored.select("report_time", "loaded_feeds").unionByName(new)
               .groupBy("report_time").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("loaded_feeds"))))
                                            .alias("loaded_feeds")))
    new = new.withColumn("flag", _flag_of(F.col("loaded_feeds")))
    state = F.when(F.col("flag") == COMPLETE_FLAG, F.lit("READY")).otherwise(F.lit("WAIT"))
    return new.select("report_time", "flag", state.alias("state"), "loaded_feeds")


def candidate_slots(spark, start: _dt.datetime, end: _dt.datetime, step_hours: int = 3) -> DataFrame:
    """Midnight of ``start``'s day plus k * step, up to and including ``end``."""
    first = start.replace(hour=0, minute=0, second=0, microsecond=0)
    seq = F.sequence(ntz(first), ntz(end), F.make_dt_interval(F.lit(0), F.lit(step_hours)))
    return spark.range(1).select(F.explode(seq).alias("report_time"))


def report_holes(log: DataFrame, start: _dt.datetime, end: _dt.datetime, step_hours: int = 3,
                 report_name: str = "cell_activity", include_complete: bool = False) -> DataFrame:
    """Candidate slots lacking a loaded feed, with their flag and the missing feeds.

    With ``include_complete`` every candidate slot is listed (used to recollect a range).
    """
    spark = log.sparkSession
    cands = candidate_slots(spark, start, end, step_hours)
    loaded = loaded_feeds(log.filter((F.col("report_time") >= ntz(start.replace(hour=0, minute=0, second=0)))
                                     & (F.col("report_time") <= ntz(end))), report_name)
    j = cands.join(loaded, on="report_time", how="left")
    feeds = F.coalesce(F.col("loaded_feeds"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(f) for f in ALL_FEEDS]), feeds))
    out = j.select("report_time", _flag_of(feeds).alias("flag"), missing.alias("missing_feeds"))
    if not include_complete:
        out = out.filter(F.size("missing_feeds") > 0)
    return out
