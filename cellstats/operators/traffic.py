"""Hourly voice traffic per cell: calls, dropped calls, distinct callers and minutes.

Capacity planning and fault finding look at load per cell and hour.  The counts
come from three aggregations that all combine map-side: per record (which also
removes redelivered copies), per caller, then per cell.  Every step's key includes
what the next one drops, so a number with a huge share of calls is spread until the
last, already tiny, step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import floor_time
from cellstats.operators.monthly import DROP_CATEGORIES

SERVED_TYPES = [1, 2, 3]


def cell_hourly_load(voice: DataFrame, clear_codes: DataFrame) -> DataFrame:
    """Per hour and cell ``(lac, cellid)``: served call records (types 1, 2, 3), those
    that ended with a dropped-call category, distinct callers and call minutes
    (``mcz_duration``, else ``az_duration``).  NULL cell parts are values."""
    codes = clear_codes.select(F.col("clearcode").alias("cause_for_termination"), "category")
    v = (voice.filter(F.col("rec_type").isin(*SERVED_TYPES) & F.col("event_date").isNotNull())
         .select("record_id", "msisdn", "lac", "cellid", "cause_for_termination",
                 floor_time(F.col("event_date"), 3600).alias("hour"),
                 F.coalesce("mcz_duration", "az_duration", F.lit(0)).alias("secs"))
         .join(codes, "cause_for_termination", "left"))
    per_record = v.groupBy("hour", "lac", "cellid", "msisdn", "record_id").agg(
        F.max(F.col("category").isin(*DROP_CATEGORIES).cast("int")).alias("dropped"), F.max("secs").alias("secs"))
    per_caller = per_record.groupBy("hour", "lac", "cellid", "msisdn").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce("dropped", F.lit(0))).alias("dropped"),
        F.sum("secs").alias("secs"))
    return per_caller.groupBy("hour", "lac", "cellid").agg(
        F.sum("calls").cast("bigint").alias("calls"), F.sum("dropped").cast("bigint").alias("dropped_calls"),
        F.count("msisdn").alias("callers"), (F.sum("secs") / F.lit(60.0)).alias("minutes"))
