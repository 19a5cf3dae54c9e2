"""Monthly close: readiness check, statistics, archive publish and day-log marks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellstats.operators import monthly as mon
from cellstats.plans.storage import TASK_LOG_SCHEMA, publish_month, read_store

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("msisdn", T.StringType()), T.StructField("cellid", T.LongType()), T.StructField("lac", T.LongType()),
    T.StructField("succ_calls", T.LongType()), T.StructField("drop_calls", T.LongType()),
    T.StructField("zero_calls", T.LongType()), T.StructField("mmonth", T.DateType()),
])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, ARCHIVE_SCHEMA).select(mon.STATS_COLUMNS)


def publish_monthly(stats: DataFrame, archive: str, month: _dt.date, day_log: DataFrame | None = None,
                    day_log_out: str | None = None) -> int:
    """Replace ``month`` in the archive (partitioned by month) with ``stats``' rows of that
    month, and write the day log with the month marked transferred."""
    n = publish_month(stats.select(mon.STATS_COLUMNS), archive, month)
    if day_log is not None and day_log_out:
        marked = mon.mark_days(day_log, month, fields=("is_stats_transfered",))
        marked.select([f.name for f in TASK_LOG_SCHEMA.fields]).write.mode("overwrite").parquet(day_log_out)
    return n


def close_month(voice: DataFrame, clear_codes: DataFrame, zero_calls: DataFrame, day_log: DataFrame,
                as_of: _dt.datetime, archive: str, day_log_out: str) -> _dt.date:
    """Close the month before ``as_of``.

    When both the call and zero-call preparation of the month are ready, its statistics
    are computed (scans filtered to the month), the month is replaced in the archive,
    and the day log is written to ``day_log_out`` with the month's days marked merged
    and transferred.  An unready month publishes nothing.  Returns the month.
    """
    month = mon.previous_month(as_of)
    if mon.is_month_ready(day_log, month):
        stats = mon.monthly_call_stats(voice, clear_codes, zero_calls, month=month)
        publish_month(stats, archive, month)
        marked = mon.mark_days(day_log, month)
        marked.select([f.name for f in TASK_LOG_SCHEMA.fields]).write.mode("overwrite").parquet(day_log_out)
    return month
