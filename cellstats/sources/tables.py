"""Reading the operational tables.

The tables are Parquet data sets, one folder or file per table under a root.  The
reader never infers anything: column names and types come from the files, and
string columns are left as they are unless a job asks for empty text to be read
as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstats.functions.columns import blank_to_null, ntz

# Dimensions (bounded in size) and facts (growing with the data).
DIMENSIONS = ("cell_sites", "handsets", "clear_codes", "problem_dict", "map_grid")
FACTS = ("voice_cdr", "vlr_records", "data_sessions", "zero_calls", "site_alarms", "complaints", "task_log")

# Time column of each fact table.
TIME_COLUMN = {
    "voice_cdr": "event_date",
    "vlr_records": "date_occurrence",
    "data_sessions": "open_time",
    "zero_calls": "call_start_time",
    "site_alarms": "alarm_time_start",
    "complaints": "registration_date",
    "task_log": "report_time",
}


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data set rooted at ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).voice_cdr``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def blanks_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Read empty text as NULL in the given string columns (all string columns by default)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = string_cols if columns is None else set(columns) & string_cols
    return df.select([blank_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id; redelivered rows carry the same id and identical values."""
    return df.dropDuplicates([key])


def time_filter(ts: Column, start=None, end=None, closed: str = "left") -> Column:
    """Predicate for ``start <= ts < end`` (``closed='left'``) or ``start <= ts <= end`` (``'both'``)."""
    if closed not in ("left", "both"):
        raise ValueError("closed must be 'left' or 'both'")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ntz(start))
    if end is not None:
        cond = cond & ((ts <= ntz(end)) if closed == "both" else (ts < ntz(end)))
    return cond


def scan_window(df: DataFrame, ts: str, start=None, end=None, closed: str = "left",
                partition_col: str | None = None, partition_start=None, partition_end=None) -> DataFrame:
    """Rows of a feed within a time range.

    Reports read ``[start, end)``; call history reads both ends.  Rows with a NULL
    time never qualify.  The predicate is a plain comparison on the column, so Spark
    pushes it into the Parquet scan; when the table is partitioned by a period column,
    ``partition_col`` with its bounds adds a partition filter so whole folders are
    skipped.
    """
    out = df.filter(time_filter(F.col(ts), start, end, closed))
    if partition_col is not None:
        pcond = F.lit(True)
        if partition_start is not None:
            pcond = pcond & (F.col(partition_col) >= F.lit(partition_start))
        if partition_end is not None:
            pcond = pcond & (F.col(partition_col) <= F.lit(partition_end))
        out = out.filter(pcond)
    return out
