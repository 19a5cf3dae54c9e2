"""Distinct subscribers of any area and period, from small stored summaries instead of the feeds.

A summary is a HyperLogLog sketch of the numbers seen in one cell on one day.  Sketches merge without
counting anybody twice, so a month of a location area is the union of its cells' days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.plans.storage import read_store, write_partitions

PRECISION = 12  # 2**12 registers: about 1.3% error, 4 kB at most
SUMMARY_SCHEMA = T.StructType([T.StructField("lac", T.LongType()), T.StructField("cellid", T.LongType()), T.StructField("numbers", T.BinaryType()),
                               T.StructField("day", T.DateType())])


def cell_day_summaries(vlr: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per cell and day a sketch of the numbers seen in either feed; rows without a number or time are left out."""
    rows = vlr.select(F.to_date("date_occurrence").alias("day"), "lac", "cellid", "msisdn").unionByName(
        sessions.select(F.to_date("open_time").alias("day"), "lac", "cellid", "msisdn"))
    number = F.concat(F.lit("n"), "msisdn")  # sketches leave out empty text, which is a number like any other here
    return rows.dropna(subset=["day", "msisdn"]).groupBy("day", "lac", "cellid").agg(F.hll_sketch_agg(number, PRECISION).alias("numbers"))


def store_days(vlr: DataFrame, sessions: DataFrame, path: str, days: list[_dt.date] | None = None) -> None:
    """Summarise the feeds and replace the summaries of their days; with ``days`` only those are read and replaced.

    After late records have arrived, ``days`` are the days they belong to.
    """
    if days is not None:
        def wanted(time: str) -> Column:
            ranges = F.lit(False)
            for day in days:
                start = _dt.datetime(day.year, day.month, day.day)
                ranges |= (F.col(time) >= F.lit(start).cast("timestamp_ntz")) & (F.col(time) < F.lit(start + _dt.timedelta(days=1)).cast("timestamp_ntz"))
            return ranges
        vlr, sessions = vlr.filter(wanted("date_occurrence")), sessions.filter(wanted("open_time"))
    write_partitions(cell_day_summaries(vlr, sessions), path, "day")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, SUMMARY_SCHEMA)


def estimated_subscribers(summaries: DataFrame, *groups: Column | str) -> DataFrame:
    """``subscribers_est`` of each group of cells and days."""
    return summaries.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("numbers")).cast("double").alias("subscribers_est"))


def monthly_area_subscribers(summaries: DataFrame) -> DataFrame:
    """Per month and location area: month, lac, subscribers_est."""
    return estimated_subscribers(summaries, F.trunc("day", "month").alias("month"), "lac")
