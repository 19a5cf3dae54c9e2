"""Monthly call statistics kept current from stored daily sums.

A month is the sum of its days, so a late call only makes its own day be counted again.  The day
table and the table of monthly figures are partitioned by day and month and replaced by partition,
so a run that was interrupted is simply run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.functions.columns import month_start_date
from cellstats.operators.monthly import call_outcomes
from cellstats.plans.storage import read_store, write_partitions
from cellstats.session import Stages

KEYS = ["msisdn", "cellid", "lac"]
FIGURES = ["succ_calls", "drop_calls"]
PUBLISHED_AFTER = _dt.timedelta(hours=6)  # a month is published so long after it has ended

_KEY_FIELDS = [T.StructField("msisdn", T.StringType()), T.StructField("cellid", T.LongType()), T.StructField("lac", T.LongType()),
               *(T.StructField(f, T.LongType()) for f in FIGURES)]
DAY_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("day", T.DateType())])
MONTH_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("mmonth", T.DateType())])


def counted_calls(voice: DataFrame, clear_codes: DataFrame) -> DataFrame:
    """One row per successful or dropped call that has a number: record_id, day, the keys and the figures (0 or 1)."""
    calls = call_outcomes(voice, clear_codes).filter(F.col("msisdn").isNotNull())
    return calls.groupBy("record_id", F.to_date("event_date").alias("day"), *KEYS).agg(
        F.max(F.col("succeeded").cast("bigint")).alias("succ_calls"), F.max(F.col("dropped").cast("bigint")).alias("drop_calls"))


def store_days(calls: DataFrame, path: str) -> None:
    """Count ``calls`` per day and key, and replace those days in the day table."""
    write_partitions(calls.groupBy("day", *KEYS).agg(*(F.sum(f).alias(f) for f in FIGURES)), path, "day")


def monthly_sums(days: DataFrame) -> DataFrame:
    return days.groupBy(month_start_date(F.col("day").cast("timestamp_ntz")).alias("mmonth"), *KEYS).agg(*(F.sum(f).alias(f) for f in FIGURES))


def correct_months(calls: DataFrame, days: list[_dt.date], day_table: str, month_table: str) -> DataFrame:
    """Count ``days`` again from ``calls``, bring their months up to date, and return what changed.

    ``calls`` are counted calls that include all those of the given days; no others are read.
    Returns one row per month and key whose figures differ: mmonth, the keys, old_ and new_ figures.
    """
    spark = calls.sparkSession
    store_days(calls.filter(F.col("day").isin(days)), day_table)
    months = sorted({d.replace(day=1) for d in days})
    ends = [(m + _dt.timedelta(days=32)).replace(day=1) for m in months]
    of_months = F.lit(False)
    for first, end in zip(months, ends):
        of_months |= (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(end))
    new = monthly_sums(read_store(spark, day_table, DAY_SCHEMA).filter(of_months))
    old = read_store(spark, month_table, MONTH_SCHEMA).filter(F.col("mmonth").isin(months))
    both = old.select("mmonth", *KEYS, *(F.col(f).alias(f"old_{f}") for f in FIGURES), *(F.lit(0).cast("bigint").alias(f"new_{f}") for f in FIGURES)).unionByName(
        new.select("mmonth", *KEYS, *(F.lit(0).cast("bigint").alias(f"old_{f}") for f in FIGURES), *(F.col(f).alias(f"new_{f}") for f in FIGURES)))
    compared = both.groupBy("mmonth", *KEYS).agg(*(F.sum(f"{age}_{f}").alias(f"{age}_{f}") for age in ("old", "new") for f in FIGURES))
    with Stages(spark, "month_corrections") as stages:
        compared = stages.save(compared, "compared", keep=True)  # before the table it was read from changes
    current = compared.select("mmonth", *KEYS, *(F.col(f"new_{f}").alias(f) for f in FIGURES))
    write_partitions(current.filter(" or ".join(f"{f} > 0" for f in FIGURES)), month_table, "mmonth")
    return compared.filter(" or ".join(f"old_{f} != new_{f}" for f in FIGURES))


def publish_and_correct(voice: DataFrame, loads: DataFrame, clear_codes: DataFrame, day_table: str, month_table: str) -> DataFrame:
    """Publish each month from the calls loaded by then, then correct it for those loaded later.

    A call arrives with its first delivery in ``loads``; one that is not listed there arrived in time.
    """
    spark = voice.sparkSession
    arrived = loads.groupBy("record_id").agg(F.min("loaded_at").alias("arrived"))
    published = F.add_months(F.trunc("day", "month"), 1).cast("timestamp_ntz") + F.lit(PUBLISHED_AFTER)
    calls = counted_calls(voice, clear_codes).join(arrived, "record_id", "left").withColumn("late", F.coalesce(F.col("arrived") > published, F.lit(False)))
    with Stages(spark, "publish_months") as stages:
        calls = stages.save(calls.drop("arrived"), "calls")
        store_days(calls.filter(~F.col("late")), day_table)
        write_partitions(monthly_sums(read_store(spark, day_table, DAY_SCHEMA)), month_table, "mmonth")
        late_days = [r[0] for r in calls.filter("late").select("day").distinct().collect()]
        return correct_months(calls, late_days, day_table, month_table)
