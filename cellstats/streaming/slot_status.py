"""The slot status table kept current from the task log as it is written.

Each micro-batch is merged into the stored table: a slot has, for every feed, the time of
its earliest finished load.  Taking the earliest is unaffected by order, repeats and
replays, so a restart or another split of the log gives the same table.  The table holds
one row per report slot and is stored as a whole new version per batch; versions that a
running stream has superseded are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.operators.slots import ALL_FEEDS, COMPLETE_FLAG, FEED_WORTH
from cellstats.plans.storage import TASK_LOG_SCHEMA, read_latest, remove_partition, write_version

STATUS_SCHEMA = T.StructType(
    [T.StructField("report_time", T.TimestampNTZType()), T.StructField("flag", T.LongType()),
     T.StructField("state", T.StringType()), T.StructField("ready_time", T.TimestampNTZType())]
    + [T.StructField(f"{feed}_loaded", T.TimestampNTZType()) for feed in ALL_FEEDS])
STATUS_COLUMNS = ["report_time", "flag", "state", "ready_time"]


def merge_status(stored: DataFrame, log: DataFrame, report_name: str = "cell_activity") -> DataFrame:
    """``stored`` with the loads of new log rows: one row per slot that the report's log names.

    A feed counts once, and only with status ``DONE`` and a stop time.
    """
    done = F.col("status") == "DONE"
    new = log.filter(F.col("report_name") == report_name).select(
        "report_time", *[F.when(done & (F.col("feed") == f), F.col("stop_time")).alias(f"{f}_loaded") for f in ALL_FEEDS])
    loads = [f"{f}_loaded" for f in ALL_FEEDS]
    slots = (stored.select("report_time", *loads).unionByName(new).groupBy("report_time")
             .agg(*[F.min(c).alias(c) for c in loads]))
    flag = sum((F.when(F.col(f"{f}_loaded").isNotNull(), FEED_WORTH[f]).otherwise(0) for f in ALL_FEEDS), F.lit(0))
    slots = slots.withColumn("flag", flag.cast("bigint"))
    ready = F.col("flag") == COMPLETE_FLAG
    return slots.select("report_time", "flag", F.when(ready, "READY").otherwise("WAIT").alias("state"),
                        F.when(ready, F.greatest(*loads)).alias("ready_time"), *loads)


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The stored status table: each slot's feed flag, state, and when it became complete."""
    return read_latest(spark, table, STATUS_SCHEMA).select(STATUS_COLUMNS)


class StatusMerger:
    def __init__(self, table: str):
        self.table = table
        self.superseded: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.superseded.append(write_version(merge_status(read_latest(spark, self.table, STATUS_SCHEMA), batch), self.table))
        # The version before the newest stays for readers that have just opened it.
        while len(self.superseded) > 2:
            remove_partition(spark, self.table, self.superseded.pop(0))


def stream_slot_status(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the stream; ``source`` is the folder that log files arrive in."""
    r = spark.readStream.schema(TASK_LOG_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    w = r.parquet(source).writeStream.foreachBatch(StatusMerger(table)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
