"""Streaming complaint assignment: one clustering round per closed weekly window.

Complaints arrive as a file stream.  Each micro-batch lands its rows (replaced by
batch id, so a replay rewrites the same files) and tracks the latest registration
time seen.  A week ``[start, start + 7 d)`` is closed once that time has passed its
end plus the allowed lateness; every newly closed week runs one incremental round
(``cluster_round``) over all landed complaints.  A complaint that arrives for a week
already closed makes that week and the closed weeks after it run again.  A round
replaces its own assignments, so the table always equals the rounds over all landed
complaints, whatever the order of arrival, also after a restart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.plans.clustering import cluster_round
from cellstats.sources.ingest import COMPLAINT_SCHEMA

WEEK = _dt.timedelta(days=7)
PROGRESS_SCHEMA = T.StructType([T.StructField("min_ts", T.TimestampNTZType()),
                                T.StructField("max_ts", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


class WeeklyRounds:
    def __init__(self, cells: DataFrame, state_dir: str, assigned: str, origin: _dt.datetime,
                 lateness: _dt.timedelta = _dt.timedelta(days=1)):
        self.cells, self.assigned, self.origin, self.lateness = cells, assigned, origin, lateness
        self.landing, self.progress = f"{state_dir}/landing", f"{state_dir}/progress"

    def _weeks_closed(self, limit):
        if limit is None:
            return 0
        return max(0, int((limit - self.lateness - self.origin) // WEEK))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.landing)
        (rows.agg(F.min("registration_date").alias("min_ts"), F.max("registration_date").alias("max_ts")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self.progress))
        prog = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
        before = prog.filter(F.col("batch_id") < batch_id).agg(F.max("max_ts")).collect()[0][0]
        now = prog.filter(F.col("batch_id") <= batch_id).agg(F.max("max_ts")).collect()[0][0]
        oldest = prog.filter(F.col("batch_id") == batch_id).agg(F.min("min_ts")).collect()[0][0]
        first = self._weeks_closed(before)
        if oldest is not None:
            first = min(first, max(0, (oldest - self.origin) // WEEK))
        complaints = spark.read.schema(T.StructType(COMPLAINT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
                                       ).parquet(self.landing).drop("batch_id")
        for k in range(first, self._weeks_closed(now)):
            start = self.origin + k * WEEK
            cluster_round(complaints, self.cells, self.assigned, start, start + WEEK)


def stream_complaint_rounds(spark: SparkSession, source: str, cells: DataFrame, state_dir: str, assigned: str,
                            checkpoint: str, origin: _dt.datetime, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    r = spark.readStream.schema(COMPLAINT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    w = r.parquet(source).writeStream.foreachBatch(WeeklyRounds(cells, state_dir, assigned, origin)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 minutes")
    return w.start()
