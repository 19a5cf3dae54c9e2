"""Streaming ingestion: voice records into the day-partitioned table, exactly once.

Each micro-batch applies the batch loader's rules (``prepare_voice``), writes its bad
rows to the quarantine under its own batch id (a replay overwrites them), and
appends only records the table does not hold yet, checking the table's partitions
for the batch's days.  A redelivered record, even days later, has the same day and
so is found there.  A replayed batch finds its own rows already written and adds
nothing, so stops and restarts cannot duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstats.sources.ingest import VOICE_SCHEMA, append_new, prepare_voice


class VoiceBatchLoader:
    def __init__(self, target: str, quarantine: str):
        self.target, self.quarantine = target, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = prepare_voice(batch)
        (bad.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine))
        append_new(good, self.target, ["record_id"])


def stream_voice_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    r = spark.readStream.schema(VOICE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    w = r.parquet(source).writeStream.foreachBatch(VoiceBatchLoader(target, quarantine)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
