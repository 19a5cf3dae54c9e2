"""Streaming cell activity report: emit each slot once all three feeds have passed it.

The three feeds are read as file streams and handled in ``foreachBatch``:

1. The batch's rows are landed under their slot's day.  A day's rows are a merged part and the
   deltas of single batches; a day with many deltas is merged anew.
2. A slot ``[report_time - 3 h, report_time)`` is closed when every feed has a row at
   or after ``report_time + delay``.  The slots to emit are those seen but not yet emitted that
   are closed now, and closed slots that received late rows in this batch.
3. Those slots are recomputed from all their landed rows with the batch report
   operators and replaced in the slot-partitioned store.
4. The feeds' latest times and the slots still open are stored for the next batch.

Rows are kept for ``horizon`` after their day has closed, so the state stays as large as that span.
A row that comes later than this can't correct its slot here: it goes to the ``too_late`` table, whose
slots a backfill recomputes from the feeds (``slots_to_backfill``).

Every write is a replacement keyed by batch id or slot, each batch starts from what the batch
before it stored, and the stream's checkpoint records committed batches, so a stop and restart
neither loses nor duplicates rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.functions.columns import add_seconds, slot_end
from cellstats.operators.activity import cell_activity_report
from cellstats.plans.storage import list_partitions, mark_table, read_store, remove_partition, replace_slots
from cellstats.sources.ingest import SESSION_SCHEMA, VLR_SCHEMA, VOICE_SCHEMA

FEEDS = ("location", "data", "voice")
LANDING_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("record_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("msisdn", T.StringType()),
    T.StructField("imei", T.StringType()), T.StructField("lac", T.LongType()), T.StructField("cellid", T.LongType()),
    T.StructField("rec_type", T.IntegerType()), T.StructField("report_time", T.TimestampNTZType()),
    T.StructField("slot_day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
# A row per feed with its latest time, and one per slot that has rows but isn't emitted yet.
PROGRESS_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("max_ts", T.TimestampNTZType()),
                                T.StructField("open_slot", T.TimestampNTZType())])


def feed_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The three feed folders as one stream in the landing shape (without slot and batch)."""
    def read(path, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    loc = read(sources["location"], VLR_SCHEMA).select(
        F.lit("location").alias("feed"), "record_id", F.col("date_occurrence").alias("ts"), "msisdn", "imei", "lac",
        "cellid", F.lit(None).cast("int").alias("rec_type"))
    dat = read(sources["data"], SESSION_SCHEMA).select(
        F.lit("data").alias("feed"), "record_id", F.col("open_time").alias("ts"), "msisdn",
        F.lit(None).cast("string").alias("imei"), "lac", "cellid", F.lit(None).cast("int").alias("rec_type"))
    voi = read(sources["voice"], VOICE_SCHEMA).select(
        F.lit("voice").alias("feed"), "record_id", F.col("event_date").alias("ts"), "msisdn",
        F.lit(None).cast("string").alias("imei"), "lac", "cellid", "rec_type")
    return loc.unionByName(dat).unionByName(voi)


def _feeds_from_landing(rows: DataFrame):
    vlr = rows.filter(F.col("feed") == "location").select(
        "record_id", F.col("ts").alias("date_occurrence"), "msisdn", "imei", "lac", "cellid")
    ses = rows.filter(F.col("feed") == "data").select("record_id", F.col("ts").alias("open_time"), "msisdn", "lac",
                                                      "cellid")
    voi = rows.filter(F.col("feed") == "voice").select("record_id", F.col("ts").alias("event_date"), "rec_type",
                                                       "msisdn", "lac", "cellid")
    return vlr, ses, voi


class SlotEmitter:
    """The ``foreachBatch`` function of the stream; holds the folders and dimensions.

    ``horizon`` is how long after closing a slot can still be corrected by late rows, and
    ``merge_after`` the number of deltas from which on a day's rows are merged.
    """

    def __init__(self, handsets: DataFrame, cells: DataFrame, store: str, state_dir: str, hours: int = 3,
                 delay: _dt.timedelta = _dt.timedelta(hours=1), horizon: _dt.timedelta = _dt.timedelta(days=120),
                 merge_after: int = 8):
        self.handsets, self.cells, self.store = handsets, cells, store
        self.landing, self.merged = f"{state_dir}/landing", f"{state_dir}/merged"
        self.progress, self.too_late = f"{state_dir}/progress", f"{state_dir}/too_late"
        self.hours, self.delay, self.horizon, self.merge_after = hours, delay, horizon, merge_after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, open_slots = self._stored_progress(spark, batch_id)
        closed = self._closed_until(seen)
        first_day = _dt.date(1000, 1, 1) if closed is None else (closed - self.horizon).date()
        rows = (batch.filter(F.col("ts").isNotNull())
                .withColumn("report_time", slot_end(F.col("ts"), self.hours))
                .withColumn("slot_day", F.to_date(add_seconds(F.col("report_time"), -self.hours * 3600)))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        rows = rows.persist()
        try:
            slots = rows.groupBy("feed", "report_time", "slot_day").agg(F.max("ts").alias("max_ts")).collect()  # a row per feed and slot
            kept = rows.filter((F.col("feed") != "voice") | F.col("rec_type").isin(1, 2))
            days = {r["slot_day"] for r in slots}
            self._age_out(spark, first_day)
            self._merge_deltas(spark, {d for d in days if d >= first_day}, batch_id)
            self._land(kept.filter(F.col("slot_day") >= F.lit(first_day)), self.landing)
            if min(days, default=first_day) < first_day:
                self._land(kept.filter(F.col("slot_day") < F.lit(first_day)), self.too_late)
        finally:
            rows.unpersist()
        for r in slots:
            seen[r["feed"]] = max(seen.get(r["feed"], r["max_ts"]), r["max_ts"])
            if r["slot_day"] >= first_day:
                open_slots.add(r["report_time"])
        closed = self._closed_until(seen)
        emit = {s for s in open_slots if closed is not None and s <= closed}
        if emit:
            slot_df = spark.createDataFrame([(s,) for s in sorted(emit)], "report_time timestamp_ntz")
            landed = self._landed(spark, {(s - _dt.timedelta(hours=self.hours)).date() for s in emit})
            vlr, ses, voi = _feeds_from_landing(landed.join(F.broadcast(slot_df), "report_time", "left_semi"))
            replace_slots(cell_activity_report(vlr, ses, voi, self.handsets, self.cells), self.store, slot_df)
        self._store_progress(spark, batch_id, seen, open_slots - emit)

    def _closed_until(self, seen: dict[str, _dt.datetime]) -> _dt.datetime | None:
        """The end of the last slot that every feed has passed by the delay (None if a feed is silent)."""
        return min(seen[f] for f in FEEDS) - self.delay if all(f in seen for f in FEEDS) else None

    @staticmethod
    def _land(rows: DataFrame, table: str) -> None:
        (rows.hint("rebalance", F.col("slot_day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot_day", "batch_id").parquet(table))
        mark_table(rows.sparkSession, table)

    def _parts(self, spark: SparkSession, table: str, days: set[_dt.date]) -> list[tuple[int, str]]:
        """(number, folder) of every part of a table's rows for these days."""
        return [(int(k), part) for day, folder in list_partitions(spark, table, "slot_day").items() if _dt.date.fromisoformat(day) in days
                for k, part in list_partitions(spark, folder, "batch_id").items()]

    def _read(self, spark: SparkSession, merged: list[str], deltas: list[str]) -> DataFrame:
        """The rows of these parts, each once; a record may be in two parts if a merge was interrupted."""
        out = spark.createDataFrame([], LANDING_SCHEMA)
        for table, parts in ((self.merged, merged), (self.landing, deltas)):
            if parts:
                out = out.unionByName(spark.read.schema(LANDING_SCHEMA).option("basePath", table).parquet(*parts))
        return out.drop("batch_id").distinct()

    def _landed(self, spark: SparkSession, days: set[_dt.date]) -> DataFrame:
        return self._read(spark, *([part for _, part in self._parts(spark, table, days)] for table in (self.merged, self.landing)))

    def _merge_deltas(self, spark: SparkSession, days: set[_dt.date], batch_id: int) -> None:
        """Write the rows of each day with many deltas as one new part, then remove the parts it was made from.

        Only deltas of committed batches are merged.  An interrupted merge leaves rows twice, which
        changes no result; the next merge of the day cleans up.
        """
        many = {}
        for day in days:
            deltas = [part for k, part in self._parts(spark, self.landing, {day}) if k < batch_id]
            if len(deltas) >= self.merge_after:
                many[day] = deltas
        if many:
            deltas = [part for parts in many.values() for part in parts]
            before = self._parts(spark, self.merged, set(many))
            number = max((k for k, _ in before), default=0) + 1
            rows = self._read(spark, [part for _, part in before], deltas)
            self._land(rows.withColumn("batch_id", F.lit(number).cast("bigint")), self.merged)
            for table, parts in ((self.merged, [part for _, part in before]), (self.landing, deltas)):
                for part in parts:
                    remove_partition(spark, table, part)

    def _age_out(self, spark: SparkSession, first_day: _dt.date) -> None:
        for table in (self.landing, self.merged):
            for day, folder in list_partitions(spark, table, "slot_day").items():
                if _dt.date.fromisoformat(day) < first_day:
                    remove_partition(spark, table, folder)

    def _stored_progress(self, spark: SparkSession, batch_id: int) -> tuple[dict[str, _dt.datetime], set[_dt.datetime]]:
        """What the batch before this one stored; older states are removed."""
        states = {int(k): path for k, path in list_partitions(spark, self.progress, "batch_id").items() if int(k) < batch_id}
        if not states:
            return {}, set()
        for k in states.keys() - {max(states)}:
            remove_partition(spark, self.progress, states[k])
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(states[max(states)]).collect()
        return {r["feed"]: r["max_ts"] for r in rows if r["feed"]}, {r["open_slot"] for r in rows if r["open_slot"]}

    def _store_progress(self, spark: SparkSession, batch_id: int, seen: dict[str, _dt.datetime], open_slots: set[_dt.datetime]) -> None:
        rows = [(feed, ts, None) for feed, ts in seen.items()] + [(None, None, s) for s in open_slots]
        spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.progress}/batch_id={batch_id}")
        mark_table(spark, self.progress)


def slots_to_backfill(spark: SparkSession, state_dir: str) -> DataFrame:
    """report_time of the slots that got rows after their rows had been aged out."""
    return read_store(spark, f"{state_dir}/too_late", LANDING_SCHEMA).select("report_time").distinct()


def stream_cell_activity(spark: SparkSession, sources: dict[str, str], handsets: DataFrame, cells: DataFrame,
                         store: str, state_dir: str, checkpoint: str, delay_hours: float = 1.0,
                         available_now: bool = True, max_files_per_trigger: int | None = None, horizon_days: int = 120):
    """Start the stream; returns the ``StreamingQuery`` (with ``available_now`` it stops by itself)."""
    emitter = SlotEmitter(handsets, cells, store, state_dir, delay=_dt.timedelta(hours=delay_hours), horizon=_dt.timedelta(days=horizon_days))
    w = feed_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(emitter).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()

