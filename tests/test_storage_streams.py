"""Writers, lifecycle jobs, ingestion reruns and streams (stop, restart, late rows)."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.functions.columns import ntz
from cellstats.operators import activity
from cellstats.plans import storage
from cellstats.plans.maintenance import maintain_tables
from cellstats.plans.reports import read_report
from cellstats.session import work_location
from cellstats.sources import ingest
from cellstats.sources.tables import Tables


def _slots_df(spark, rows):
    return spark.createDataFrame(rows, "report_time timestamp_ntz, v long")


def _read(spark, path):
    return Counter((r["report_time"], r["v"]) for r in storage.read_store(
        spark, path, T.StructType([T.StructField("v", T.LongType()), T.StructField("report_time", T.TimestampNTZType())])
    ).collect())


def test_replace_slots_semantics(spark):
    a, b, c, d = (dt.datetime(2024, 1, 1, h) for h in (3, 6, 9, 12))
    path = work_location(spark, "test_replace") + "/store"
    storage.replace_slots(_slots_df(spark, [(a, 1), (b, 2), (c, 3)]), path, None)
    new = _slots_df(spark, [(b, 20), (b, 21), (c, 30)])
    for _ in range(2):  # idempotent
        storage.replace_slots(new, path, [b, d, a])
        assert _read(spark, path) == Counter({(b, 20): 1, (b, 21): 1, (c, 3): 1})


def test_removal_refused_outside_marked_tables(spark):
    path = work_location(spark, "test_unmarked")
    spark.createDataFrame([(1, "x")], "v long, k string").write.partitionBy("k").parquet(path)
    with pytest.raises(PermissionError):
        storage.remove_partition(spark, path, path + "/k=x")


def test_time_partition_labels_and_rewrite(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 10, 7)), (2, dt.datetime(2024, 1, 1, 10, 15)), (3, None),
            (4, dt.datetime(2024, 1, 1, 11, 59, 59))]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    path = work_location(spark, "test_periods")
    pol = storage.Policy(period="MINUTE", part_gran=15)
    storage.write_time_partitioned(df, path, "t", pol)
    schema = T.StructType(df.schema.fields + [T.StructField("period_label", T.StringType())])
    got = {r["id"]: r["period_label"] for r in storage.read_store(spark, path, schema).collect()}
    assert got == {1: "20240101_10_00", 2: "20240101_10_15", 3: None, 4: "20240101_11_45"}
    storage.write_time_partitioned(spark.createDataFrame([(5, dt.datetime(2024, 1, 1, 10, 20))], df.schema), path, "t", pol)
    got = {r["id"]: r["period_label"] for r in storage.read_store(spark, path, schema).collect()}
    assert got == {1: "20240101_10_00", 5: "20240101_10_15", 3: None, 4: "20240101_11_45"}
    labels = {"MONTH": "202401", "DAY": "20240101", "HOUR": "20240101_10"}
    for period, label in labels.items():
        out = df.select(storage.period_label(F.col("t"), storage.Policy(period=period))).first()[0]
        assert out == label


def test_retention_and_archive(spark):
    days = [dt.datetime(2024, 1, d, 5) for d in range(1, 11)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(days)] + [(99, None), (100, days[5])], "id long, t timestamp_ntz")
    base = work_location(spark, "test_lifecycle")
    hot, cold = base + "/hot", base + "/cold"
    pol = storage.Policy(period="DAY", keep_days=7, move_after_days=4)
    as_of = dt.datetime(2024, 1, 10, 12)
    storage.write_time_partitioned(df, hot, "t", pol)
    schema = T.StructType(df.schema.fields + [T.StructField("period_label", T.StringType())])
    for _ in range(2):
        storage.apply_retention(spark, hot, pol, as_of)
        storage.archive_cold(spark, hot, cold, pol, as_of, schema)
    inv = {(r["period_start"].day, r["location"]): r["rows"]
           for r in storage.period_inventory(spark, {"hot": hot, "cold": cold}, schema, pol).collect()}
    assert inv == {(4, "cold"): 1, (5, "cold"): 1, (6, "cold"): 2, (7, "hot"): 1,
                   (8, "hot"): 1, (9, "hot"): 1, (10, "hot"): 1}
    remaining = {r["id"] for r in storage.read_store(spark, hot, schema).collect()}
    assert 99 in remaining  # rows without a time are never dropped


def _places(spark, base, schema):
    """(row id, location) of every stored row."""
    return sorted((r["id"], where) for where in ("hot", "cold")
                  for r in storage.read_store(spark, f"{base}/{where}", schema).collect())


@pytest.mark.parametrize("step", ["_write_note", "remove_files"])
def test_interrupted_archive_is_finished_by_the_next_run(spark, monkeypatch, step):
    base = work_location(spark, "test_interrupted")
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1, i)) for i in range(10)], "id long, t timestamp_ntz")
    schema = T.StructType(df.schema.fields + [T.StructField("period_label", T.StringType())])
    pol = storage.Policy(period="DAY", move_after_days=4)
    as_of = dt.datetime(2024, 1, 10)
    storage.write_partitions(df.repartition(3).withColumn("period_label", F.lit("20240101")), f"{base}/hot", "period_label")

    def stop(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(storage, step, stop)
        out = storage.archive_cold(spark, f"{base}/hot", f"{base}/cold", pol, as_of, schema)
        assert [r["status"] for r in out.collect()] == ["FAILED"]
    for _ in range(2):
        storage.archive_cold(spark, f"{base}/hot", f"{base}/cold", pol, as_of, schema)
        assert _places(spark, base, schema) == [(i, "cold") for i in range(10)]


def test_daily_maintenance_keeps_each_row_in_one_place(spark):
    base = work_location(spark, "test_maintenance")
    df = spark.createDataFrame([(d, dt.datetime(2024, 1, d, 5)) for d in range(1, 11)] + [(99, None)],
                               "id long, t timestamp_ntz")
    schema = T.StructType(df.schema.fields + [T.StructField("period_label", T.StringType())])
    pol = storage.Policy(period="DAY", keep_days=6, move_after_days=3)
    for today in (8, 9, 9, 11):
        maintain_tables(spark, {"calls": (df, "t")}, base, pol, dt.datetime(2024, 1, today))
        want = [(d, "cold" if d < today - 3 else "hot") for d in range(1, 11) if d >= today - 6] + [(99, "hot")]
        assert _places(spark, f"{base}/calls", schema) == want


def test_ingest_rerun_adds_nothing(spark, data_dir):
    src = os.path.join(data_dir, "odd", "voice_cdr.parquet")
    base = work_location(spark, "test_ingest")
    first = ingest.ingest_voice_cdr(spark, src, base + "/t", base + "/q")
    again = ingest.ingest_voice_cdr(spark, src, base + "/t", base + "/q")
    table = spark.read.parquet(base + "/t")
    assert first > 0 and again == 0
    assert table.count() == table.select("record_id").distinct().count() == first
    reasons = {r[0] for r in spark.read.parquet(base + "/q").select("reason").distinct().collect()}
    assert reasons <= {"bad_rec_type", "negative_duration", "no_event_date", "no_record_id",
                       "bad_rec_type,negative_duration"}


def _stage(df, folder, files):
    df.withColumn("_p", F.monotonically_increasing_id()).repartitionByRange(files, "_p").drop("_p") \
        .write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_equals_batch_after_restart(spark, data_dir):
    from cellstats.streaming.cell_activity import stream_cell_activity
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    base = work_location(spark, "test_stream")
    staged = {}
    for feed, table, schema in (("location", "vlr_records", ingest.VLR_SCHEMA), ("data", "data_sessions", ingest.SESSION_SCHEMA),
                                ("voice", "voice_cdr", ingest.VOICE_SCHEMA)):
        staged[feed] = _stage(spark.read.schema(schema).parquet(f"{root}/{table}.parquet"), f"{base}/staged/{feed}", 4)
    sources = {f: f"{base}/in/{f}" for f in staged}
    for f in staged:
        os.makedirs(sources[f])

    def feed_files(k):
        for f, files in staged.items():
            for p in files[:k]:
                dst = os.path.join(sources[f], os.path.basename(p))
                if not os.path.exists(dst):
                    os.link(p, dst)

    for k in (2, 4):  # first run sees half of each feed, the restart sees the rest
        feed_files(k)
        q = stream_cell_activity(spark, sources, t.handsets, t.cell_sites, f"{base}/report", f"{base}/state",
                                 f"{base}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
    got = read_report(spark, f"{base}/report")
    batch = activity.cell_activity_report(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites)
    slots_emitted = got.select("report_time").distinct()
    limit = min(r[0] for r in [t.vlr_records.agg(F.max("date_occurrence")).first(),
                               t.data_sessions.agg(F.max("open_time")).first(),
                               t.voice_cdr.agg(F.max("event_date")).first()])
    closed = batch.filter(F.col("report_time") <= ntz(limit - dt.timedelta(hours=1)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, closed.collect()))
    assert slots_emitted.count() > 0


def test_voice_stream_exactly_once(spark, data_dir):
    from cellstats.streaming.ingest import stream_voice_ingest
    root = os.path.join(data_dir, "sf0.001")
    base = work_location(spark, "test_voice_stream")
    files = _stage(spark.read.schema(ingest.VOICE_SCHEMA).parquet(f"{root}/voice_cdr.parquet"), f"{base}/staged", 4)
    src = f"{base}/in"
    os.makedirs(src)
    for k in (2, 4):
        for p in files[:k]:
            dst = os.path.join(src, os.path.basename(p))
            if not os.path.exists(dst):
                os.link(p, dst)
        stream_voice_ingest(spark, src, f"{base}/t", f"{base}/q", f"{base}/ckpt", max_files_per_trigger=1).awaitTermination()
    # a redelivery of the first file arriving later (a copy under a new name)
    redo = os.path.join(src, "redelivered-" + uuid.uuid4().hex + ".parquet")
    os.link(files[0], redo)
    stream_voice_ingest(spark, src, f"{base}/t", f"{base}/q", f"{base}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{base}/t")
    good, _ = ingest.prepare_voice(spark.read.schema(ingest.VOICE_SCHEMA).parquet(f"{root}/voice_cdr.parquet"))
    assert got.count() == got.select("record_id").distinct().count() == good.count()


def test_retention_on_a_catalog_table(spark):
    days = [dt.datetime(2024, 1, d, 5) for d in range(1, 11)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(days)], "id long, t timestamp_ntz")
    pol = storage.Policy(period="DAY", keep_days=7)
    name = "retention_" + uuid.uuid4().hex[:8]
    df.withColumn("period_label", storage.period_label(F.col("t"), pol)).write.partitionBy("period_label") \
        .saveAsTable(name)
    for _ in range(2):
        storage.apply_retention_to_table(spark, name, pol, dt.datetime(2024, 1, 10, 12))
    left = sorted(r["period_label"] for r in spark.table(name).select("period_label").distinct().collect())
    assert left == [f"202401{d:02d}" for d in range(4, 11)]
    spark.sql(f"DROP TABLE {name}")


def test_stream_survives_a_failed_batch(spark, data_dir):
    """A batch that dies after landing its rows is replayed on restart without duplicates."""
    from cellstats.streaming import cell_activity as ca
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    base = work_location(spark, "test_stream_failure")
    sources = {}
    for feed, table, schema in (("location", "vlr_records", ingest.VLR_SCHEMA), ("data", "data_sessions", ingest.SESSION_SCHEMA),
                                ("voice", "voice_cdr", ingest.VOICE_SCHEMA)):
        _stage(spark.read.schema(schema).parquet(f"{root}/{table}.parquet"), f"{base}/in/{feed}", 3)
        sources[feed] = f"{base}/in/{feed}"

    class FailsOnce(ca.SlotEmitter):
        failed = False

        def __call__(self, batch, batch_id):
            if batch_id == 1 and not FailsOnce.failed:
                FailsOnce.failed = True
                super().__call__(batch.limit(10), batch_id)  # part of the batch lands, then the task dies
                raise RuntimeError("simulated executor loss")
            super().__call__(batch, batch_id)

    def run(emitter):
        w = (ca.feed_stream(spark, sources, 1).writeStream.foreachBatch(emitter)
             .option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True))
        return w.start()

    q = run(FailsOnce(t.handsets, t.cell_sites, f"{base}/report", f"{base}/state"))
    with pytest.raises(Exception):
        q.awaitTermination()
    run(ca.SlotEmitter(t.handsets, t.cell_sites, f"{base}/report", f"{base}/state")).awaitTermination()
    got = read_report(spark, f"{base}/report")
    batch = activity.cell_activity_report(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites)
    limit = min(r[0] for r in [t.vlr_records.agg(F.max("date_occurrence")).first(),
                               t.data_sessions.agg(F.max("open_time")).first(),
                               t.voice_cdr.agg(F.max("event_date")).first()])
    closed = batch.filter(F.col("report_time") <= ntz(limit - dt.timedelta(hours=1)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, closed.collect()))


def test_voice_stream_survives_a_failed_batch(spark, data_dir):
    from cellstats.streaming import ingest as sing
    root = os.path.join(data_dir, "sf0.001")
    base = work_location(spark, "test_voice_failure")
    _stage(spark.read.schema(ingest.VOICE_SCHEMA).parquet(f"{root}/voice_cdr.parquet"), f"{base}/in", 3)

    class FailsOnce(sing.VoiceBatchLoader):
        failed = False

        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)  # the rows are written, then the batch is lost before its commit
            if batch_id == 1 and not FailsOnce.failed:
                FailsOnce.failed = True
                raise RuntimeError("simulated executor loss")

    def run(loader):
        w = (spark.readStream.schema(ingest.VOICE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
             .writeStream.foreachBatch(loader).option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True))
        return w.start()

    with pytest.raises(Exception):
        run(FailsOnce(f"{base}/t", f"{base}/q")).awaitTermination()
    run(sing.VoiceBatchLoader(f"{base}/t", f"{base}/q")).awaitTermination()
    got = spark.read.parquet(f"{base}/t")
    good, _ = ingest.prepare_voice(spark.read.schema(ingest.VOICE_SCHEMA).parquet(f"{root}/voice_cdr.parquet"))
    assert got.count() == got.select("record_id").distinct().count() == good.count()


def test_period_partitions_are_pruned(spark, data_dir):
    from cellstats.sources.tables import scan_window
    root = os.path.join(data_dir, "sf0.001")
    path = work_location(spark, "test_prune")
    pol = storage.Policy(period="DAY")
    storage.write_time_partitioned(Tables(spark, root).voice_cdr, path, "event_date", pol)
    df = spark.read.parquet(path)
    out = scan_window(df, "event_date", dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 8), partition_col="period_label",
                      partition_start="20260401", partition_end="20260407")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_label" in plan and "20260401" in plan
    assert out.count() == scan_window(Tables(spark, root).voice_cdr, "event_date", dt.datetime(2026, 4, 1),
                                      dt.datetime(2026, 4, 8)).count()
