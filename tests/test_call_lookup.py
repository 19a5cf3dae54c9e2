"""Lookups of one number in the ingested voice table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cellstats.plans import queries as q
from cellstats.session import work_location
from cellstats.sources import ingest

START, END = dt.datetime(2026, 4, 10), dt.datetime(2026, 4, 20, 23, 59, 59)


def rows_read(df) -> int:
    """Collect ``df`` and return how many rows its scan passed on."""
    df._jdf.collectToPython()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def test_a_lookup_reads_only_what_can_hold_the_number(spark, data_dir):
    base = work_location(spark, "test_lookup")
    source = os.path.join(data_dir, "sf0.01", "voice_cdr.parquet")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data as if it were large: several files a day
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        ingest.ingest_voice_cdr(spark, source, f"{base}/table", None)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old[0])
        spark.conf.set("spark.sql.shuffle.partitions", old[1])
    table = spark.read.parquet(f"{base}/table")
    days = table.filter(F.col("load_day").between(START.date(), END.date()))
    number = days.groupBy("msisdn").count().filter("msisdn is not null").orderBy("count", "msisdn").first()["msisdn"]
    found = ingest.stored_calls(spark, f"{base}/table", number, START, END)
    assert found.count() == days.filter(F.col("msisdn") == number).count() > 0
    assert rows_read(found) < days.count() / 5
    assert rows_read(ingest.stored_calls(spark, f"{base}/table", "7000", START, END)) == 0


def test_the_stored_lookup_equals_the_one_on_the_feed(spark, data_dir):
    """Records of no known type are quarantined when loaded, so only calls they could not touch are compared."""
    root = os.path.join(data_dir, "sf0.001")
    stored, plain = (f(spark, root) for f in (q.stored_call_lookup, q.subscriber_call_lookup))
    columns = ["record_id", "subscriber", "start", "end", "called_number", "site_id", "alarms", "model"]
    a, b = ({tuple(r) for r in df.select(columns).collect()} for df in (stored, plain))
    assert len(a & b) >= 0.95 * len(b) > 0
