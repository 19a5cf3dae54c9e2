"""Batch ingestion of the raw feeds into day-partitioned tables.

Every loader reads with a declared schema (nothing inferred), reads empty text as
NULL, sends rows that fail the feed's rules to a quarantine table with the reason,
keeps one row per record, and appends only records the target does not hold yet.
The duplicate check reads only the target's partitions for the days being loaded,
because a redelivered record carries the same time and so the same day.  A rerun
therefore adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.functions.columns import DECIMAL_LITERAL
from cellstats.plans.storage import exists, mark_table, read_latest, write_version
from cellstats.session import Stages
from cellstats.sources.tables import blanks_as_null, scan_window

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


VOICE_SCHEMA = _schema(
    ("record_id", _L), ("event_date", _TS), ("rec_type", _I), ("msisdn", _S), ("exchange_id", _S),
    ("cause_for_termination", _S), ("calling_number", _S), ("called_number", _S), ("orig_calling_number", _S),
    ("forwarding_number", _S), ("forwarded_to_number", _S), ("calling_imei", _S), ("called_imei", _S),
    ("forwarding_imei", _S), ("calling_imsi", _S), ("called_imsi", _S), ("forwarding_imsi", _S),
    ("mcz_duration", _L), ("az_duration", _L), ("lac", _L), ("cellid", _L), ("forwarding_first_lac", _L),
    ("forwarding_first_ci", _L), ("calling_subs_first_lac", _L), ("calling_subs_first_ci", _L))
VLR_SCHEMA = _schema(("record_id", _L), ("date_occurrence", _TS), ("msisdn", _S), ("imei", _S), ("lac", _L),
                     ("cellid", _L))
SESSION_SCHEMA = _schema(("record_id", _L), ("open_time", _TS), ("msisdn", _S), ("lac", _L), ("cellid", _L))
ZERO_CALL_SCHEMA = _schema(("call_start_time", _TS), ("direction_number", _S), ("a_lac", _L), ("cell_id", _L))
COMPLAINT_SCHEMA = _schema(("inquiry_id", _L), ("site_id", _L), ("latitude", _S), ("longitude", _S),
                           ("registration_date", _TS))
STORED_COMPLAINT_SCHEMA = _schema(("inquiry_id", _L), ("site_id", _L), ("lat", _D), ("lon", _D),
                                  ("registration_date", _TS))

VOICE_TYPES = [1, 2, 3, 11, 12, 17]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _reasons(rules: dict[str, Column]) -> Column:
    """Comma-separated names of the rules a row breaks (empty when none)."""
    return F.concat_ws(",", F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])))


def split_bad(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason``) for rules that mark a row bad when true."""
    tagged = df.withColumn("reason", _reasons({k: F.coalesce(v, F.lit(True)) for k, v in rules.items()}))
    return tagged.filter(F.col("reason") == "").drop("reason"), tagged.filter(F.col("reason") != "")


def append_clustered(rows: DataFrame, target: str, key: list[str], day_col: str, number_col: str) -> None:
    """Append rows in one folder per day, each file holding a range of numbers in order.

    A search for one number then opens only the files whose range holds it, and of those only row
    groups whose bloom filter knows it.  A number with very many rows is spread over several files.
    """
    (rows.repartitionByRange(day_col, number_col, *key).sortWithinPartitions(day_col, number_col)
     .write.mode("append").partitionBy(day_col).option(f"parquet.bloom.filter.enabled#{number_col}", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(target))


def append_new(rows: DataFrame, target: str, key: list[str], day_col: str = "load_day", number_col: str | None = None) -> int:
    """Append rows whose key the target lacks, one folder per day; returns rows appended.

    Only the target's partitions for the incoming days are read for the check, and the
    new rows are stored first so the append cannot change what was checked.  With
    ``number_col`` the files are laid out for searches by that number.
    """
    spark = rows.sparkSession
    with Stages(spark, "ingest") as stages:
        rows = stages.save(rows, "rows")
        if exists(spark, target):
            days = [r[0] for r in rows.select(day_col).distinct().collect()]
            have = spark.read.parquet(target).filter(F.col(day_col).isin(days))
            same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(have[k]) for k in [*key, day_col]])
            rows = stages.save(rows.join(have, same, "left_anti"), "new")
        n = rows.count()
        if n:
            if number_col:
                append_clustered(rows, target, key, day_col, number_col)
            else:
                rows.hint("rebalance", F.col(day_col)).write.mode("append").partitionBy(day_col).parquet(target)
            mark_table(spark, target)
    return n


def _quarantine(bad: DataFrame, path: str | None, time_col: str | None = None) -> None:
    """Store each distinct bad row once, however often it is delivered or the load is run.

    The table has a folder for each day of ``time_col`` and one for rows without a time, and a
    load is compared only with the folders of its own days: a row that comes again has the same
    day.  Without ``time_col`` all rows share one folder.
    """
    if not path:
        return
    spark = bad.sparkSession
    day = F.to_date(time_col) if time_col else F.lit(None).cast("date")
    with Stages(spark, "quarantine") as stages:
        bad = stages.save(bad.distinct().withColumn("bad_day", day), "bad")
        days = [r[0] for r in bad.select("bad_day").distinct().collect()]
        if not days:
            return
        if exists(spark, path):
            same_days = F.col("bad_day").isin([d for d in days if d]) | (F.col("bad_day").isNull() & F.lit(None in days))
            bad = bad.subtract(spark.read.schema(bad.schema).parquet(path).filter(same_days).select(bad.columns))
        (bad.withColumn("quarantined_at", F.current_timestamp()).hint("rebalance", F.col("bad_day"))
         .write.mode("append").partitionBy("bad_day").parquet(path))


def _one_per_record(rows: DataFrame) -> DataFrame:
    """One row per record id.

    The rows are shuffled before copies are sought: a task then sorts a share of the rows as large
    as Spark's shuffle settings make it, and not all that it read from a file.
    """
    return rows.repartition("record_id").dropDuplicates(["record_id"])


def prepare_voice(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Voice rows split into good (one per record, with ``load_day``) and bad rows."""
    v = blanks_as_null(raw)
    rules = {
        "no_record_id": F.col("record_id").isNull(),
        "no_event_date": F.col("event_date").isNull(),
        "bad_rec_type": ~F.coalesce(F.col("rec_type").isin(*VOICE_TYPES), F.lit(False)),
        "negative_duration": F.coalesce(F.col("mcz_duration") < 0, F.lit(False)) | F.coalesce(F.col("az_duration") < 0,
                                                                                            F.lit(False)),
    }
    good, bad = split_bad(v, rules)
    good = _one_per_record(good).withColumn("load_day", F.to_date("event_date"))
    return good, bad


def _prepare_feed(raw: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    v = blanks_as_null(raw)
    rules = {f"no_{ts}": F.col(ts).isNull(), "no_lac": F.col("lac").isNull(), "no_cellid": F.col("cellid").isNull(),
             "no_record_id": F.col("record_id").isNull()}
    good, bad = split_bad(v, rules)
    return _one_per_record(good).withColumn("load_day", F.to_date(ts)), bad


def prepare_vlr(raw: DataFrame):
    return _prepare_feed(raw, "date_occurrence")


def prepare_sessions(raw: DataFrame):
    return _prepare_feed(raw, "open_time")


def prepare_zero_calls(raw: DataFrame):
    v = blanks_as_null(raw)
    good, bad = split_bad(v, {"no_call_start_time": F.col("call_start_time").isNull()})
    return good.distinct().withColumn("load_day", F.to_date("call_start_time")), bad


def ingest(good: DataFrame, bad: DataFrame, target: str, quarantine: str | None, key: list[str], time_col: str,
           number_col: str | None = None) -> int:
    _quarantine(bad, quarantine, time_col)
    return append_new(good, target, key, number_col=number_col)


def ingest_voice_cdr(spark: SparkSession, source: str, target: str, quarantine: str | None) -> int:
    """Voice records are stored for lookups by subscriber number; ``stored_calls`` reads them."""
    good, bad = prepare_voice(read_declared(spark, source, VOICE_SCHEMA))
    return ingest(good, bad, target, quarantine, ["record_id"], "event_date", number_col="msisdn")


def stored_calls(spark: SparkSession, table: str, msisdn: str, start, end) -> DataFrame:
    """One subscriber's records between two inclusive times, from the table that ``ingest_voice_cdr`` keeps."""
    rows = spark.read.schema(_schema(*((f.name, f.dataType) for f in VOICE_SCHEMA), ("load_day", T.DateType()))).parquet(table)
    return scan_window(rows, "event_date", start, end, "both", "load_day", start.date(), end.date()).filter(F.col("msisdn") == msisdn).drop("load_day")


def ingest_vlr_records(spark: SparkSession, source: str, target: str, quarantine: str | None) -> int:
    good, bad = prepare_vlr(read_declared(spark, source, VLR_SCHEMA))
    return ingest(good, bad, target, quarantine, ["record_id"], "date_occurrence")


def ingest_data_sessions(spark: SparkSession, source: str, target: str, quarantine: str | None) -> int:
    good, bad = prepare_sessions(read_declared(spark, source, SESSION_SCHEMA))
    return ingest(good, bad, target, quarantine, ["record_id"], "open_time")


def ingest_zero_calls(spark: SparkSession, source: str, target: str, quarantine: str | None) -> int:
    """Zero-call rows have no id: a row is new when no stored row of its day equals it
    in every column (NULL matching NULL)."""
    good, bad = prepare_zero_calls(read_declared(spark, source, ZERO_CALL_SCHEMA))
    _quarantine(bad, quarantine, "call_start_time")
    return append_new(good, target, ZERO_CALL_SCHEMA.names)


def coordinate_ok(text: Column, limit: float) -> Column:
    t = F.trim(text)
    v = t.try_cast("double")
    return t.rlike(DECIMAL_LITERAL) & (F.abs(v) <= F.lit(limit))


def prepare_complaints(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complaints with parsed coordinates, one per inquiry (later registration wins,
    then greater lat, then lon), and the rows whose coordinates are unusable."""
    rules = {"bad_latitude": ~F.coalesce(coordinate_ok(F.col("latitude"), 90.0), F.lit(False)),
             "bad_longitude": ~F.coalesce(coordinate_ok(F.col("longitude"), 180.0), F.lit(False)),
             "no_inquiry_id": F.col("inquiry_id").isNull()}
    good, bad = split_bad(raw, rules)
    good = good.select("inquiry_id", "site_id", F.trim("latitude").cast("double").alias("lat"),
                       F.trim("longitude").cast("double").alias("lon"), "registration_date")
    return latest_complaints(good), bad


def latest_complaints(rows: DataFrame) -> DataFrame:
    key = F.struct("registration_date", "lat", "lon", "site_id")
    best = rows.groupBy("inquiry_id").agg(F.max_by(F.struct("site_id", "lat", "lon", "registration_date"), key).alias("b"))
    return best.select("inquiry_id", "b.site_id", "b.lat", "b.lon", "b.registration_date")


def ingest_complaints(spark: SparkSession, source: str, target: str, quarantine: str | None) -> int:
    """Upsert complaints into the stored table by inquiry id (the newer registration wins).

    The merged table is stored as the next version of ``target``, so a job that is interrupted
    leaves the present one in force; ``read_latest`` reads it.
    """
    good, bad = prepare_complaints(read_declared(spark, source, COMPLAINT_SCHEMA))
    _quarantine(bad, quarantine, "registration_date")
    write_version(latest_complaints(read_latest(spark, target, STORED_COMPLAINT_SCHEMA).unionByName(good)), target)
    return read_latest(spark, target, STORED_COMPLAINT_SCHEMA).count()
