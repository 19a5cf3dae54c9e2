"""Partitioned Parquet tables: slot stores, time partitions, retention and cold archive.

Tables written here are plain Parquet folders partitioned by a period column.  The
writer marks the folder it creates with a ``_cellstats_table`` file; the jobs that
remove partitions (slot replacement, retention, archiving) only touch partition
folders of a marked table, so they never delete anything this library did not
write.  Rewrites use Spark's dynamic partition overwrite, which replaces only the
partitions present in the new rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
import urllib.parse
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cellstats.functions.columns import add_seconds, floor_time, ntz

log = logging.getLogger(__name__)

MARKER = "_cellstats_table"

# --- file system access (Hadoop FileSystem of the session) --------------------------------


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mark_table(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path.rstrip("/") + "/" + MARKER)
    if not fs.exists(p):
        fs.create(p, True).close()


def _require_marked(spark: SparkSession, path: str) -> None:
    if not exists(spark, path.rstrip("/") + "/" + MARKER):
        raise PermissionError(f"{path} was not written by cellstats; refusing to remove its partitions")


def list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Partition value text -> folder path, for ``column=value`` folders under ``path``."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return {}
    out = {}
    prefix = column + "="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out[urllib.parse.unquote(name[len(prefix):])] = st.getPath().toString()
    return out


def remove_partition(spark: SparkSession, table: str, folder: str) -> bool:
    """Delete one partition folder of a marked table, at any level; returns whether it went."""
    _require_marked(spark, table)
    p, fs = _path(spark, folder)
    root = _path(spark, table)[0].toUri().getPath().rstrip("/") + "/"
    path = p.toUri().getPath().rstrip("/")
    if not path.startswith(root) or not all("=" in level for level in path[len(root):].split("/")):
        raise ValueError(f"{folder} is not a partition of {table}")
    return bool(fs.delete(p, True))


def remove_files(spark: SparkSession, table: str, files: list[str]) -> int:
    """Delete the listed data files of a marked table; returns how many went."""
    _require_marked(spark, table)
    root = _path(spark, table)[0].toUri().getPath().rstrip("/") + "/"
    n = 0
    for f in files:
        p, fs = _path(spark, f)
        if not p.toUri().getPath().startswith(root):
            raise ValueError(f"{f} is not inside {table}")
        if fs.delete(p, False):
            n += 1
    return n


def partition_value_text(value) -> str:
    """How Spark names a partition value in a folder (before escaping)."""
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d")
    return str(value)


def write_partitions(df: DataFrame, path: str, column: str, compression: str | None = None) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds."""
    w = (df.hint("rebalance", F.col(column)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column))
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)
    mark_table(df.sparkSession, path)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared schema (partition column included)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- slot stores --------------------------------------------------------------------------


def replace_slots(df: DataFrame, path: str, slots=None, slot_col: str = "report_time") -> DataFrame:
    """Write the rows of ``df`` for the listed slots, replacing what those slots held.

    ``slots`` is a list of slot values or a one-column DataFrame of them (``None``:
    the slots present in ``df``).  A listed slot without new rows is deleted; slots
    not listed are left alone, and rows of ``df`` outside the list are not written.
    The store itself is never scanned: the new rows are persisted once, counted per
    slot, and written with dynamic partition overwrite.  Returns one row per listed
    slot with the number of rows written.  ``df`` must not be read from ``path``.
    """
    spark = df.sparkSession
    field = df.schema[slot_col]
    if slots is None:
        slot_df, rows = None, df
    else:
        if isinstance(slots, DataFrame):
            slot_df = slots.select(F.col(slots.columns[0]).cast(field.dataType).alias(slot_col)).distinct()
        else:
            slot_df = spark.createDataFrame([(s,) for s in slots], T.StructType([T.StructField(slot_col, field.dataType)]))
        rows = df.join(F.broadcast(slot_df), on=slot_col, how="left_semi")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {partition_value_text(r[0]): (r[0], int(r[1])) for r in rows.groupBy(slot_col).count().collect()}
        if written:
            write_partitions(rows, path, slot_col)
    finally:
        rows.unpersist()
    listed = list(written.values()) if slot_df is None else [(r[0], 0) for r in slot_df.collect()]
    folders = list_partitions(spark, path, slot_col)
    summary = []
    for s, _ in listed:
        key = partition_value_text(s)
        if key not in written and key in folders:
            remove_partition(spark, path, folders[key])
        summary.append((s, written.get(key, (s, 0))[1]))
    schema = T.StructType([T.StructField(slot_col, field.dataType), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(summary, schema)


# --- small tables replaced whole ----------------------------------------------------------


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    return {int(k): f for k, f in list_partitions(spark, path, "version").items()}


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest finished version of a table written by ``write_version`` (empty if none)."""
    done = {k: f for k, f in _versions(spark, path).items() if exists(spark, f"{f}/_SUCCESS")}
    return spark.read.schema(schema).parquet(done[max(done)]) if done else spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str) -> str:
    """Store ``df`` as the next version of the table and return its folder; ``df`` may be computed
    from the present version.  An interrupted write leaves the present version in force."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    folder = f"{path.rstrip('/')}/version={number}"
    df.write.parquet(folder)
    mark_table(df.sparkSession, path)
    return folder


# --- time partitions ----------------------------------------------------------------------

PERIOD_FORMATS = {"MONTH": "yyyyMM", "DAY": "yyyyMMdd", "HOUR": "yyyyMMdd_HH", "MINUTE": "yyyyMMdd_HH_mm"}


@dataclass(frozen=True)
class Policy:
    """Lifecycle policy of one time-partitioned table.

    ``period`` is MONTH, DAY, HOUR or MINUTE (``part_gran`` minutes); rows older than
    ``keep_days`` are dropped and rows older than ``move_after_days`` go to the cold
    location.  A ``None`` limit disables its rule.  ``boundary`` says which end of a
    period is compared with the limit: ``'start'`` (a period goes as soon as it starts
    before the limit, so rows up to one period younger go with it) or ``'end'`` (only
    periods that ended before the limit go).
    """

    period: str = "DAY"
    part_gran: int = 1
    keep_days: int | None = None
    move_after_days: int | None = None
    boundary: str = "start"


def period_start(ts: Column, policy: Policy) -> Column:
    """Start of the period holding ``ts``."""
    p = policy.period.upper()
    if p == "MONTH":
        return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")
    if p == "DAY":
        return floor_time(ts, 86400)
    if p == "HOUR":
        return floor_time(ts, 3600)
    if p == "MINUTE":
        if policy.part_gran <= 0:
            raise ValueError("part_gran must be a positive number of minutes")
        # N-minute periods start at multiples of N minutes past the hour.
        hour = floor_time(ts, 3600)
        mins = F.floor(F.minute(ts) / F.lit(policy.part_gran)) * F.lit(policy.part_gran)
        return add_seconds(hour, (mins * 60).cast("bigint"))
    raise ValueError(f"unknown period {policy.period}")


def period_label(ts: Column, policy: Policy) -> Column:
    return F.date_format(period_start(ts, policy), PERIOD_FORMATS[policy.period.upper()])


def label_to_start(label: str, policy: Policy) -> _dt.datetime:
    fmt = {"MONTH": "%Y%m", "DAY": "%Y%m%d", "HOUR": "%Y%m%d_%H", "MINUTE": "%Y%m%d_%H_%M"}[policy.period.upper()]
    return _dt.datetime.strptime(label, fmt)


def write_time_partitioned(df: DataFrame, path: str, ts: str, policy: Policy,
                           label_col: str = "period_label") -> None:
    """Lay a fact table out in one folder per period, labelled by the period start.

    New periods get new folders; a period present in ``df`` is rewritten whole and
    all other periods are left as they are.
    """
    write_partitions(df.withColumn(label_col, period_label(F.col(ts), policy)), path, label_col)


def _period_length(start: _dt.datetime, policy: Policy) -> _dt.timedelta:
    p = policy.period.upper()
    if p == "MONTH":
        nxt = _dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        return nxt - start
    return {"DAY": _dt.timedelta(days=1), "HOUR": _dt.timedelta(hours=1),
            "MINUTE": _dt.timedelta(minutes=policy.part_gran)}[p]


def _compared(start: Column, policy: Policy) -> Column:
    """The period bound the limits are compared with."""
    if policy.boundary == "start":
        return start
    p = policy.period.upper()
    if p == "MONTH":
        return F.add_months(start.cast("date"), 1).cast("timestamp_ntz")
    secs = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60 * policy.part_gran}[p]
    return add_seconds(start, secs)


def _action(start: Column, policy: Policy, as_of: _dt.datetime) -> Column:
    start = _compared(start, policy)
    drop = F.lit(False)
    move = F.lit(False)
    if policy.keep_days is not None:
        drop = start < ntz(as_of - _dt.timedelta(days=policy.keep_days))
    if policy.move_after_days is not None:
        move = start < ntz(as_of - _dt.timedelta(days=policy.move_after_days))
    return F.when(drop, F.lit("drop")).when(move, F.lit("archive")).otherwise(F.lit("keep"))


def period_action(ts: Column, policy: Policy, as_of: _dt.datetime) -> Column:
    """What the policy says of the period holding ``ts``: ``drop``, ``archive`` or ``keep``."""
    return _action(period_start(ts, policy), policy, as_of)


def lifecycle_plan(df: DataFrame, ts: str, policy: Policy, as_of: _dt.datetime) -> DataFrame:
    """One row per period holding rows: its start, row count and action.

    ``drop`` when the period starts before ``as_of - keep_days``, else ``archive``
    when it starts before ``as_of - move_after_days``, else ``keep``.
    """
    periods = (df.filter(F.col(ts).isNotNull())
               .groupBy(period_start(F.col(ts), policy).alias("period_start")).agg(F.count(F.lit(1)).alias("rows")))
    return periods.select("period_start", "rows", _action(F.col("period_start"), policy, as_of).alias("action"))


def plan_partitions(spark: SparkSession, path: str, policy: Policy, as_of: _dt.datetime,
                    label_col: str = "period_label") -> list[tuple[str, _dt.datetime, str, str]]:
    """(label, period start, action, folder) for every period folder of a table."""
    out = []
    for label, folder in sorted(list_partitions(spark, path, label_col).items()):
        try:
            start = label_to_start(label, policy)
        except ValueError:
            continue  # the NULL-time folder and foreign folders have no period
        action = "keep"
        bound = start if policy.boundary == "start" else start + _period_length(start, policy)
        if policy.keep_days is not None and bound < as_of - _dt.timedelta(days=policy.keep_days):
            action = "drop"
        elif policy.move_after_days is not None and bound < as_of - _dt.timedelta(days=policy.move_after_days):
            action = "archive"
        out.append((label, start, action, folder))
    return out


OUTCOME_SCHEMA = T.StructType([
    T.StructField("period_label", T.StringType()), T.StructField("period_start", T.TimestampNTZType()),
    T.StructField("action", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("message", T.StringType()),
])


def apply_retention(spark: SparkSession, path: str, policy: Policy, as_of: _dt.datetime,
                    label_col: str = "period_label") -> DataFrame:
    """Remove the periods the policy marks ``drop``; a failed removal is logged and skipped."""
    out = []
    for label, start, action, folder in plan_partitions(spark, path, policy, as_of, label_col):
        if action != "drop":
            continue
        try:
            remove_partition(spark, path, folder)
            out.append((label, start, action, "DONE", None, None))
        except Exception as exc:  # keep going with the other periods
            log.warning("could not drop %s: %s", folder, exc)
            out.append((label, start, action, "FAILED", None, str(exc)))
    return spark.createDataFrame(out, OUTCOME_SCHEMA)


def apply_retention_to_table(spark: SparkSession, table: str, policy: Policy, as_of: _dt.datetime,
                             label_col: str = "period_label") -> DataFrame:
    """Retention for a partitioned table of the session catalog: the periods the policy
    marks ``drop`` go with ``ALTER TABLE ... DROP PARTITION``, so the catalog removes
    their data; a failed drop is logged and skipped."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        label = urllib.parse.unquote(spec.get(label_col, ""))
        try:
            start = label_to_start(label, policy)
        except ValueError:
            continue
        bound = start if policy.boundary == "start" else start + _period_length(start, policy)
        if policy.keep_days is None or not bound < as_of - _dt.timedelta(days=policy.keep_days):
            continue
        try:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({label_col} = '{label}')")
            out.append((label, start, "drop", "DONE", None, None))
        except Exception as exc:
            log.warning("could not drop %s of %s: %s", label, table, exc)
            out.append((label, start, "drop", "FAILED", None, str(exc)))
    return spark.createDataFrame(out, OUTCOME_SCHEMA)


def _write_note(spark: SparkSession, path: str, lines: list[str]) -> None:
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray("\n".join(lines), "utf-8"))
    out.close()


def _read_note(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def archive_cold(spark: SparkSession, hot: str, cold: str, policy: Policy, as_of: _dt.datetime,
                 schema: T.StructType, label_col: str = "period_label", compression: str = "zstd",
                 parallel: int = 8) -> DataFrame:
    """Move ``archive`` periods from the hot table to the compressed cold table.

    For each period the job lists the hot files, copies exactly those files' rows,
    compares the row counts and only then removes the copied files, so rows that land in
    the hot period meanwhile stay.  Notes in the cold period say how far its move came:
    ``_copied`` follows the list of copied files once the counts match, ``_moved`` their
    removal.  The next run copies a period without the first note again, finishes the
    removal of one without the second, and skips the rest as already cold.
    """
    cold_parts = list_partitions(spark, cold, label_col)
    data_schema = T.StructType([f for f in schema.fields if f.name != label_col])

    def move(label, start, action, folder):
        target = f"{cold.rstrip('/')}/{label_col}={urllib.parse.quote(label)}"
        try:
            copied = label in cold_parts and exists(spark, f"{target}/_copied")
            if action != "archive" and not copied:
                return None
            if copied and exists(spark, f"{target}/_moved"):
                return label, start, action, "SKIPPED", None, "already cold"
            if copied:
                n = spark.read.schema(data_schema).parquet(target).count()
            else:
                part = spark.read.schema(data_schema).parquet(folder)
                files = part.inputFiles()
                rows = spark.read.schema(data_schema).parquet(*files) if files else part.limit(0)
                n = rows.count()
                rows.hint("rebalance").write.mode("overwrite").option("compression", compression).parquet(target)
                n_cold = spark.read.schema(data_schema).parquet(target).count()
                if n_cold != n:
                    raise RuntimeError(f"copied {n_cold} rows of {n}")
                _write_note(spark, f"{target}/_files", list(files))
                _write_note(spark, f"{target}/_copied", [])
            remove_files(spark, hot, _read_note(spark, f"{target}/_files"))
            _write_note(spark, f"{target}/_moved", [])
            p, fs = _path(spark, folder)
            if len(fs.listStatus(p)) == 0:
                fs.delete(p, False)
            return label, start, action, "DONE", n, None
        except Exception as exc:
            log.warning("could not archive %s: %s", folder, exc)
            return label, start, action, "FAILED", None, str(exc)

    # Periods are independent, so several are moved at a time.
    mark_table(spark, cold)
    with ThreadPoolExecutor(parallel) as pool:
        done = list(pool.map(lambda period: move(*period), plan_partitions(spark, hot, policy, as_of, label_col)))
    return spark.createDataFrame([r for r in done if r], OUTCOME_SCHEMA)


def period_inventory(spark: SparkSession, locations: dict[str, str], schema: T.StructType, policy: Policy,
                     label_col: str = "period_label") -> DataFrame:
    """Rows per period start in each named location (``hot``, ``cold``, ...)."""
    parts = []
    for name, path in locations.items():
        df = read_store(spark, path, schema).filter(F.col(label_col).isNotNull())
        fmt = PERIOD_FORMATS[policy.period.upper()]
        parts.append(df.groupBy(F.to_timestamp_ntz(F.col(label_col), F.lit(fmt)).alias("period_start"))
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("location", F.lit(name)))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select("period_start", "location", "rows")


# --- monthly archive ----------------------------------------------------------------------


def publish_month(stats: DataFrame, path: str, month: _dt.date, month_col: str = "mmonth") -> int:
    """Replace one month of the archive with that month's rows of ``stats``.

    Other months are left alone; a month without rows is removed.  Returns the rows written.
    """
    spark = stats.sparkSession
    rows, written = stats.filter(F.col(month_col) == F.lit(month)), Observation()
    write_partitions(rows.observe(written, F.count(F.lit(1)).alias("rows")), path, month_col)  # counted while it is written
    folder = list_partitions(spark, path, month_col).get(partition_value_text(month))
    if written.get["rows"]:
        return spark.read.parquet(folder).count()
    if folder:
        remove_partition(spark, path, folder)
    return 0


# --- task log -----------------------------------------------------------------------------

TASK_LOG_SCHEMA = T.StructType([
    T.StructField("report_time", T.TimestampNTZType()), T.StructField("report_name", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("flag", T.LongType()), T.StructField("stop_time", T.TimestampNTZType()),
    T.StructField("comments", T.StringType()),
])

FEED_FLAGS = {"data": 1, "location": 10, "voice": 100}


def completion_rows(slots: DataFrame, feeds=("data", "location", "voice"), report_name: str = "cell_activity",
                    status: str = "DONE", now: _dt.datetime | None = None) -> DataFrame:
    """One log row per slot and feed recording a finished load."""
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(FEED_FLAGS.get(f)).cast("bigint").alias("flag"))
                                for f in feeds]))
    s = slots.select(F.col(slots.columns[0]).cast("timestamp_ntz").alias("report_time")).distinct()
    s = s.select("report_time", pairs.alias("p"))
    return s.select("report_time", F.lit(report_name).alias("report_name"), "p.feed", F.lit(status).alias("status"),
                    "p.flag", ntz(now).alias("stop_time"), F.lit(None).cast("string").alias("comments"))


def append_log(rows: DataFrame, path: str) -> None:
    rows.select([f.name for f in TASK_LOG_SCHEMA.fields]).write.mode("append").parquet(path)

