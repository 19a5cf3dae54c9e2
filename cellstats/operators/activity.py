"""Three-hourly per-cell activity reports.

Each feed (location updates, data sessions, voice records) is cut into report
slots, each subscriber's latest record in a slot is found, and subscribers are
counted per cell.  The combined report has one row per slot and cell with the
counts of all three feeds, the handset mix and the cell's site fields.

All slots of the input are handled in one job: ``report_time`` is part of every
grouping key.  "Latest record" is a max aggregate over a struct, which Spark
combines map-side, so a subscriber with a huge number of records in one slot never
lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.functions.columns import BUCKET_COLUMNS, device_bucket, ntz, slot_end, tac_of
from cellstats.sources.tables import time_filter

# Name of the branch written into every report row.
DEFAULT_BRANCH = "СтФ"

REPORT_COLUMNS = [
    "report_time", "branch", "site_id", "lac", "cellid", "bs_type", "latitude", "longitude",
    "vlr_count", "data_count", "voice_count", "old_subs_count",
    "phones", "smartphones", "modems", "routers", "tablets", "data_cards", "network_devices", "laptops", "others",
]


@dataclass(frozen=True)
class Slots:
    """Tumbling report slots of ``hours`` aligned to ``origin_seconds`` past midnight, labelled by their end."""

    hours: int = 3
    origin_seconds: int = 0

    def label(self, ts: Column) -> Column:
        return slot_end(ts, self.hours, self.origin_seconds)

    def restrict(self, df: DataFrame, ts: str) -> DataFrame:
        return df.filter(F.col(ts).isNotNull())


@dataclass(frozen=True)
class FixedSlot:
    """A single window ``[start, end)`` labelled ``end``, whatever its alignment."""

    start: _dt.datetime
    end: _dt.datetime

    def label(self, ts: Column) -> Column:
        return F.when(time_filter(ts, self.start, self.end), ntz(self.end))

    def restrict(self, df: DataFrame, ts: str) -> DataFrame:
        return df.filter(time_filter(F.col(ts), self.start, self.end))


def last_closed_slot(as_of: _dt.datetime, hours: int = 3, delay_hours: int = 1) -> FixedSlot:
    """The slot that closed ``delay_hours`` before the hour of ``as_of``."""
    h = as_of.replace(minute=0, second=0, microsecond=0)
    end = h - _dt.timedelta(hours=delay_hours)
    return FixedSlot(end - _dt.timedelta(hours=hours), end)


def assign_slots(df: DataFrame, ts: str, slots=Slots(), out: str = "report_time") -> DataFrame:
    """Add the end of each row's report slot; a NULL time gives a NULL slot."""
    return df.withColumn(out, slots.label(F.col(ts)))


def feed_slots(vlr: DataFrame, sessions: DataFrame, voice: DataFrame, slots=Slots()) -> DataFrame:
    """Every record of the three feeds with its feed name, time and slot end."""
    parts = [
        vlr.select(F.lit("location").alias("feed"), "record_id", F.col("date_occurrence").alias("event_time")),
        sessions.select(F.lit("data").alias("feed"), "record_id", F.col("open_time").alias("event_time")),
        voice.select(F.lit("voice").alias("feed"), "record_id", F.col("event_date").alias("event_time")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.withColumn("report_time", slots.label(F.col("event_time")))


def latest_per_subscriber(vlr: DataFrame, slots=Slots(), keep_ties: bool = False) -> DataFrame:
    """Each subscriber's last location record in every slot.

    Latest means the greatest ``date_occurrence``, then the greatest ``record_id``;
    a NULL ``msisdn`` is one group.  Redelivered copies are identical, so they cannot
    change the pick.  With ``keep_ties`` every distinct record at the subscriber's
    latest second is kept instead of one.
    """
    rows = slots.restrict(vlr, "date_occurrence")
    label = slots.label(F.col("date_occurrence")).alias("report_time")
    if keep_ties:
        cand = rows.select(label, "msisdn", "record_id", "date_occurrence", "imei", "lac", "cellid")
        last = cand.groupBy("report_time", "msisdn").agg(F.max("date_occurrence").alias("_t")).withColumnRenamed(
            "msisdn", "_m").withColumnRenamed("report_time", "_r")
        cond = ((cand["report_time"] == last["_r"]) & cand["msisdn"].eqNullSafe(last["_m"])
                & (cand["date_occurrence"] == last["_t"]))
        return cand.join(last, cond, "left_semi").dropDuplicates(["report_time", "msisdn", "record_id"])
    rows = rows.select(label, "msisdn", F.struct("date_occurrence", "record_id", "imei", "lac", "cellid").alias("r"))
    latest = rows.groupBy("report_time", "msisdn").agg(F.max("r").alias("r"))
    return latest.select("report_time", "msisdn", "r.record_id", "r.date_occurrence", "r.imei", "r.lac", "r.cellid")


def _device_types(handsets: DataFrame) -> DataFrame:
    return handsets.select("tac", F.col("device_type"))


def classify_devices(vlr: DataFrame, handsets: DataFrame) -> DataFrame:
    """One row per location record with its handset's device bucket."""
    recs = vlr.select("record_id", "imei").dropDuplicates(["record_id"])
    recs = recs.withColumn("tac", tac_of(F.col("imei")))
    joined = recs.join(_device_types(handsets), on="tac", how="left")
    return joined.select("record_id", "imei", "tac", device_bucket(F.col("device_type")).alias("device_class"))


def location_report(vlr: DataFrame, handsets: DataFrame, slots=Slots()) -> DataFrame:
    """Per slot and cell: subscribers last seen there, split into nine device buckets.

    ``vlr_count`` counts records with a subscriber; the buckets count all records,
    the NULL-subscriber group included, so they sum to the row's record count.
    """
    latest = latest_per_subscriber(vlr, slots).withColumn("tac", tac_of(F.col("imei")))
    typed = latest.join(_device_types(handsets), on="tac", how="left")
    typed = typed.withColumn("bucket", device_bucket(F.col("device_type")))
    aggs = [F.count("msisdn").alias("vlr_count")]
    aggs += [F.count_if(F.col("bucket") == b).cast("bigint").alias(b) for b in BUCKET_COLUMNS]
    out = typed.groupBy("report_time", "lac", "cellid").agg(*aggs)
    return out.select("report_time", "lac", "cellid", "vlr_count",
                      F.lit(0).cast("bigint").alias("old_subs_count"), *BUCKET_COLUMNS)


def data_report(sessions: DataFrame, slots=Slots()) -> DataFrame:
    """Per slot and cell: subscribers whose latest data session in the slot opened there.

    A subscriber with sessions in two cells at its latest second counts in both.
    The candidate rows are first reduced to distinct (slot, subscriber, second, cell)
    with a map-side combine, which bounds every subscriber's window partition by the
    seconds of one slot times its cells.
    """
    rows = slots.restrict(sessions, "open_time").filter(F.col("msisdn").isNotNull())
    cand = rows.select(slots.label(F.col("open_time")).alias("report_time"), "msisdn", "open_time",
                       "lac", "cellid").distinct()
    w = Window.partitionBy("report_time", "msisdn")
    latest = cand.withColumn("_last", F.max("open_time").over(w)).filter(F.col("open_time") == F.col("_last"))
    return latest.groupBy("report_time", "lac", "cellid").agg(F.count(F.lit(1)).alias("data_count"))


def voice_report(voice: DataFrame, slots=Slots()) -> DataFrame:
    """Per slot and cell: subscribers whose latest originating or terminating record was there.

    Only record types 1 and 2 are kept before the latest record is chosen, so a later
    record of another type does not hide an earlier call.
    """
    rows = slots.restrict(voice, "event_date").filter(F.col("rec_type").isin(1, 2))
    rows = rows.select(slots.label(F.col("event_date")).alias("report_time"), "msisdn",
                       F.struct("event_date", "record_id", "lac", "cellid").alias("r"))
    latest = rows.groupBy("report_time", "msisdn").agg(F.max("r").alias("r"))
    return (latest.groupBy("report_time", F.col("r.lac").alias("lac"), F.col("r.cellid").alias("cellid"))
            .agg(F.count("msisdn").alias("voice_count")))


def combine_reports(loc: DataFrame, dat: DataFrame, voi: DataFrame, cells: DataFrame,
                    branch: str = DEFAULT_BRANCH) -> DataFrame:
    """The 21-column report from the three feed reports and the cell table.

    A row exists for every slot and cell in the location or voice report, or in the
    data report when the cell is listed.  The three reports are unioned and summed
    in one aggregation instead of a key union and three joins.  Rows with a NULL key
    part get zero counts; site fields come from every listing of the cell.
    """
    listed = cells.select("lac", F.col("cell_id").alias("cellid")).distinct().withColumn("_listed", F.lit(True))
    dat_k = (dat.join(listed, on=["lac", "cellid"], how="left")
             .select("report_time", "lac", "cellid", "data_count",
                     F.coalesce(F.col("_listed"), F.lit(False)).alias("_key")))
    loc_k = loc.withColumn("_key", F.lit(True))
    voi_k = voi.withColumn("_key", F.lit(True))
    u = loc_k.unionByName(voi_k, allowMissingColumns=True).unionByName(dat_k, allowMissingColumns=True)
    count_cols = ["vlr_count", "data_count", "voice_count", "old_subs_count"] + BUCKET_COLUMNS
    agg = (u.groupBy("report_time", "lac", "cellid")
           .agg(F.max("_key").alias("_key"), *[F.sum(c).alias(c) for c in count_cols])
           .filter(F.col("_key")))
    null_key = F.col("lac").isNull() | F.col("cellid").isNull()
    agg = agg.select("report_time", "lac", "cellid",
                     *[F.when(null_key, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                       for c in count_cols])
    sites = cells.select("site_id", "lac", F.col("cell_id").alias("cellid"), "bs_type", "latitude", "longitude")
    joined = agg.join(sites, on=["lac", "cellid"], how="left")
    return joined.select(
        "report_time", F.lit(branch).alias("branch"), "site_id", "lac", "cellid", "bs_type", "latitude",
        "longitude", "vlr_count", "data_count", "voice_count", "old_subs_count", *BUCKET_COLUMNS)


def cell_activity_report(vlr: DataFrame, sessions: DataFrame, voice: DataFrame, handsets: DataFrame,
                         cells: DataFrame, slots=Slots(), branch: str = DEFAULT_BRANCH) -> DataFrame:
    """Three-hourly per-cell activity report over every slot of the inputs."""
    return combine_reports(location_report(vlr, handsets, slots), data_report(sessions, slots),
                           voice_report(voice, slots), cells, branch)
