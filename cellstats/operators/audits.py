"""Data-quality audits of the feeds and dimensions, and dashboard estimates.

Each audit is one scan of its inputs and one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import seconds_between, slot_end, tac_of
from cellstats.operators.outages import ALARM, alarm_intervals, with_alarm_flag


def _listed_cells(cells: DataFrame) -> DataFrame:
    return cells.select("lac", F.col("cell_id").alias("cell")).distinct().withColumn("_listed", F.lit(True))


def unknown_cell_audit(vlr: DataFrame, sessions: DataFrame, voice: DataFrame, zero_calls: DataFrame,
                       cells: DataFrame) -> DataFrame:
    """Per feed: rows, rows with a NULL cell part, rows whose cell is not listed, and
    the number of distinct unlisted cells.  Redelivered rows count once."""
    feeds = [
        vlr.select("record_id", "lac", F.col("cellid").alias("cell")).dropDuplicates(["record_id"])
        .select(F.lit("location").alias("feed"), "lac", "cell"),
        sessions.select("record_id", "lac", F.col("cellid").alias("cell")).dropDuplicates(["record_id"])
        .select(F.lit("data").alias("feed"), "lac", "cell"),
        voice.select("record_id", "lac", F.col("cellid").alias("cell")).dropDuplicates(["record_id"])
        .select(F.lit("voice").alias("feed"), "lac", "cell"),
        zero_calls.distinct().select(F.lit("zero").alias("feed"), F.col("a_lac").alias("lac"),
                                     F.col("cell_id").alias("cell")),
    ]
    u = feeds[0]
    for f in feeds[1:]:
        u = u.unionByName(f)
    j = u.join(_listed_cells(cells), ["lac", "cell"], "left")
    null_cell = F.col("lac").isNull() | F.col("cell").isNull()
    unknown = ~null_cell & F.col("_listed").isNull()
    return j.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(null_cell).alias("null_cell_rows"),
        F.count_if(unknown).alias("unknown_cell_rows"),
        F.count_distinct(F.when(unknown, F.struct("lac", "cell"))).alias("unknown_cells"))


def unknown_tac_audit(vlr: DataFrame, handsets: DataFrame) -> DataFrame:
    """Type allocation codes seen in the location feed but missing from the handset table."""
    recs = vlr.select("record_id", "imei", "msisdn").dropDuplicates(["record_id"]).filter(F.col("imei").isNotNull())
    recs = recs.withColumn("tac", tac_of(F.col("imei")))
    unknown = recs.join(handsets.select("tac").distinct(), "tac", "left_anti")
    return unknown.groupBy("tac").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_distinct("msisdn").alias("subscribers"))


def cell_key_audit(cells: DataFrame) -> DataFrame:
    """Cells ``(lac, cell_id)`` listed more than once, with their distinct sites and
    whether the listings differ in any column."""
    row = F.struct(*[F.col(c) for c in cells.columns])
    return (cells.groupBy("lac", "cell_id")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("site_id").alias("sites"),
                 (F.count_distinct(row) > 1).alias("differing"))
            .filter(F.col("listings") >= 2))


def alarm_call_impact(calls: DataFrame, cells: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per site and day of call start: calls served and calls during an alarm on the site.

    A call belongs to every distinct site listing its cell.
    """
    sites = cells.select(F.col("lac").alias("thelac"), F.col("cell_id").alias("cellid"), "site_id").distinct()
    cs = calls.select("record_id", "thelac", "cellid", "start", "end").join(sites, ["thelac", "cellid"], "inner")
    cs = with_alarm_flag(cs, alarm_intervals(alarms), ["site_id"])
    flag = F.col("alarms") == ALARM
    out = cs.groupBy("site_id", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(flag).alias("alarm_calls"))
    return out.withColumn("alarm_share", F.col("alarm_calls").cast("double") / F.col("calls").cast("double"))


def approx_cell_subscribers(vlr: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct subscribers per day and cell.

    Empty text is a number of its own, which sketches would leave out.  Every group is one HyperLogLog sketch of ``2**precision`` registers, merged map-side, so a
    busy cell costs one small state per task and repeated rows cannot change it.  The relative
    error is about ``0.83 / sqrt(2**precision)``; small groups come out exact.
    """
    rows = vlr.filter(F.col("msisdn").isNotNull() & F.col("date_occurrence").isNotNull())
    return rows.groupBy(F.to_date("date_occurrence").alias("day"), "lac", "cellid").agg(
        (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("msisdn", precision)), F.lit(0)) + F.max((F.col("msisdn") == "").cast("int")))
        .cast("double").alias("subscribers_est"))


def late_row_audit(feeds: dict[str, tuple[DataFrame, str, DataFrame]], log: DataFrame, hours: int = 3,
                   report_name: str = "cell_activity") -> DataFrame:
    """Per feed and slot with late rows: how many records, how many late, and by how long at most.

    ``feeds`` gives each feed's records, time column and load times (one row per delivery).
    A record is late when its first delivery was loaded after the slot's last ``DONE`` load of
    that feed was logged.  Records without a load time count in ``unknown_rows``, not as late.
    Slots with late rows are the ones to recompute.
    """
    built = (log.filter((F.col("report_name") == report_name) & (F.col("status") == "DONE"))
             .groupBy("report_time", "feed").agg(F.max("stop_time").alias("built_at")))
    parts = []
    for feed, (records, ts, loads) in feeds.items():
        records = records.select("record_id", F.col(ts).alias("at")).filter(F.col("at").isNotNull())
        rows = (records.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
                .unionByName(loads.select("record_id", "loaded_at"), allowMissingColumns=True)
                .groupBy("record_id").agg(F.min("at").alias("at"), F.min("loaded_at").alias("loaded_at")))
        parts.append(rows.filter(F.col("at").isNotNull())
                     .select(F.lit(feed).alias("feed"), slot_end(F.col("at"), hours).alias("report_time"), "loaded_at"))
    late = F.col("loaded_at") > F.col("built_at")
    delay = F.when(late, seconds_between(F.col("built_at"), F.col("loaded_at")))
    return (reduce(DataFrame.unionByName, parts).join(built, ["report_time", "feed"])
            .groupBy("feed", "report_time").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                F.count_if(F.col("loaded_at").isNull()).alias("unknown_rows"), F.max(delay).alias("max_delay_seconds"))
            .filter(F.col("late_rows") > 0))
