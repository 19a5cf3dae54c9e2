"""Ready-made jobs over a data set folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet data set per table (``voice_cdr.parquet``, ...).  These
are the entry points a scheduler calls; parameters that the operators take (time
ranges, ``as_of`` dates, policies) are fixed here to the values a regular run uses.
Jobs that write (stores, logs, archives) put their tables in a fresh folder under
the cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstats.operators import activity as act
from cellstats.operators import history as hist
from cellstats.operators import monthly as mon
from cellstats.operators import slots as slot_ops
from cellstats.operators import stations
from cellstats.plans import reports
from cellstats.plans.storage import TASK_LOG_SCHEMA, read_latest, read_store
from cellstats.session import Stages, materialize, work_location
from cellstats.sources.tables import Tables

# --- cell activity ------------------------------------------------------------------------

LATEST_SLOT_AS_OF = _dt.datetime(2026, 4, 15, 11, 30)
BACKFILL_START = _dt.datetime(2026, 3, 1)
BACKFILL_END = _dt.datetime(2026, 6, 1)


def assign_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the three feeds with its feed name, time and the end of its three-hour slot."""
    t = Tables(spark, root)
    return act.feed_slots(t.vlr_records, t.data_sessions, t.voice_cdr)


def latest_per_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's last location record in every three-hour slot."""
    return act.latest_per_subscriber(Tables(spark, root).vlr_records)


def classify_devices(spark: SparkSession, root: str) -> DataFrame:
    """Every location record's handset bucket from its type allocation code."""
    t = Tables(spark, root)
    return act.classify_devices(t.vlr_records, t.handsets)


def location_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and slot: subscribers last seen there, by device bucket."""
    t = Tables(spark, root)
    return act.location_report(t.vlr_records, t.handsets)


def data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and slot: subscribers whose latest data session opened there."""
    return act.data_report(Tables(spark, root).data_sessions)


def voice_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and slot: subscribers whose latest originating or terminating call was there."""
    return act.voice_report(Tables(spark, root).voice_cdr)


def cell_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Build every slot, store it partitioned by slot, log the loads, return the store."""
    t = Tables(spark, root)
    base = work_location(spark, "cell_activity_report")
    store, log_path = f"{base}/report", f"{base}/task_log"
    start, end = reports.feed_time_range(t.vlr_records, t.data_sessions, t.voice_cdr)
    reports.build_report(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites, store, log_path,
                         start, end)
    return reports.read_report(spark, store)


def cell_report_latest_slot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = work_location(spark, "cell_report_latest_slot")
    store, log_path = f"{base}/report", f"{base}/task_log"
    reports.build_latest_slot(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites,
                              LATEST_SLOT_AS_OF, store, log_path)
    return reports.read_report(spark, store)


def slot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot load flags, merged into a stored slot status table that is returned."""
    t = Tables(spark, root)
    return reports.update_slot_status(t.task_log, work_location(spark, "slot_status"))


def report_holes(spark: SparkSession, root: str) -> DataFrame:
    """Slots of the span that lack a loaded feed, with the feeds each lacks."""
    return slot_ops.report_holes(Tables(spark, root).task_log, BACKFILL_START, BACKFILL_END, 3)


def cell_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the slots with missing feeds into a store seeded with nothing, logging each rebuild."""
    t = Tables(spark, root)
    base = work_location(spark, "cell_report_backfill")
    store, log_path = f"{base}/report", f"{base}/task_log"
    t.task_log.select([f.name for f in TASK_LOG_SCHEMA.fields]).write.mode("overwrite").parquet(log_path)
    log = read_store(spark, log_path, TASK_LOG_SCHEMA)
    reports.backfill(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites, log,
                     BACKFILL_START, BACKFILL_END, store, log_path)
    return reports.read_report(spark, store)


# --- monthly call quality -----------------------------------------------------------------

MONTHLY_CLOSE_AS_OF = _dt.datetime(2026, 4, 5)
STATUS_START = _dt.datetime(2026, 3, 1)
STATUS_END = _dt.datetime(2026, 5, 31, 23, 59, 59)
STATUS_VALUE = "FAILED"


def monthly_call_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly successful, dropped and zero-duration calls per number and cell."""
    t = Tables(spark, root)
    return mon.monthly_call_stats(t.voice_cdr, t.clear_codes, t.zero_calls)


def cell_monthly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly call quality per cell: callers, call counts, drop rate."""
    return mon.cell_monthly_quality(monthly_call_stats(spark, root))


def subscriber_monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly call quality per number across its cells."""
    return mon.subscriber_monthly_profile(monthly_call_stats(spark, root))


def month_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per month and preparation field: days not marked Ok, and whether the month is ready."""
    return mon.month_readiness(Tables(spark, root).task_log)


def task_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per report name over the span: rows, rows not done, rows that failed."""
    return mon.status_summary(Tables(spark, root).task_log, STATUS_START, STATUS_END, STATUS_VALUE)


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Close the month before ``as_of``: publish it to the archive when its preparation is
    complete and write the updated day log; returns the archive's rows of that month."""
    from cellstats.plans.monthly_jobs import close_month
    t = Tables(spark, root)
    base = work_location(spark, "monthly_close")
    month = close_month(t.voice_cdr, t.clear_codes, t.zero_calls, t.task_log, MONTHLY_CLOSE_AS_OF,
                        f"{base}/archive", f"{base}/day_log")
    from cellstats.plans.monthly_jobs import read_archive
    return read_archive(spark, f"{base}/archive").filter(F.col("mmonth") == F.lit(month))


# --- call history -------------------------------------------------------------------------

HISTORY_START = _dt.datetime(2026, 3, 1)
HISTORY_END = _dt.datetime(2026, 5, 31, 23, 59, 59)


def _norm(t: Tables) -> DataFrame:
    return hist.normalize_cdr(t.voice_cdr)


def normalize_cdr(spark: SparkSession, root: str) -> DataFrame:
    """Raw voice records as calls: parties, identifiers, duration, cell, start and end by record type."""
    return _norm(Tables(spark, root)).select(hist.NORMALIZED_COLUMNS)


def drop_switch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Calls without the second switch's copy and without routing-prefix numbers."""
    return hist.drop_switch_duplicates(_norm(Tables(spark, root))).select(hist.NORMALIZED_COLUMNS)


def enrich_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls with clear-code text, serving site and handset model, and display defaults."""
    t = Tables(spark, root)
    calls = hist.drop_switch_duplicates(_norm(t))
    return hist.enrich_calls(calls, t.clear_codes, t.cell_sites, t.handsets).select(hist.ENRICHED_COLUMNS)


def flag_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Whether each call started or ended during an alarm on its site."""
    t = Tables(spark, root)
    return hist.flag_alarms(_norm(t), t.cell_sites, t.site_alarms)


def attach_site_problems(spark: SparkSession, root: str) -> DataFrame:
    """The serving site's known problem for each call."""
    t = Tables(spark, root)
    out = hist.attach_site_problems(_norm(t), t.cell_sites, t.problem_dict)
    return out.select("record_id", "problem_index", "problem_desc_short", "problem_desc")


def collapse_call_legs(spark: SparkSession, root: str) -> DataFrame:
    """One record per call start; extra legs and repeated failures removed."""
    t = Tables(spark, root)
    with Stages(spark, "collapse_call_legs") as stages:
        kept = hist.ordered_calls(t.voice_cdr, stages, hist.collapse_call_legs)
        return stages.save(kept.select("record_id", "subscriber", "rec_type", "start", "end", "duration"), "kept", keep=True)


def call_sequence_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous counterpart, idle gap and epoch seconds of every kept call."""
    t = Tables(spark, root)

    def steps(calls: DataFrame, **how) -> DataFrame:
        return hist.call_sequence_features(hist.collapse_call_legs(calls, **how), **how)

    with Stages(spark, "call_sequence_features") as stages:
        rows = hist.ordered_calls(t.voice_cdr, stages, steps)
        return stages.save(rows.select("record_id", "subscriber", "prev_b_num", "weight", "unix_time"), "features", keep=True)


def call_history(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, enriched call history of every subscriber over the span."""
    t = Tables(spark, root)
    return hist.call_history(t.voice_cdr, t.clear_codes, t.cell_sites, t.handsets, t.site_alarms, t.problem_dict,
                             HISTORY_START, HISTORY_END)


def busiest_subscriber(voice: DataFrame, start, end) -> str | None:
    """The subscriber with the most records in the range (lowest number on ties)."""
    from cellstats.sources.tables import scan_window
    r = (scan_window(voice, "event_date", start, end, closed="both").filter(F.col("msisdn").isNotNull())
         .groupBy("msisdn").count().orderBy(F.desc("count"), "msisdn").limit(1).collect())
    return r[0]["msisdn"] if r else None


def subscriber_call_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One subscriber's history between two inclusive times (here: the busiest one in April)."""
    t = Tables(spark, root)
    start, end = _dt.datetime(2026, 4, 1), _dt.datetime(2026, 4, 30, 23, 59, 59)
    who = busiest_subscriber(t.voice_cdr, start, end)
    return hist.call_history(t.voice_cdr, t.clear_codes, t.cell_sites, t.handsets, t.site_alarms, t.problem_dict,
                             start, end, msisdn=who)


def stored_call_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One subscriber's April history from the ingested voice table, of which only files with the number are read."""
    from cellstats.sources.ingest import ingest_voice_cdr as load, stored_calls
    t = Tables(spark, root)
    start, end = _dt.datetime(2026, 4, 1), _dt.datetime(2026, 4, 30, 23, 59, 59)
    base = work_location(spark, "stored_call_lookup")
    load(spark, f"{root}/voice_cdr.parquet", f"{base}/table", f"{base}/quarantine")
    who = busiest_subscriber(t.voice_cdr, start, end)
    return hist.call_history(stored_calls(spark, f"{base}/table", who, start, end), t.clear_codes, t.cell_sites, t.handsets, t.site_alarms,
                             t.problem_dict, start, end, msisdn=who)


def masked_call_history(spark: SparkSession, root: str) -> DataFrame:
    """The call history with every phone-number column masked for export."""
    from cellstats.operators.hygiene import mask_numbers
    return mask_numbers(call_history(spark, root), ["subscriber", "msisdn", "prev_b_num", "called_number", "number_c"])


def month_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish every month from the calls that had arrived by then, add the late calls, and return the figures that change."""
    from cellstats.plans import day_sums
    t = Tables(spark, root)
    base = work_location(spark, "month_corrections")
    return day_sums.publish_and_correct(t.voice_cdr, t.voice_loads, t.clear_codes, f"{base}/days", f"{base}/months")


def area_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated monthly subscribers of every location area, from stored summaries per cell and day."""
    from cellstats.plans import subscriber_summaries as summaries
    t = Tables(spark, root)
    store = work_location(spark, "area_subscribers") + "/summaries"
    summaries.store_days(t.vlr_records, t.data_sessions, store)
    return summaries.monthly_area_subscribers(summaries.read_summaries(spark, store))


# --- hygiene and audits -------------------------------------------------------------------

REVEAL_NUMBER = "76000001000"


def mask_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Voice party numbers masked in their last three characters, one service number revealed."""
    from cellstats.operators.hygiene import mask_numbers as mask
    v = Tables(spark, root).voice_cdr.select("record_id", "msisdn", "calling_number", "called_number")
    return mask(v.dropDuplicates(["record_id"]), ["msisdn", "calling_number", "called_number"], reveal=REVEAL_NUMBER)


def validate_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Flag complaint coordinates; rows with a bad value also go to a quarantine table."""
    from cellstats.operators.hygiene import invalid_rows, validate_numeric as validate
    c = Tables(spark, root).complaints.select("inquiry_id", "latitude", "longitude")
    flagged = validate(c, ["latitude", "longitude"]).withColumnsRenamed({"latitude_ok": "lat_ok",
                                                                         "longitude_ok": "lon_ok"})
    invalid_rows(flagged, ["lat_ok", "lon_ok"]).write.mode("overwrite").parquet(
        work_location(spark, "complaint_quarantine"))
    return flagged.select("inquiry_id", "lat_ok", "lon_ok")


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, empty and invalid values of text columns that should hold numbers."""
    from cellstats.operators.hygiene import numeric_column_profile as profile
    t = Tables(spark, root)
    return profile({"complaints": (t.complaints, ["latitude", "longitude"]),
                    "voice_cdr": (t.voice_cdr, ["cause_for_termination"])})


def unknown_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: records with a missing or unlisted cell."""
    from cellstats.operators.audits import unknown_cell_audit as audit
    t = Tables(spark, root)
    return audit(t.vlr_records, t.data_sessions, t.voice_cdr, t.zero_calls, t.cell_sites)


def unknown_tac_audit(spark: SparkSession, root: str) -> DataFrame:
    """Handset codes seen in the location feed but missing from the handset table."""
    from cellstats.operators.audits import unknown_tac_audit as audit
    t = Tables(spark, root)
    return audit(t.vlr_records, t.handsets)


def cell_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells listed more than once in the cell table."""
    from cellstats.operators.audits import cell_key_audit as audit
    return audit(Tables(spark, root).cell_sites)


def alarm_call_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day: calls served and calls during an alarm on the site."""
    from cellstats.operators.audits import alarm_call_impact as impact
    t = Tables(spark, root)
    return impact(_norm(t), t.cell_sites, t.site_alarms)


def approx_cell_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscribers per day and cell, for long-period dashboards."""
    from cellstats.operators.audits import approx_cell_subscribers as approx
    return approx(Tables(spark, root).vlr_records)


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and slot: records loaded after the slot's report was built."""
    from cellstats.operators.audits import late_row_audit as audit
    t = Tables(spark, root)
    return audit({"location": (t.vlr_records, "date_occurrence", t.vlr_loads),
                  "data": (t.data_sessions, "open_time", t.session_loads),
                  "voice": (t.voice_cdr, "event_date", t.voice_loads)}, t.task_log)


def masked_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly call statistics with numbers masked for export."""
    from cellstats.operators.hygiene import mask_numbers as mask
    return mask(monthly_call_stats(spark, root), ["msisdn"])


# --- complaint clustering -----------------------------------------------------------------

CLUSTER_AS_OF = _dt.datetime(2026, 6, 1)
WINDOW_START = _dt.datetime(2026, 5, 1)
WINDOW_END = _dt.datetime(2026, 6, 1)


def match_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint paired with the sectors whose coverage reaches it (as of the start of June)."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    return geo.match_sectors(t.complaints, t.cell_sites, CLUSTER_AS_OF)


def match_sectors_window(spark: SparkSession, root: str) -> DataFrame:
    """May's unassigned complaints paired with covering sectors (capped radius, full beam)."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    return geo.match_sectors_window(t.complaints, t.cell_sites, None, WINDOW_START, WINDOW_END)


def site_priority(spark: SparkSession, root: str) -> DataFrame:
    """The highest map-grid priority of each short-id site."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    return geo.site_priority(t.cell_sites, t.map_grid)


def site_scores(spark: SparkSession, root: str) -> DataFrame:
    """Complaint scores of every matched site, times its grid priority."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    return geo.site_scores(geo.match_sectors(t.complaints, t.cell_sites, CLUSTER_AS_OF),
                           geo.site_priority(t.cell_sites, t.map_grid))


def site_scores_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Window site scores as of the window end, one sector per site and complaint."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    m = geo.match_sectors_window(t.complaints, t.cell_sites, None, WINDOW_START, WINDOW_END)
    return geo.site_scores_as_of(m, None, WINDOW_END)


def assign_best_site(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint with its top-scoring covering site."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    m = geo.match_sectors(t.complaints, t.cell_sites, CLUSTER_AS_OF)
    return geo.assign_best_site(t.complaints, m, geo.site_scores(m, geo.site_priority(t.cell_sites, t.map_grid)))


def assign_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """May's complaints whose best score is above the 90th percentile of best scores."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    m = geo.match_sectors_window(t.complaints, t.cell_sites, None, WINDOW_START, WINDOW_END)
    scores = geo.site_scores_as_of(m, None, WINDOW_END)
    return geo.assign_hotspots(t.complaints, m, scores, None, WINDOW_START, WINDOW_END)


def approx_hotspot_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hotspot cut-off for May with the number of matched complaints."""
    from cellstats.operators import geo
    t = Tables(spark, root)
    m = geo.match_sectors_window(t.complaints, t.cell_sites, None, WINDOW_START, WINDOW_END)
    return geo.approx_threshold(m, geo.site_scores_as_of(m, None, WINDOW_END))


def top_complaint_sites(spark: SparkSession, root: str) -> DataFrame:
    """The twenty sites with the highest complaint scores."""
    from cellstats.operators import geo
    return geo.top_sites(site_scores(spark, root), 20)


def complaint_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of complaint clusters; writes matches, scores and assignments."""
    from cellstats.plans.clustering import rebuild_clusters
    t = Tables(spark, root)
    base = work_location(spark, "complaint_clustering")
    return rebuild_clusters(t.complaints, t.cell_sites, t.map_grid, CLUSTER_AS_OF, base)


def complaint_cluster_increment(spark: SparkSession, root: str) -> DataFrame:
    """One incremental clustering round over May, stored in an assignment table."""
    from cellstats.plans.clustering import cluster_round
    t = Tables(spark, root)
    base = work_location(spark, "complaint_cluster_increment")
    return cluster_round(t.complaints, t.cell_sites, f"{base}/assigned", WINDOW_START, WINDOW_END)


def complaint_cluster_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rounds from the start of March to the start of June, each excluding earlier assignments."""
    from cellstats.plans.clustering import cluster_rounds
    t = Tables(spark, root)
    base = work_location(spark, "complaint_cluster_rounds")
    return cluster_rounds(t.complaints, t.cell_sites, f"{base}/assigned", _dt.datetime(2026, 3, 1),
                          _dt.datetime(2026, 6, 1), _dt.timedelta(days=7))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Complaints that no sector covers, with the nearest base station and its distance."""
    from cellstats.operators.coverage import coverage_gaps as gaps
    t = Tables(spark, root)
    return gaps(t.complaints, match_sectors(spark, root), t.cell_sites)


# --- base stations ------------------------------------------------------------------------

def site_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Monthly outages, seconds down and availability of each base station."""
    return stations.site_downtime(Tables(spark, root).site_alarms)


def site_movement(spark: SparkSession, root: str) -> DataFrame:
    """Daily moves of subscribers between base stations."""
    t = Tables(spark, root)
    return stations.site_movement(t.vlr_records, t.cell_sites)


def complaint_investigation(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint with what its best site went through in the week before."""
    t = Tables(spark, root)
    best = assign_best_site(spark, root).select("inquiry_id", "registration_date", F.col("site_id_agr").alias("site_id"))
    return stations.complaint_investigation(materialize(best, "complaint_sites"), t.voice_cdr, t.clear_codes,
                                            t.site_alarms, t.cell_sites, t.problem_dict)


# --- ingestion ----------------------------------------------------------------------------

def _ingest(spark: SparkSession, root: str, table: str, loader, columns) -> DataFrame:
    from cellstats.sources.tables import table_path
    base = work_location(spark, f"ingest_{table}")
    loader(spark, table_path(root, table), f"{base}/table", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/table").select(*columns)


def ingest_voice_cdr(spark: SparkSession, root: str) -> DataFrame:
    """Batch load of voice records into day partitions, with quarantine."""
    from cellstats.sources import ingest
    return _ingest(spark, root, "voice_cdr", ingest.ingest_voice_cdr,
                   ["record_id", "event_date", "rec_type", "msisdn", "calling_number", "called_number",
                    "cause_for_termination", "mcz_duration", "az_duration", "lac", "cellid", "load_day"])


def ingest_vlr_records(spark: SparkSession, root: str) -> DataFrame:
    """Batch load of location records into day partitions, with quarantine."""
    from cellstats.sources import ingest
    return _ingest(spark, root, "vlr_records", ingest.ingest_vlr_records,
                   ["record_id", "date_occurrence", "msisdn", "imei", "lac", "cellid", "load_day"])


def ingest_data_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Batch load of data sessions into day partitions, with quarantine."""
    from cellstats.sources import ingest
    return _ingest(spark, root, "data_sessions", ingest.ingest_data_sessions,
                   ["record_id", "open_time", "msisdn", "lac", "cellid", "load_day"])


def ingest_zero_calls(spark: SparkSession, root: str) -> DataFrame:
    """Batch load of zero-duration calls into day partitions."""
    from cellstats.sources import ingest
    return _ingest(spark, root, "zero_calls", ingest.ingest_zero_calls,
                   ["call_start_time", "direction_number", "a_lac", "cell_id", "load_day"])


def ingest_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Upsert of complaints with parsed coordinates by inquiry id, with quarantine."""
    from cellstats.sources import ingest
    from cellstats.sources.tables import table_path
    base = work_location(spark, "ingest_complaints")
    ingest.ingest_complaints(spark, table_path(root, "complaints"), f"{base}/table", f"{base}/quarantine")
    return read_latest(spark, f"{base}/table", ingest.STORED_COMPLAINT_SCHEMA)


# --- table lifecycle ----------------------------------------------------------------------

SCAN_START = _dt.datetime(2026, 4, 1)
SCAN_END = _dt.datetime(2026, 4, 8)
LIFECYCLE_AS_OF = _dt.datetime(2026, 6, 1, 12, 0)


def lifecycle_policy():
    from cellstats.plans.storage import Policy
    return Policy(period="DAY", keep_days=60, move_after_days=30)


def scan_window(spark: SparkSession, root: str) -> DataFrame:
    """Voice rows of the first April week, half-open (report reads)."""
    from cellstats.sources.tables import scan_window as scan
    return scan(Tables(spark, root).voice_cdr, "event_date", SCAN_START, SCAN_END, closed="left")


def write_time_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Lay the location feed out in hourly folders and read it back."""
    from pyspark.sql import types as T
    from cellstats.plans.storage import Policy, read_store, write_time_partitioned as write
    vlr = Tables(spark, root).vlr_records
    path = work_location(spark, "vlr_hourly")
    write(vlr, path, "date_occurrence", Policy(period="HOUR", part_gran=15))
    schema = T.StructType(vlr.schema.fields + [T.StructField("period_label", T.StringType())])
    return read_store(spark, path, schema)


def lifecycle_plan(spark: SparkSession, root: str) -> DataFrame:
    """Daily periods of the voice table with their rows and retention or archive action."""
    from cellstats.plans.storage import lifecycle_plan as plan
    return plan(Tables(spark, root).voice_cdr, "event_date", lifecycle_policy(), LIFECYCLE_AS_OF)


def table_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance of the three feeds on two days a month apart: load open periods, drop expired ones
    (also from cold storage), archive old ones."""
    from cellstats.plans.maintenance import maintain_tables
    t = Tables(spark, root)
    base = work_location(spark, "table_maintenance")
    configs = {"voice_cdr": (t.voice_cdr, "event_date"), "vlr_records": (t.vlr_records, "date_occurrence"),
               "data_sessions": (t.data_sessions, "open_time")}
    month_before = maintain_tables(spark, configs, base, lifecycle_policy(), LIFECYCLE_AS_OF - _dt.timedelta(days=31))
    return month_before.unionByName(maintain_tables(spark, configs, base, lifecycle_policy(), LIFECYCLE_AS_OF))


# --- traffic ------------------------------------------------------------------------------

def cell_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly voice load per cell: calls, dropped calls, callers, minutes."""
    from cellstats.operators.traffic import cell_hourly_load as load
    t = Tables(spark, root)
    return load(t.voice_cdr, t.clear_codes)
