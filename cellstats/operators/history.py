"""Cleaned, enriched subscriber call histories from raw switch records.

The steps, each usable alone:

1. ``normalize_cdr``: pick the parties, handset identifiers, duration and cell of a
   record by its type; one row per record id.
2. ``drop_switch_duplicates``: remove the second switch's copy of a call and calls
   to routing numbers.
3. ``enrich_calls``: clear-code text, serving site and handset model.
4. ``flag_alarms`` / ``attach_site_problems``: site context.
5. ``collapse_call_legs``: one record per call start; extra legs and repeated
   failed attempts go.
6. ``call_sequence_features``: previous counterpart, idle gap, epoch seconds.

``call_history`` composes them for every subscriber (or one).  Records are
de-duplicated by record id, switch copies are found per (subscriber, second), and
all ordered steps (numbering, neighbours) of a subscriber run in one task.  Those of a very
busy number run by the hour with the edge rows carried between hours, so its history need
not fit in one task.  Hours in which it is very busy are split into minutes or seconds.
Lookups are plain joins; Spark broadcasts those whose size in bytes allows it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.functions.columns import (add_seconds, blank_to_null, epoch_seconds, seconds_between, strip_leading_seven,
                                         tac_of)
from cellstats.operators.outages import ALARM, NO_ALARM, alarm_intervals, cell_alarm_intervals, with_alarm_flag, with_day_outages
from cellstats.plans.sequences import BUSY_ROWS, DEFAULT_BUCKET_SECONDS, busy_buckets, busy_key, with_neighbours
from cellstats.session import Stages
from cellstats.sources.tables import blanks_as_null, scan_window

# Display defaults applied after the lookups.
UNDEFINED = "Не определен"
ABSENT = "Отсутствует"
NO_VALUE = "-"
# A forwarding first cell of 65535 means "unknown" and is read as 0.
UNKNOWN_CELL = 65535

NORMALIZED_COLUMNS = ["record_id", "subscriber", "rec_type", "msc", "msisdn", "called_number", "number_c", "imei",
                      "imsi", "duration", "cellid", "thelac", "first_cellid", "first_lac", "start", "end",
                      "cause_for_termination"]
ENRICHED_COLUMNS = NORMALIZED_COLUMNS + ["category", "description_full", "site_id", "latitude", "longitude",
                                        "bs_type", "bs_band", "model", "band"]
SITE_DETAILS = ["latitude", "longitude", "bs_type", "bs_band"]
PLACE = ["thelac", "cellid", "first_day", "last_day"]
HISTORY_COLUMNS = ["subscriber", "record_id", "id", "msc", "msisdn", "prev_b_num", "rec_type", "start", "end", "imei", "imsi",
                   "model", "duration", "called_number", "number_c", "cause_for_termination", "thelac", "cellid",
                   "first_lac", "first_cellid", "category", "longitude", "latitude", "site_id", "bs_type", "bs_band",
                   "description_full", "band", "alarms", "problem_desc_short", "problem_desc", "unix_time", "weight"]


def _start_order():
    """(start, rec_type NULLS LAST, record_id) as plain ascending expressions."""
    return [F.col("start"), F.col("rec_type").isNull(), F.col("rec_type"), F.col("record_id")]


def _end_order():
    return [F.col("end"), F.col("record_id")]


def normalize_cdr(voice: DataFrame, dedupe_keys=("record_id",)) -> DataFrame:
    """Calls with their parties, identifiers, duration, cell and times chosen by record type.

    Empty text is NULL.  Forwarding records (type 3, and a NULL type for the two party
    numbers) take the forwarding fields; others strip one leading ``7`` from the
    numbers, and a number that is only that ``7`` is NULL.  A missing cell falls back to the forwarding first cell (65535 read as 0).
    ``dedupe_keys`` names the key of a record (``("subscriber", "record_id")`` lets a
    caller that already partitioned by subscriber avoid another shuffle).
    """
    return _call_records(voice).dropDuplicates(list(dedupe_keys))


def _call_records(voice: DataFrame) -> DataFrame:
    v = blanks_as_null(voice)
    rt = F.col("rec_type")
    fwd = rt.isNull() | (rt == 3)
    is3 = rt == 3
    is2 = rt == 2

    def fallback(own, alt):
        return F.coalesce(F.col(own), F.when(F.col(alt) == UNKNOWN_CELL, F.lit(0)).otherwise(F.col(alt)))

    duration = F.coalesce(F.col("mcz_duration"), F.col("az_duration"), F.lit(0)).cast("bigint")
    return v.select(
        "record_id", F.col("msisdn").alias("subscriber"), "rec_type", F.col("exchange_id").alias("msc"),
        F.when(fwd, F.coalesce("orig_calling_number", "msisdn"))
        .otherwise(blank_to_null(strip_leading_seven(F.col("calling_number")))).alias("msisdn"),
        F.when(fwd, F.col("forwarding_number"))
        .otherwise(blank_to_null(strip_leading_seven(F.col("called_number")))).alias("called_number"),
        F.when(is3, F.col("forwarded_to_number")).otherwise(F.lit(NO_VALUE)).alias("number_c"),
        F.when(is3, F.col("forwarding_imei")).when(is2, F.col("called_imei")).otherwise(F.col("calling_imei")).alias("imei"),
        F.when(is3, F.col("forwarding_imsi")).when(is2, F.col("called_imsi")).otherwise(F.col("calling_imsi")).alias("imsi"),
        duration.alias("duration"),
        fallback("cellid", "forwarding_first_ci").alias("cellid"),
        fallback("lac", "forwarding_first_lac").alias("thelac"),
        F.col("calling_subs_first_ci").alias("first_cellid"), F.col("calling_subs_first_lac").alias("first_lac"),
        F.col("event_date").alias("start"), add_seconds(F.col("event_date"), duration).alias("end"),
        "cause_for_termination")


def drop_switch_duplicates(calls: DataFrame) -> DataFrame:
    """Drop the row ranked second by ``(msc NULLS LAST, record_id)`` among a subscriber's
    rows with the same start (a third copy stays), then calls whose number is NULL or
    starts with the routing prefix ``B``."""
    w = Window.partitionBy("subscriber", "start").orderBy(F.col("msc").asc_nulls_last(), F.col("record_id"))
    ranked = calls.withColumn("_rn", F.row_number().over(w))
    kept = ranked.filter((F.col("_rn") != 2) & F.col("called_number").isNotNull()
                         & ~F.col("called_number").startswith("B"))
    return kept.drop("_rn")


def _handset_dim(handsets: DataFrame) -> DataFrame:
    return handsets.select("tac", "marketing_name", "model_name", "band")


def _code_dim(clear_codes: DataFrame) -> DataFrame:
    return clear_codes.select(F.col("clearcode").alias("cause_for_termination"), "category", "description_full")


def _apply_defaults(df: DataFrame) -> DataFrame:
    model = F.concat(F.substring(F.coalesce(F.col("marketing_name"), F.lit("")), 1, 48), F.lit(" "),
                     F.substring(F.coalesce(F.col("model_name"), F.lit("")), 1, 30))
    return (df.withColumn("model", model)
            .withColumn("msc", F.coalesce(F.col("msc"), F.lit(UNDEFINED)))
            .withColumn("msisdn", F.coalesce(F.col("msisdn"), F.lit(UNDEFINED)))
            .withColumn("imei", F.coalesce(F.col("imei"), F.lit(UNDEFINED)))
            .withColumn("imsi", F.coalesce(F.col("imsi"), F.lit(UNDEFINED)))
            .withColumn("band", F.coalesce(F.col("band"), F.lit(UNDEFINED)))
            .withColumn("description_full", F.coalesce(F.col("description_full"), F.lit(ABSENT)))
            .withColumn("bs_type", F.coalesce(F.col("bs_type"), F.lit(NO_VALUE)))
            .withColumn("bs_band", F.coalesce(F.col("bs_band"), F.lit(NO_VALUE)))
            .withColumn("thelac", F.coalesce(F.col("thelac"), F.lit(0)).cast("bigint"))
            .withColumn("cellid", F.coalesce(F.col("cellid"), F.lit(0)).cast("bigint")))


def enrich_calls(calls: DataFrame, clear_codes: DataFrame, cells: DataFrame, handsets: DataFrame,
                 places: DataFrame | None = None) -> DataFrame:
    """Add clear-code category and text, site details and handset model and band.

    Every listing of the serving cell gives a row, unless ``places`` (see ``call_places``) tells
    of each call's cell; then whatever else it tells is added too.  Defaults for missing values
    are applied after the lookups, so the lookups use the raw cell and IMEI.  The long texts of
    the clear codes come last, so that no other lookup shuffles them.
    """
    j = calls.withColumn("tac", tac_of(F.col("imei"))).join(_handset_dim(handsets), on="tac", how="left")
    if places is None:
        j = j.join(_site_dim(cells), on=["thelac", "cellid"], how="left")
    else:
        told = places.withColumnsRenamed({c: f"_{c}" for c in PLACE})
        same = [at.eqNullSafe(told[f"_{c}"]) for c, at in _place_of_call().items()]
        j = j.join(told, reduce(lambda a, b: a & b, same), "left")
    j = _apply_defaults(j.join(_code_dim(clear_codes), on="cause_for_termination", how="left"))
    more = [] if places is None else [c for c in places.columns if c not in PLACE + ENRICHED_COLUMNS]
    return j.select(*calls.columns, *[c for c in ENRICHED_COLUMNS if c not in calls.columns], *more)


def _site_dim(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("lac").alias("thelac"), F.col("cell_id").alias("cellid"), "site_id", "latitude",
                        "longitude", "bs_type", F.col("band").alias("bs_band"))


def _place_of_call() -> dict[str, Column]:
    return dict(zip(PLACE, [F.col("thelac"), F.col("cellid"), F.to_date("start"), F.to_date("end")]))


def call_places(calls: DataFrame, cells: DataFrame, outages: DataFrame) -> DataFrame:
    """What is known of each serving cell on the days of its calls: site details, ``problem_index`` and ``outages``.

    One row per cell, first and last day of a call.  The site is that of the cell's lowest-id
    listing.  These rows are few and narrow beside the calls, so all that depends on the cell is
    looked up here, and the calls are shuffled once to get it.
    """
    places = calls.select(*(at.alias(name) for name, at in _place_of_call().items())).distinct()
    sites = _site_dim(cells).groupBy("thelac", "cellid").agg(F.min(F.struct("site_id", *SITE_DETAILS)).alias("site"))
    known = sites.join(cell_problems(cells), ["thelac", "cellid"], "left").withColumnsRenamed({"thelac": "_lac", "cellid": "_cell"})
    # A call without a cell has no site, and the problem of cell 0.
    at_cell = (F.coalesce("thelac", F.lit(0)) == F.col("_lac")) & (F.coalesce("cellid", F.lit(0)) == F.col("_cell"))
    site = F.when(F.col("thelac").isNotNull() & F.col("cellid").isNotNull(), F.col("site"))
    found = places.join(known, at_cell).select(*PLACE, "problem_index", site.alias("site")).select(*PLACE, "problem_index", "site.*")
    return with_day_outages(found, outages, ["site_id"])


# --- alarms -------------------------------------------------------------------------------


def flag_alarms(calls: DataFrame, cells: DataFrame, alarms: DataFrame, overlap: bool = False) -> DataFrame:
    """``'Авария'`` for a call whose start or end falls inside an alarm on one of its
    sites, else ``'Нет'``.  One row per call."""
    c = calls.select("record_id", "thelac", "cellid", "start", "end")
    flagged = with_alarm_flag(c, cell_alarm_intervals(cells, alarms), ["thelac", "cellid"], overlap=overlap)
    return flagged.select("record_id", "alarms")


# --- site problems ------------------------------------------------------------------------


def cell_problems(cells: DataFrame) -> DataFrame:
    """Per listed cell: the lowest-id site's problem index (lowest non-NULL over the site's rows)."""
    site_problem = cells.groupBy("site_id").agg(F.min("problem_index").alias("problem_index"))
    cell_site = cells.groupBy("lac", "cell_id").agg(F.min("site_id").alias("site_id"))
    return (cell_site.join(site_problem, "site_id", "left")
            .select(F.col("lac").alias("thelac"), F.col("cell_id").alias("cellid"), "problem_index"))


def attach_site_problems(calls: DataFrame, cells: DataFrame, problem_dict: DataFrame) -> DataFrame:
    """Add the serving site's known problem; a call without one looks up index 0.

    Calls that already have their site's ``problem_index`` only get its texts."""
    j = calls if "problem_index" in calls.columns else calls.join(cell_problems(cells), ["thelac", "cellid"], "left")
    j = j.withColumn("problem_index", F.coalesce(F.col("problem_index"), F.lit(0)).cast("bigint"))
    d = problem_dict.select("problem_index", "problem_desc_short", "problem_desc")
    j = j.join(d, "problem_index", "left")
    return j.withColumn("problem_desc_short", F.coalesce(F.col("problem_desc_short"), F.lit(NO_VALUE)))


# --- legs and sequence --------------------------------------------------------------------


def collapse_call_legs(calls: DataFrame, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
                       number_as: str | None = None, buckets: dict[str, Column] | None = None) -> DataFrame:
    """Keep the first record of each call start in start order; remove extra legs (types 11, 12) and repeated
    failures (type 17) that follow the previous call within seconds.

    ``prev_end`` is the previous row's end in ``(end, record_id)`` order and
    ``next_start`` the next row's start in ``(start, rec_type, record_id)`` order, both
    the row's own value at the edges and taken before anything is removed.  The
    predicate keeps SQL's three-valued logic, so a NULL type that meets a gap test goes.
    Neighbours are found per subscriber and hour bucket (see ``plans.sequences``), so a
    subscriber with a huge history is spread over many tasks.  ``number_as`` names a
    column that numbers each subscriber's rows in start order before removal.  ``buckets``
    (see ``plans.sequences.busy_buckets``) splits the hours of very busy subscribers.
    """
    buckets = buckets or {}
    same_start = Window.partitionBy("subscriber", "start").orderBy(F.col("rec_type").asc_nulls_last(), "record_id")
    c = calls.withColumn("_rank", F.row_number().over(same_start))
    c = with_neighbours(c, "subscriber", _end_order(), "end", prev={"_prev_end": "end"},
                        bucket_seconds=bucket_seconds, bucket=buckets.get("end"))
    c = with_neighbours(c, "subscriber", _start_order(), "start", nxt={"_next_start": "start"}, first_flag="_first",
                        row_number=number_as, bucket_seconds=bucket_seconds, bucket=buckets.get("start"))
    c = (c.withColumn("_prev_end", F.coalesce(F.col("_prev_end"), F.col("end")))
         .withColumn("_next_start", F.coalesce(F.col("_next_start"), F.col("start"))))
    gap_prev = seconds_between(F.col("_prev_end"), F.col("start"))
    gap_next_end = seconds_between(F.col("end"), F.col("_next_start"))
    gap_next_start = seconds_between(F.col("start"), F.col("_next_start"))
    rt = F.col("rec_type")
    dur = F.col("duration")
    leg = rt.isin(11, 12)
    leg_gone = leg & ((gap_prev <= 5) | ((gap_next_end <= 2) & (dur < 5)) | ((gap_next_start <= 5) & (dur > 5)))
    retry_gone = (gap_prev <= 5) & (rt == 17)
    keep = ((F.col("_rank") == 1) & ~leg_gone & ~retry_gone) | (F.col("_first") & ~leg & (F.col("_next_start") >= F.col("end")))
    return c.filter(keep).drop("_rank", "_prev_end", "_next_start", "_first")


def counterpart(rec_type: Column) -> Column:
    """The other party of a call: the caller for types 2 and 11, the forwarded-to number for 3."""
    return (F.when(rec_type.isin(2, 11), F.col("msisdn")).when(rec_type == 3, F.col("number_c"))
            .otherwise(F.col("called_number")))


def call_sequence_features(calls: DataFrame, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
                           buckets: dict[str, Column] | None = None) -> DataFrame:
    """Add ``prev_b_num`` (previous counterpart, own for the first row), ``weight``
    (seconds since the previous end in end order; 10000 for the first row) and
    ``unix_time`` (epoch seconds of the start)."""
    buckets = buckets or {}
    c = calls.withColumn("_cp", counterpart(F.col("rec_type")))
    c = with_neighbours(c, "subscriber", _start_order(), "start", prev={"_prev_cp": "_cp"}, first_flag="_first",
                        bucket_seconds=bucket_seconds, bucket=buckets.get("start"))
    c = with_neighbours(c, "subscriber", _end_order(), "end", prev={"_prev_end": "end"},
                        bucket_seconds=bucket_seconds, bucket=buckets.get("end"))
    prev_end = F.coalesce(F.col("_prev_end"), F.col("end"))
    return (c.withColumn("prev_b_num", F.when(F.col("_first"), F.col("_cp")).otherwise(F.col("_prev_cp")))
            .withColumn("weight", F.when(F.col("_first"), F.lit(10000)).otherwise(seconds_between(prev_end, F.col("start")))
                        .cast("bigint"))
            .withColumn("unix_time", epoch_seconds(F.col("start")).cast("bigint"))
            .drop("_cp", "_prev_cp", "_first", "_prev_end"))


def ordered_calls(voice: DataFrame, stages: Stages, steps: Callable[..., DataFrame], busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The result of ``steps`` on the calls of every subscriber, switch copies removed.

    ``steps`` takes calls and the options ``bucket_seconds`` and ``buckets`` of the ordered steps.
    A subscriber's calls are shuffled once and meet in one task, which does all steps on them.  Only
    subscribers with more than ``busy_rows`` records are spread over many tasks by the hour, which
    shuffles their calls for every step.  Copies of a record have the same subscriber.
    """
    records = _call_records(voice)
    busy = busy_key(records, "subscriber", busy_rows)
    quiet = (records if busy is None else records.filter(~busy)).repartition("subscriber")
    rows = steps(drop_switch_duplicates(quiet.dropDuplicates(["subscriber", "record_id"])), bucket_seconds=None, buckets=None)
    if busy is None:
        return rows
    calls = stages.save(drop_switch_duplicates(records.filter(busy).dropDuplicates(["record_id"])), "busy_calls")
    return rows.unionByName(steps(calls, bucket_seconds=DEFAULT_BUCKET_SECONDS, buckets=busy_buckets(calls, "subscriber", ["start", "end"])))


def call_history(voice: DataFrame, clear_codes: DataFrame, cells: DataFrame, handsets: DataFrame,
                 alarms: DataFrame, problem_dict: DataFrame, start=None, end=None,
                 msisdn: str | None = None) -> DataFrame:
    """Cleaned, enriched call history of every subscriber (or of ``msisdn``) in ``[start, end]``.

    Returns ``subscriber`` and the 31 history columns, sorted by start within each
    subscriber.  ``id`` numbers a subscriber's calls in start order before legs are
    removed, so it has gaps.  Each call keeps one row: the serving cell's lowest-id
    listing gives its site, so duplicate listings cannot make a call its own neighbour.

    The ordered steps run on the calls alone (see ``ordered_calls``), and only what they keep is enriched.
    """
    v = scan_window(voice, "event_date", start, end, closed="both")
    if msisdn is not None:
        v = v.filter(F.col("msisdn") == F.lit(msisdn))

    def steps(calls: DataFrame, **how) -> DataFrame:
        kept = collapse_call_legs(calls, number_as="id", **how)
        return call_sequence_features(kept.withColumn("msisdn", F.coalesce("msisdn", F.lit(UNDEFINED))), **how)

    with Stages(voice.sparkSession, "call_history") as stages:
        # Stored, the ordered calls are computed once, and a lost executor only costs the last step.
        kept = stages.save(ordered_calls(v, stages, steps), "kept", keep=True)
    # A call may end after the range does, so alarms have no upper bound here.
    places = call_places(kept, cells, alarm_intervals(alarms, start))
    calls = enrich_calls(kept, clear_codes, cells, handsets, places)
    calls = with_alarm_flag(calls, listed="outages")
    calls = attach_site_problems(calls, cells, problem_dict)
    return calls.select(HISTORY_COLUMNS).sortWithinPartitions("subscriber", "start", "id")
