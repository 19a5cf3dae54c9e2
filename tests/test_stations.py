"""Outages, movement, the week before a complaint, coverage gaps, late rows and the slot status stream, on small rows."""

import datetime as dt
import itertools
import math
import random

from cellstats.operators import audits, coverage, stations
from cellstats.session import work_location
from cellstats.streaming.slot_status import read_status, stream_slot_status

ALARM = ("alarm_id long, site_id long, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz, "
         "prdv_time_stop_webmap timestamp_ntz")
CELL = "site_id long, lac long, cell_id long, latitude double, longitude double, problem_index long"
D = dt.datetime


def test_outages_merge_and_are_cut_at_months(spark):
    rows = [(1, 7, D(2024, 1, 31, 23), D(2024, 2, 1, 1), None),
            (2, 7, D(2024, 2, 1, 1), None, D(2024, 2, 1, 2)),           # touches the first: one outage
            (3, 7, D(2024, 2, 1, 0, 30), D(2024, 2, 1, 0, 40), None),   # inside the first
            (3, 7, D(2024, 2, 1, 0, 30), D(2024, 2, 1, 0, 40), None),   # delivered again
            (4, 7, D(2024, 2, 5), D(2024, 2, 5, 0, 0, 10), None),
            (5, 7, D(2024, 3, 1), D(2024, 3, 1), None),                 # no length
            (6, 7, D(2024, 3, 2), None, None),                          # never ends
            (7, 8, D(2024, 3, 1, 5), D(2024, 3, 1, 4), None),           # ends before it starts
            (8, 9, D(2023, 12, 31), D(2024, 1, 1), None)]               # ends as January starts
    got = {(r["site_id"], r["month"]): (r["outages"], r["down_seconds"], r["availability"])
           for r in stations.site_downtime(spark.createDataFrame(rows, ALARM)).collect()}
    assert got == {(7, dt.date(2024, 1, 1)): (1, 3600, 1 - 3600 / (31 * 86400)),
                   (7, dt.date(2024, 2, 1)): (2, 7210, 1 - 7210 / (29 * 86400)),
                   (9, dt.date(2023, 12, 1)): (1, 86400, 1 - 1 / 31)}


def test_moves_cross_days_and_skip_unlisted_cells(spark):
    cells = spark.createDataFrame([(5, 1, 1, None, None, None), (4, 1, 1, None, None, None), (6, 1, 2, None, None, None)], CELL)
    rows = [(1, D(2024, 1, 1, 10), "a", 1, 1), (2, D(2024, 1, 1, 11), "a", 1, 3), (3, D(2024, 1, 3), "a", 1, 2),
            (3, D(2024, 1, 3), "a", 1, 2), (4, D(2024, 1, 3), "a", 1, 1), (5, D(2024, 1, 3, 1), "a", 1, 2),
            (6, D(2024, 1, 3), None, 1, 1), (7, D(2024, 1, 3, 2), None, 1, 2), (8, D(2024, 1, 3, 5), "b", 1, 1)]
    vlr = spark.createDataFrame(rows, "record_id long, date_occurrence timestamp_ntz, msisdn string, lac long, cellid long")
    got = {tuple(r) for r in stations.site_movement(vlr, cells).collect()}
    assert got == {(dt.date(2024, 1, 3), 4, 6, 2, 1), (dt.date(2024, 1, 3), 6, 4, 1, 1)}


def test_week_before_a_complaint_includes_its_start_only(spark):
    at, week = D(2024, 1, 10, 12), dt.timedelta(days=7)
    second = dt.timedelta(seconds=1)
    complaints = spark.createDataFrame([(1, at, 7), (2, at, None), (3, D(2025, 1, 1), 7), (4, at, 7)],
                                       "inquiry_id long, registration_date timestamp_ntz, site_id long")
    cells = spark.createDataFrame([(7, 1, 1, None, None, 3), (7, 1, 1, None, None, None), (8, 1, 1, None, None, None)], CELL)
    times = [at - week - second, at - week, at - second, at]
    calls = [(k, t, 1, None, code, 5, None, 1, 1) for k, (t, code) in enumerate(itertools.product(times, ["ok", "bad"]))]
    voice = spark.createDataFrame(calls + calls[2:4], "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, "
                                  "cause_for_termination string, mcz_duration long, az_duration long, lac long, cellid long")
    codes = spark.createDataFrame([("ok", "Ok"), ("bad", "error_Bss")], "clearcode string, category string")
    alarms = spark.createDataFrame(
        [(1, 7, D(2023, 1, 1), at - week, None), (2, 7, D(2023, 1, 1), at - week - second, None), (3, 7, at, D(2024, 2, 1), None),
         (4, 7, at - second, None, D(2024, 2, 1)), (5, 7, at - second, None, None), (4, 7, at - second, None, D(2024, 2, 1))], ALARM)
    problems = spark.createDataFrame([(0, "none"), (3, "power")], "problem_index long, problem_desc_short string")
    got = {r["inquiry_id"]: tuple(r)[2:] for r in
           stations.complaint_investigation(complaints, voice, codes, alarms, cells, problems).collect()}
    assert got == {1: (7, 2, 2, 0.5, 2, "power"), 2: (None, 0, 0, None, 0, "none"), 3: (7, 0, 0, None, 0, "power"),
                   4: (7, 2, 2, 0.5, 2, "power")}


def _distance(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    return 6371 * math.acos(max(-1, min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s))))


def test_nearest_station_is_found_at_any_distance(spark):
    rnd = random.Random(5)
    centres = [(55.0, 37.0), (0.0, 179.99), (89.9, 10.0)]
    sites = [(k, lat + rnd.gauss(0, s), lon + rnd.gauss(0, s))
             for k, ((lat, lon), s) in enumerate(itertools.product(centres, [0.01, 0.1, 0.1, 1, 1]))]
    cells = spark.createDataFrame([(k, 1, k, lat, lon, None) for k, lat, lon in sites]
                                  + [(99, 1, 99, None, 1.0, None), (98, 1, 98, sites[0][1], sites[0][2], None)], CELL)
    asked = [(lat + rnd.gauss(0, s), lon + rnd.gauss(0, s)) for lat, lon in centres for s in (0.001, 0.1, 1, 5, 30) for _ in range(6)]
    asked += [(sites[0][1], sites[0][2]), (-55.0, -143.0), (0.0, 0.0)]
    rows = [(k, str(lat), f" {lon} ", D(2024, 1, 1)) for k, (lat, lon) in enumerate(asked)]
    complaints = spark.createDataFrame(rows + [(900, "n/a", "1", D(2024, 1, 1)), (901, "1", "1", D(2024, 1, 1))],
                                       "inquiry_id long, latitude string, longitude string, registration_date timestamp_ntz")
    matches = spark.createDataFrame([(901,), (901,)], "inquiry_id long")
    got = {r["inquiry_id"]: r for r in coverage.coverage_gaps(complaints, matches, cells).collect()}
    assert got.keys() == set(range(len(asked)))
    for k, point in enumerate(asked):
        near = min((_distance(point, s[1:]), s[0]) for s in sites)
        assert abs(got[k]["distance"] - near[0]) < 1e-3 and got[k]["site_id"] == near[1]
    empty = coverage.coverage_gaps(complaints, matches, cells.limit(0)).collect()
    assert len(empty) == len(asked) and {r["site_id"] for r in empty} == {None}


def test_late_rows_are_judged_by_their_first_delivery(spark):
    at, built = D(2024, 1, 1, 1), D(2024, 1, 1, 4)
    records = spark.createDataFrame([(k, at) for k in (1, 2, 2, 3, 4)], "record_id long, t timestamp_ntz")
    loads = spark.createDataFrame([(1, built), (2, D(2024, 1, 1, 5)), (2, D(2024, 1, 1, 6)), (3, D(2024, 1, 1, 3)),
                                   (3, D(2024, 1, 2)), (77, D(2024, 1, 2))], "record_id long, loaded_at timestamp_ntz")
    log = spark.createDataFrame([(D(2024, 1, 1, 3), "cell_activity", "voice", "DONE", built)],
                                "report_time timestamp_ntz, report_name string, feed string, status string, stop_time timestamp_ntz")
    assert [tuple(r) for r in audits.late_row_audit({"voice": (records, "t", loads)}, log).collect()] == [
        ("voice", D(2024, 1, 1, 3), 4, 1, 1, 3600)]


def test_slot_status_does_not_depend_on_batches_or_restarts(spark):
    slot, late = D(2024, 1, 1, 3), D(2024, 1, 1, 6)
    log = [(slot, "voice", "DONE", D(2024, 1, 1, 5)), (slot, "data", "FAILED", D(2024, 1, 1, 4)), (slot, "data", "DONE", D(2024, 1, 1, 7)),
           (slot, "voice", "DONE", D(2024, 1, 1, 9)), (slot, "location", "DONE", D(2024, 1, 1, 4)), (late, "voice", None, late)]
    base = work_location(spark, "test_slot_status")
    for k, order in enumerate([log, log[::-1]]):
        source = f"{base}/in{k}"
        for half in (order[:3], order[3:]):  # the second half arrives after the first run has stopped
            for time, feed, status, stop in half:
                spark.createDataFrame([(time, "cell_activity", feed, status, None, stop, None), (time, "other", feed, "DONE", None, stop, None)],
                                      "report_time timestamp_ntz, report_name string, feed string, status string, flag long, "
                                      "stop_time timestamp_ntz, comments string").coalesce(1).write.mode("append").parquet(source)
            stream_slot_status(spark, source, f"{base}/table{k}", f"{base}/checkpoint{k}", max_files_per_trigger=1).awaitTermination()
        got = {tuple(r) for r in read_status(spark, f"{base}/table{k}").collect()}
        assert got == {(slot, 111, "READY", D(2024, 1, 1, 7)), (late, 0, "WAIT", None)}
