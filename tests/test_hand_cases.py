"""Hand-worked cases for thresholds, boundaries and NULL rules, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellstats.functions.columns import mask_last_three, numeric_flag, slot_end
from cellstats.operators import activity, geo, history, hygiene, monthly, slots
from cellstats.plans.storage import Policy, lifecycle_plan

T0 = dt.datetime(2024, 1, 1)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_slot_end_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 2, 59, 59),), (dt.datetime(2024, 1, 1, 3, 0, 0),),
            (dt.datetime(2024, 1, 1, 23, 30),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(slot_end(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 0), None]


def _calls(spark, rows):
    schema = ("record_id long, subscriber string, rec_type int, msisdn string, called_number string, "
              "number_c string, start timestamp_ntz, end timestamp_ntz, duration long")
    return spark.createDataFrame(rows, schema)


def test_collapse_legs_and_sequence_features(spark):
    table = [(0, 60, 1, True, 10000), (62, 30, 11, False, None), (200, 3, 12, False, None),
             (204, 50, 2, True, 144), (256, 0, 17, False, None), (400, 20, 11, True, 146), (1000, 10, 1, True, 580)]
    rows = [(i + 1, "s", rt, "a", "b", "-", ts(s), ts(s + d), d) for i, (s, d, rt, _, _) in enumerate(table)]
    kept = history.collapse_call_legs(_calls(spark, rows))
    feats = {r["record_id"]: r["weight"] for r in history.call_sequence_features(kept).collect()}
    want = {i + 1: w for i, (_, _, _, keep, w) in enumerate(table) if keep}
    assert feats == want


def test_null_rec_type_dropped_only_when_a_gap_test_fires(spark):
    rows = [(1, "s", 1, "a", "b", "-", ts(0), ts(60), 60),
            (2, "s", None, "a", "b", "-", ts(62), ts(70), 8),       # 2 s after the previous end: dropped
            (3, "s", None, "a", "b", "-", ts(500), ts(510), 10),   # far from its neighbours: kept
            (4, "s", 1, "a", "b", "-", ts(900), ts(903), 3)]
    kept = {r["record_id"] for r in history.collapse_call_legs(_calls(spark, rows)).collect()}
    assert kept == {1, 3, 4}


def test_prev_counterpart_and_unix_time(spark):
    rows = [(1, "s", 1, "x1", "y1", "-", ts(0), ts(10), 10), (2, "s", 2, "x2", "y2", "-", ts(100), ts(110), 10),
            (3, "s", 3, "x3", "y3", "z3", ts(200), ts(210), 10)]
    out = {r["record_id"]: (r["prev_b_num"], r["unix_time"])
           for r in history.call_sequence_features(_calls(spark, rows)).collect()}
    epoch = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    assert out == {1: ("y1", epoch), 2: ("y1", epoch + 100), 3: ("x2", epoch + 200)}


def test_data_report_tie_counts_in_both_cells(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 1), "s1", 10, 100), (2, dt.datetime(2024, 1, 1, 1), "s1", 10, 101),
            (3, dt.datetime(2024, 1, 1, 0, 30), "s1", 10, 102), (4, None, "s2", 10, 100),
            (5, dt.datetime(2024, 1, 1, 1), None, 10, 100)]
    df = spark.createDataFrame(rows, "record_id long, open_time timestamp_ntz, msisdn string, lac long, cellid long")
    got = {(r["cellid"], r["data_count"]) for r in activity.data_report(df).collect()}
    assert got == {(100, 1), (101, 1)}


def test_voice_report_type_filter_comes_first(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 1), 1, "s1", 10, 100), (2, dt.datetime(2024, 1, 1, 2), 3, "s1", 10, 200),
            (3, dt.datetime(2024, 1, 1, 1), 2, None, 10, 300)]
    df = spark.createDataFrame(rows, "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, "
                                     "lac long, cellid long")
    got = {(r["cellid"], r["voice_count"]) for r in activity.voice_report(df).collect()}
    assert got == {(100, 1), (300, 0)}


def test_combined_report_keys_and_sites(spark):
    t = dt.datetime(2024, 1, 1, 1)
    vlr = spark.createDataFrame([(1, t, "a", "35000000123", 10, 100)],
                                "record_id long, date_occurrence timestamp_ntz, msisdn string, imei string, lac long, cellid long")
    ses = spark.createDataFrame([(1, t, "b", 10, 900), (2, t, "c", 10, 901)],
                                "record_id long, open_time timestamp_ntz, msisdn string, lac long, cellid long")
    voi = spark.createDataFrame([(1, t, 1, "c", 10, 901)],
                                "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, lac long, cellid long")
    hs = spark.createDataFrame([("35000000", "Phone", "m", "n", "b")],
                               "tac string, device_type string, marketing_name string, model_name string, band string")
    cells = spark.createDataFrame([(7, 10, 100, "GSM", "900", 55.0, 37.0, 0.0, 60.0, 1.0, None)],
                                  "site_id long, lac long, cell_id long, bs_type string, band string, latitude double, "
                                  "longitude double, azimuth double, width double, avg_ms_bs_distance double, problem_index long")
    rep = {r["cellid"]: r for r in activity.cell_activity_report(vlr, ses, voi, hs, cells).collect()}
    assert set(rep) == {100, 901}
    assert rep[100]["site_id"] == 7 and rep[100]["phones"] == 1 and rep[100]["vlr_count"] == 1
    assert rep[901]["site_id"] is None and rep[901]["data_count"] == 1 and rep[901]["voice_count"] == 1
    assert rep[100]["branch"] == "СтФ"


def _log(spark, rows):
    return spark.createDataFrame(rows, "report_time timestamp_ntz, report_name string, feed string, status string")


def test_slot_flag_counts_each_feed_once(spark):
    t = dt.datetime(2024, 1, 1, 3)
    log = _log(spark, [(t, "cell_activity", "data", "DONE"), (t, "cell_activity", "voice", "DONE"),
                       (t, "cell_activity", "data", "DONE"), (t, "cell_activity", "location", "FAILED")])
    r = slots.slot_completeness(log).collect()[0]
    assert (r["flag"], r["state"], list(r["loaded_feeds"])) == (101, "WAIT", ["data", "voice"])


def test_holes_start_at_midnight_and_include_end(spark):
    log = _log(spark, [(dt.datetime(2024, 1, 1, 3), "cell_activity", f, "DONE") for f in ("data", "location", "voice")])
    got = slots.report_holes(log, dt.datetime(2024, 1, 1, 7), dt.datetime(2024, 1, 1, 10), 3).collect()
    assert sorted(r["report_time"].hour for r in got) == [0, 6, 9]
    assert all(r["flag"] == 0 and list(r["missing_feeds"]) == ["data", "location", "voice"] for r in got)


def test_monthly_type_17_counts_only_as_drop(spark):
    v = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5), 17, "s", "1", 10, None, 1, 100), (2, dt.datetime(2024, 1, 6), 17, "s", "2", 10, None, 1, 100)],
        "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, cause_for_termination string, "
        "mcz_duration long, az_duration long, lac long, cellid long")
    codes = spark.createDataFrame([("1", "Ok", "x"), ("2", "error_Bss", "y")],
                                  "clearcode string, category string, description_full string")
    zeros = spark.createDataFrame([], "call_start_time timestamp_ntz, direction_number string, a_lac long, cell_id long")
    r = monthly.monthly_call_stats(v, codes, zeros).collect()
    assert [(x["succ_calls"], x["drop_calls"], x["zero_calls"]) for x in r] == [(0, 1, None)]


def test_month_readiness_counts_null_and_lower_case(spark):
    log = spark.createDataFrame(
        [(dt.datetime(2024, 1, d), "call_stats_day", "status_calls", s) for d, s in ((1, "Ok"), (2, None), (3, "ok"))],
        "report_time timestamp_ntz, report_name string, feed string, status string")
    r = {x["field"]: (x["not_ok"], x["ready"]) for x in monthly.month_readiness(log).collect()}
    assert r["status_calls"] == (2, False) and r["status_zerocalls"] == (None, False)


def test_alarm_bounds(spark):
    calls = spark.createDataFrame([(1, 10, 100, ts(100), ts(200))],
                                  "record_id long, thelac long, cellid long, start timestamp_ntz, end timestamp_ntz")
    cells = spark.createDataFrame([(5, 10, 100)], "site_id long, lac long, cell_id long")

    def flag(start, stop, forecast=None):
        al = spark.createDataFrame([(1, 5, ts(start), None if stop is None else ts(stop),
                                     None if forecast is None else ts(forecast))],
                                   "alarm_id long, site_id long, alarm_time_start timestamp_ntz, "
                                   "alarm_time_stop timestamp_ntz, prdv_time_stop_webmap timestamp_ntz")
        return history.flag_alarms(calls, cells, al).collect()[0]["alarms"]

    assert flag(200, 300) == "Авария"
    assert flag(120, 150) == "Нет"
    assert flag(50, None) == "Нет"
    assert flag(50, None, 150) == "Авария"


def test_geometry_examples(spark):
    df = spark.createDataFrame([(55.0, 37.0, 55.01, 37.0), (55.0, 37.0, 55.0, 37.01)],
                               "sl double, so double, cl double, co double")
    from cellstats.functions.columns import bearing_to_complaint, sphere_distance_km
    got = df.select(sphere_distance_km(F.col("sl"), F.col("so"), F.col("cl"), F.col("co")).alias("d"),
                    bearing_to_complaint(F.col("sl"), F.col("so"), F.col("cl"), F.col("co")).alias("b")).collect()
    assert round(got[0]["d"], 4) == 1.1119 and round(got[0]["b"], 3) % 360 == 0
    assert round(got[1]["d"], 4) == 0.6378 and round(got[1]["b"], 3) == 90.004


def test_angle_wrap(spark):
    df = spark.createDataFrame([(350.0, 10.0), (10.0, 350.0)], "b double, a double")
    plain = [r[0] for r in df.select(geo.angle_offset(F.col("b"), F.col("a"))).collect()]
    sym = [r[0] for r in df.select(geo.angle_offset(F.col("b"), F.col("a"), True)).collect()]
    assert [round(x, 6) for x in plain] == [20.0, 340.0] and [round(x, 6) for x in sym] == [20.0, 20.0]


def test_score_examples(spark):
    m = spark.createDataFrame([(1, 7, 2.0, 0.5, 2)], "inquiry_id long, site_id long, radius double, distance double, age long")
    prio = spark.createDataFrame([(7, 3)], "site_id long, priority long")
    assert geo.site_scores(m, prio).collect()[0]["e"] == pytest.approx(24.0)
    as_of = dt.datetime(2024, 1, 3)
    w = spark.createDataFrame([(1, 7, 2.0, 0.5, dt.datetime(2024, 1, 1), 0.0)],
                              "inquiry_id long, site_id long, radius double, distance double, "
                              "registration_date timestamp_ntz, bearing double")
    assert geo.site_scores_as_of(w, None, as_of).collect()[0]["e"] == pytest.approx(12.0)


@pytest.mark.parametrize("values,threshold,assigned", [(list(range(1, 11)), 9.1, 1),
                                                        (list(range(1, 9)) + [10, 10], 10.0, 0)])
def test_hotspot_threshold(spark, values, threshold, assigned):
    n = len(values)
    reg = dt.datetime(2024, 1, 10)
    matches = spark.createDataFrame([(i, 100 + i, 1.0, 0.5, reg, 0.0) for i in range(n)],
                                    "inquiry_id long, site_id long, radius double, distance double, "
                                    "registration_date timestamp_ntz, bearing double")
    scores = spark.createDataFrame([(100 + i, float(v), 1) for i, v in enumerate(values)],
                                   "site_id long, e double, inquiries long")
    complaints = spark.createDataFrame([(i, None, "1", "2", reg) for i in range(n)],
                                       "inquiry_id long, site_id long, latitude string, longitude string, "
                                       "registration_date timestamp_ntz")
    assert geo.hotspot_threshold(matches, scores) == pytest.approx(threshold)
    out = geo.assign_hotspots(complaints, matches, scores, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
    assert out.count() == assigned


def test_lifecycle_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 5),), (dt.datetime(2024, 1, 4, 5),), (None,)],
                               "t timestamp_ntz")
    got = {r["period_start"].day: r["action"]
           for r in lifecycle_plan(df, "t", Policy("DAY", keep_days=7), dt.datetime(2024, 1, 10, 12)).collect()}
    assert got == {3: "drop", 4: "keep"}


def test_mask_examples(spark):
    df = spark.createDataFrame([("9001234567",), ("12",), ("90012A4",), (None,), ("",), ("76000001000",)], "v string")
    got = [r[0] for r in df.select(hygiene.mask_value(F.col("v"), "76000001000")).collect()]
    assert got == ["9001234***", "**", "9001*A*", None, None, "76000001000"]
    assert df.select(mask_last_three(F.lit("7")).alias("m")).first()["m"] == "*"


def test_numeric_flags(spark):
    vals = ["12", "-1.5e3", None, "", " 55.1 ", ".5", "abc", "NaN", "1d", "55,1", "n/a", "Infinity", "1e", "+"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numeric_flag(F.col("v"))).collect()]
    assert got == ["Y", "Y", "Y", "Y", "Y", "Y", "N", "N", "N", "N", "N", "N", "N", "N"]


def test_lifecycle_end_boundary_and_overlap_alarms(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 5),), (dt.datetime(2024, 1, 2, 5),)], "t timestamp_ntz")
    got = {r["period_start"].day: r["action"] for r in lifecycle_plan(
        df, "t", Policy("DAY", keep_days=7, boundary="end"), dt.datetime(2024, 1, 10, 12)).collect()}
    assert got == {2: "drop", 3: "keep"}
    calls = spark.createDataFrame([(1, 10, 100, ts(100), ts(200))],
                                  "record_id long, thelac long, cellid long, start timestamp_ntz, end timestamp_ntz")
    cells = spark.createDataFrame([(5, 10, 100)], "site_id long, lac long, cell_id long")
    al = spark.createDataFrame([(1, 5, ts(120), ts(150), None)],
                               "alarm_id long, site_id long, alarm_time_start timestamp_ntz, "
                               "alarm_time_stop timestamp_ntz, prdv_time_stop_webmap timestamp_ntz")
    assert history.flag_alarms(calls, cells, al, overlap=True).first()["alarms"] == "Авария"


def test_latest_keep_ties(spark):
    t = dt.datetime(2024, 1, 1, 1)
    vlr = spark.createDataFrame([(1, t, "a", "i1", 10, 100), (2, t, "a", "i1", 10, 101), (2, t, "a", "i1", 10, 101),
                                 (3, t - dt.timedelta(minutes=5), "a", "i1", 10, 102)],
                                "record_id long, date_occurrence timestamp_ntz, msisdn string, imei string, lac long, cellid long")
    assert {r["cellid"] for r in activity.latest_per_subscriber(vlr, keep_ties=True).collect()} == {100, 101}
    assert [r["cellid"] for r in activity.latest_per_subscriber(vlr).collect()] == [101]


def test_alarm_spanning_days_and_call_crossing_midnight(spark):
    day = dt.datetime(2024, 1, 1)
    calls = spark.createDataFrame(
        [(1, 10, 100, day + dt.timedelta(hours=23, minutes=59), day + dt.timedelta(days=1, minutes=1)),
         (2, 10, 100, day + dt.timedelta(days=2, hours=5), day + dt.timedelta(days=2, hours=5, minutes=1)),
         (3, 10, 100, day + dt.timedelta(days=5), day + dt.timedelta(days=5, minutes=1))],
        "record_id long, thelac long, cellid long, start timestamp_ntz, end timestamp_ntz")
    cells = spark.createDataFrame([(5, 10, 100)], "site_id long, lac long, cell_id long")
    al = spark.createDataFrame(
        [(1, 5, day + dt.timedelta(days=1), day + dt.timedelta(days=3), None),      # covers the end of call 1, call 2
         (1, 5, day + dt.timedelta(days=1), day + dt.timedelta(days=3), None)],     # redelivered copy
        "alarm_id long, site_id long, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz, "
        "prdv_time_stop_webmap timestamp_ntz")
    got = {r["record_id"]: r["alarms"] for r in history.flag_alarms(calls, cells, al).collect()}
    assert got == {1: "Авария", 2: "Авария", 3: "Нет"}
