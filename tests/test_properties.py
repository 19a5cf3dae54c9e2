"""Rewrites checked against brute force: tile join vs cross join, exact quantile vs numpy,
report invariants, and one-slot-at-a-time equal to all slots."""

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellstats.functions.columns import bearing_to_complaint, ntz, sphere_distance_km
from cellstats.operators import activity, geo
from cellstats.sources.tables import Tables

REG = dt.datetime(2024, 1, 10)


def _random_geo(spark, seed):
    rnd = random.Random(seed)
    cells, complaints = [], []
    centres = [(55.0, 37.0), (0.1, 179.98), (-33.0, -179.99), (89.95, 10.0), (-89.9, 0.0), (60.0, 0.0)]
    cid = 0
    for lat, lon in centres:
        for _ in range(6):
            cid += 1
            slat = lat + rnd.uniform(-0.02, 0.02)
            slon = ((lon + rnd.uniform(-0.02, 0.02) + 180) % 360) - 180
            cells.append((cid // 3 + 1, 1, cid, "GSM", "900", slat, slon, rnd.uniform(0, 360), rnd.choice([0.0, 60.0, 120.0, 360.0]),
                          rnd.choice([0.3, 1.0, 3.0, 40.0]), None))
        for _ in range(40):
            clat = max(-90.0, min(90.0, lat + rnd.uniform(-0.3, 0.3)))
            clon = ((lon + rnd.uniform(-0.3, 0.3) + 180) % 360) - 180
            complaints.append((len(complaints) + 1, None, f"{clat:.6f}", f" {clon:.6f}", REG))
    # odd rows made up for the test: unusable coordinates and missing geometry
    complaints += [(9001, None, "55,1", "37.0", REG), (9002, None, None, "37.0", REG), (9003, None, "n/a", "", REG)]
    cells.append((999, 1, 999, "GSM", "900", None, 37.0, 10.0, 60.0, 1.0, None))
    c_schema = ("site_id long, lac long, cell_id long, bs_type string, band string, latitude double, longitude double, "
                "azimuth double, width double, avg_ms_bs_distance double, problem_index long")
    q_schema = "inquiry_id long, site_id long, latitude string, longitude string, registration_date timestamp_ntz"
    return spark.createDataFrame(cells, c_schema), spark.createDataFrame(complaints, q_schema)


def _cross_join_matches(complaints, cells):
    pts = geo.complaint_points(complaints).select("inquiry_id", "lat", "lon")
    s = geo.usable_sectors(cells)
    j = pts.crossJoin(s)
    d = sphere_distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    b = bearing_to_complaint(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return j.filter((d < F.col("avg_ms_bs_distance") * 2) & (F.abs(b - F.col("azimuth")) < F.col("width") / 2))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tile_join_equals_cross_join(spark, seed):
    cells, complaints = _random_geo(spark, seed)
    got = {(r[0], r[1]) for r in geo.match_sectors(complaints, cells, REG).select("inquiry_id", "cell_id").collect()}
    want = {(r[0], r[1]) for r in _cross_join_matches(complaints, cells).select("inquiry_id", "cell_id").collect()}
    assert got == want and len(want) > 0


def test_tile_plan_has_no_cartesian_product(spark):
    cells, complaints = _random_geo(spark, 1)
    plan = geo.match_sectors(complaints, cells, REG)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("n,q", [(1, 0.9), (10, 0.9), (1234, 0.5), (5000, 0.9), (5000, 0.999)])
def test_exact_quantile_matches_numpy(spark, n, q):
    rnd = np.random.default_rng(n)
    vals = np.round(rnd.gamma(2.0, 3.0, n), 3)
    vals[: n // 10] = vals[0]  # ties
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = geo.exact_quantile(df, "v", q, accuracy=200)
    assert got == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_buckets_sum_to_records_and_vlr(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    rep = activity.location_report(t.vlr_records, t.handsets)
    latest = activity.latest_per_subscriber(t.vlr_records)
    per_cell = latest.groupBy("report_time", "lac", "cellid").agg(F.count(F.lit(1)).alias("n"))
    buckets = sum(F.col(c) for c in ["phones", "smartphones", "modems", "routers", "tablets", "data_cards",
                                     "network_devices", "laptops", "others"])
    bad = rep.join(per_cell, ["report_time", "lac", "cellid"]).filter(buckets != F.col("n"))
    assert bad.count() == 0
    assert rep.filter(F.col("vlr_count") > buckets).count() == 0


def test_one_slot_at_a_time_equals_all_slots(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    full = activity.cell_activity_report(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites)
    for end in (dt.datetime(2026, 4, 2, 3), dt.datetime(2026, 5, 17, 21)):
        one = activity.cell_activity_report(t.vlr_records, t.data_sessions, t.voice_cdr, t.handsets, t.cell_sites,
                                            activity.FixedSlot(end - dt.timedelta(hours=3), end))
        part = full.filter(F.col("report_time") == ntz(end))
        assert Counter(map(tuple, one.collect())) == Counter(map(tuple, part.collect()))


def test_data_report_law(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    rep = activity.data_report(t.data_sessions).groupBy("report_time").agg(F.sum("data_count").alias("s"))
    subs = (activity.assign_slots(t.data_sessions.filter(F.col("msisdn").isNotNull()), "open_time")
            .filter(F.col("report_time").isNotNull())
            .groupBy("report_time").agg(F.count_distinct("msisdn").alias("d")))
    assert rep.join(subs, "report_time").filter(F.col("s") < F.col("d")).count() == 0


@pytest.mark.parametrize("bucket", [7, 60, 100000])
def test_bucketed_neighbours_equal_plain_windows(spark, bucket):
    from pyspark.sql import Window
    from cellstats.plans.sequences import with_neighbours, with_row_number
    rnd = random.Random(bucket)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "a", "a", "b", "c", None])
        start = t0 + dt.timedelta(seconds=rnd.randint(0, 900))
        rt = rnd.choice([1, 2, 11, 17, None])
        rows.append((i, key, start, rt, f"v{i}"))
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz, rt int, v string")
    order = [F.col("t"), F.col("rt").isNull(), F.col("rt"), F.col("id")]
    got = with_neighbours(df, "k", order, "t", prev={"pv": "v"}, nxt={"nv": "v"}, first_flag="f", last_flag="l",
                          row_number="rn", bucket_seconds=bucket)
    got = with_row_number(got.withColumnRenamed("rn", "rn1"), "k", order, "t", "rn", bucket_seconds=bucket)
    assert got.filter(F.col("rn") != F.col("rn1")).count() == 0
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
                     F.lag("v").over(w).isNull().alias("f"), F.lead("v").over(w).isNull().alias("l"),
                     F.row_number().over(w).alias("rn"))
    g = {r["id"]: (r["pv"], r["nv"], r["f"], r["l"], r["rn"]) for r in got.collect()}
    x = {r["id"]: (r["pv"], r["nv"], r["f"], r["l"], r["rn"]) for r in want.collect()}
    assert g == x
