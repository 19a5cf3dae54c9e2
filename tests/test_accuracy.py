"""Approximate queries against exact answers, and the composed history against its steps."""

import os

from pyspark.sql import functions as F

from cellstats.operators import geo
from cellstats.plans import queries as q
from cellstats.sources.tables import Tables


def test_approx_subscribers_within_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    est = q.approx_cell_subscribers(spark, root)
    v = Tables(spark, root).vlr_records.filter(F.col("msisdn").isNotNull())
    exact = v.groupBy(F.to_date("date_occurrence").alias("day"), "lac", "cellid").agg(
        F.count_distinct("msisdn").alias("n"))
    j = est.join(exact, [est["day"].eqNullSafe(exact["day"]), est["lac"].eqNullSafe(exact["lac"]),
                         est["cellid"].eqNullSafe(exact["cellid"])], "full")
    rel = F.abs(F.col("subscribers_est") - F.col("n")) / F.col("n")
    stats = j.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n").isNull() | F.col("subscribers_est").isNull()).alias("missing"),
                  F.count_if(rel <= 0.05).alias("close"), F.max(rel).alias("worst")).first()
    assert stats["missing"] == 0
    assert stats["close"] >= 0.95 * stats["rows"] and stats["worst"] <= 0.15


def test_approx_threshold_share(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, root)
    out = q.approx_hotspot_threshold(spark, root).first()
    m = geo.match_sectors_window(t.complaints, t.cell_sites, None, q.WINDOW_START, q.WINDOW_END)
    best = geo.best_scores(m, geo.site_scores_as_of(m, None, q.WINDOW_END))
    n = best.count()
    assert out["matched"] == n
    if n < 100:
        assert abs(out["threshold"] - geo.exact_quantile(best, "best_e", 0.9)) < 1e-9
    else:
        share = best.filter(F.col("best_e") <= out["threshold"]).count() / n
        assert 0.89 <= share <= 0.91


def test_history_matches_its_steps(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    hist = q.call_history(spark, root).select("record_id", "subscriber", "prev_b_num", "weight", "unix_time")
    steps = q.call_sequence_features(spark, root)
    # the history applies display defaults before taking the counterpart, so a missing
    # caller may show as the "undefined" text there
    got = {r["record_id"]: (r["subscriber"], r["prev_b_num"], r["weight"], r["unix_time"]) for r in hist.collect()}
    want = {r["record_id"]: (r["subscriber"], r["prev_b_num"], r["weight"], r["unix_time"]) for r in steps.collect()}
    assert got.keys() == want.keys()
    for k, (sub, prev, weight, unix) in want.items():
        g = got[k]
        assert (g[0], g[2], g[3]) == (sub, weight, unix)
        assert g[1] == prev or (prev is None and g[1] == "Не определен")
    ids = q.call_history(spark, root).groupBy("subscriber").agg(F.min("id").alias("lo"), F.count_distinct("id").alias("n"),
                                                                F.count(F.lit(1)).alias("rows"))
    assert ids.filter((F.col("lo") < 1) | (F.col("n") != F.col("rows"))).count() == 0
