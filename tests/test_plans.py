"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, filters in the scan."""

import os

import pytest

from cellstats.plans import queries as q

PURE = ["assign_slots", "latest_per_subscriber", "classify_devices", "location_report", "data_report", "voice_report",
        "report_holes", "monthly_call_stats", "cell_monthly_quality", "subscriber_monthly_profile", "month_readiness",
        "task_status_summary", "masked_monthly_stats", "normalize_cdr", "drop_switch_duplicates", "enrich_calls",
        "flag_alarms", "attach_site_problems", "collapse_call_legs", "mask_numbers", "validate_numeric",
        "numeric_column_profile", "unknown_cell_audit", "unknown_tac_audit", "cell_key_audit", "alarm_call_impact",
        "approx_cell_subscribers", "late_row_audit", "match_sectors", "match_sectors_window", "site_priority",
        "site_scores", "site_scores_as_of", "assign_best_site", "assign_hotspots", "top_complaint_sites",
        "scan_window", "lifecycle_plan", "cell_hourly_load", "site_downtime", "site_movement", "coverage_gaps",
        "complaint_investigation"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_time_window_reaches_the_scan(spark, data_dir):
    plan = _plan(q.scan_window(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date" in plan


def test_projection_reaches_the_scan(spark, data_dir):
    plan = _plan(q.voice_report(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<record_id:bigint,event_date:timestamp_ntz,rec_type:int,msisdn:string,lac:bigint,cellid" in scan
    assert "exchange_id" not in scan and "calling_imei" not in scan
