"""What the call history looks up by cell; calls, cells and alarms are made up for the test."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cellstats.operators.history import ALARM, NO_ALARM, call_history
from cellstats.sources.ingest import VOICE_SCHEMA

NIGHT = dt.datetime(2026, 3, 1, 23, 50)
CELLS = ("site_id long, lac long, cell_id long, bs_type string, band string, latitude double, longitude double, problem_index long")
ALARMS = "site_id long, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz, prdv_time_stop_webmap timestamp_ntz"


def history(spark):
    at = [(1, 10, 1, 60), (2, 10, 1, 1200), (3, 20, 1, 1200), (4, None, None, 60), (5, 99, 9, 60), (6, 10, None, 60)]
    rows = [(k, NIGHT, 1, f"7{k}", "75", lasts, lac, cell) for k, lac, cell, lasts in at]
    made = spark.createDataFrame(rows, "record_id long, event_date timestamp_ntz, rec_type int, msisdn string, called_number string, "
                                       "mcz_duration long, lac long, cellid long")
    voice = made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in VOICE_SCHEMA))
    cells = spark.createDataFrame([(7, 10, 1, "LTE", "800", 1.0, 2.0, 3), (8, 10, 1, "GSM", "900", 5.0, 6.0, 4), (9, 20, 1, "GSM", "900", 3.0, 4.0, None),
                                   (6, 0, 0, "GSM", "900", 7.0, 8.0, 4)], CELLS)
    alarms = spark.createDataFrame([(7, NIGHT + dt.timedelta(minutes=15), NIGHT + dt.timedelta(hours=1), None),
                                    (9, NIGHT - dt.timedelta(days=3), NIGHT - dt.timedelta(days=2), None)], ALARMS)
    codes = spark.createDataFrame([], "clearcode string, category string, description_full string")
    handsets = spark.createDataFrame([], "tac string, marketing_name string, model_name string, band string")
    problems = spark.createDataFrame([(0, "-", "none"), (3, "p3", "three"), (4, "p4", "four")], "problem_index long, problem_desc_short string, problem_desc string")
    return call_history(voice, codes, cells, handsets, alarms, problems, NIGHT - dt.timedelta(days=9), NIGHT + dt.timedelta(days=9))


def test_site_problem_and_alarm_of_each_call(spark):
    got = {r.record_id: (r.site_id, r.bs_type, r.problem_desc, r.alarms) for r in history(spark).collect()}
    assert got == {1: (7, "LTE", "three", NO_ALARM), 2: (7, "LTE", "three", ALARM), 3: (9, "GSM", "none", NO_ALARM),
                   4: (None, "-", "four", NO_ALARM), 5: (None, "-", "none", NO_ALARM), 6: (None, "-", "none", NO_ALARM)}


def test_calls_are_shuffled_once_for_all_that_depends_on_the_cell(spark, capsys):
    """The other three lookups are by handset, clear code and problem."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "200"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        history(spark).explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*called_number", capsys.readouterr().out)) == 4
