"""Calls during alarms against checking every alarm of every call; the rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellstats.operators.outages import ALARM, NO_ALARM, alarm_intervals, last_outages, with_alarm_flag
from cellstats.operators.history import collapse_call_legs

T0 = dt.datetime(2026, 3, 1)
ALARMS = "alarm_id long, site_id long, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz, prdv_time_stop_webmap timestamp_ntz"
CALLS = "record_id long, site_id long, start timestamp_ntz, end timestamp_ntz"


def hours(h):
    return T0 + dt.timedelta(hours=h)


def made_up(seed):
    r = random.Random(seed)
    alarms = []
    for k in range(120):
        begin = r.randrange(0, 400) / 2
        stop = r.choice([None, hours(begin + r.choice([0, 0.5, 3, 30, 100])), hours(begin - 1)])
        forecast = r.choice([None, hours(begin + 1), dt.datetime(9999, 12, 31)]) if k % 15 == 0 else None
        alarms.append((k, r.randrange(12), hours(begin), stop, forecast))
    calls = [(k, r.choice([None, *range(14)]), hours(a := r.randrange(0, 500) / 2), hours(a + r.choice([0, 0.5, 5, 60]))) for k in range(800)]
    return alarms + alarms[:9], calls


@pytest.mark.parametrize("overlap", [False, True])
def test_flags_equal_checking_every_alarm(spark, overlap):
    alarms, calls = made_up(1)

    def hit(site, start, end):
        spans = [(s, stop or forecast) for _, at, s, stop, forecast in alarms if at == site and (stop or forecast)]
        if overlap:
            return any(s <= end and e >= start for s, e in spans if s <= e)
        return any(s <= start <= e or s <= end <= e for s, e in spans)

    want = {k: ALARM if site is not None and hit(site, s, e) else NO_ALARM for k, site, s, e in calls}
    got = with_alarm_flag(spark.createDataFrame(calls, CALLS), alarm_intervals(spark.createDataFrame(alarms, ALARMS)), ["site_id"], overlap=overlap)
    assert dict(got.select("record_id", "alarms").collect()) == want and got.count() == len(calls)
    assert 50 < list(want.values()).count(ALARM) < 750


def test_an_alarm_without_a_foreseeable_end_is_one_row(spark):
    alarms = spark.createDataFrame([(1, 5, hours(3), None, dt.datetime(9999, 12, 31)), (2, 5, hours(9), hours(10), None)], ALARMS)
    outages = alarm_intervals(alarms)
    assert [tuple(r) for r in outages.collect()] == [(5, hours(3), dt.datetime(9999, 12, 31))]
    days = spark.createDataFrame([(5, dt.date(2030, 1, 1)), (5, dt.date(2026, 2, 1)), (6, dt.date(2030, 1, 1))], "site_id long, day date")
    assert [(r.day.year, len(r.outages)) for r in last_outages(days, outages, ["site_id"]).collect()] == [(2030, 1)]


def test_of_equal_types_at_one_start_the_lower_record_stays(spark):
    rows = [(7, "s", 1, hours(1), hours(1), 0), (4, "s", 1, hours(1), hours(1), 0), (5, "s", 2, hours(1), hours(1), 0), (9, "s", 1, hours(3), hours(3), 0)]
    calls = spark.createDataFrame(rows, "record_id long, subscriber string, rec_type int, start timestamp_ntz, end timestamp_ntz, duration long")
    for bucket in (3600, None):
        assert sorted(r.record_id for r in collapse_call_legs(calls, bucket).collect()) == [4, 9]


def test_ordering_in_one_task_gives_the_same_neighbours(spark):
    r = random.Random(5)
    rows = [(k, r.choice("ab"), r.choice([1, 2, 11, 12, 17, None]), hours(a := r.randrange(900) / 30), hours(a + r.random() / 5), r.randrange(9)) for k in range(400)]
    calls = spark.createDataFrame(rows, "record_id long, subscriber string, rec_type int, start timestamp_ntz, end timestamp_ntz, duration long")
    kept = [collapse_call_legs(calls, b, number_as="id").select("record_id", "id").orderBy("record_id").collect() for b in (3600, None)]
    assert kept[0] == kept[1] and 10 < len(kept[0]) < 400
