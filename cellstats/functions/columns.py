"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.  Timestamps are ``timestamp_ntz``
(wall-clock time without a zone); the arithmetic below never goes through the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- time ---------------------------------------------------------------------------------


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime``, ``date`` or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("SECOND", epoch(), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, epoch())


def add_seconds(ts: Column, seconds) -> Column:
    if not isinstance(seconds, Column):
        seconds = F.lit(int(seconds))
    return F.timestamp_add("SECOND", seconds, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds (may be negative)."""
    return F.timestamp_diff("SECOND", start, end)


def floor_time(ts: Column, step_seconds: int, origin_seconds: int = 0) -> Column:
    """Start of the ``step_seconds`` period holding ``ts``, periods aligned to ``origin``."""
    secs = epoch_seconds(ts) - F.lit(origin_seconds)
    start = F.floor(secs / F.lit(step_seconds)).cast("bigint") * F.lit(step_seconds)
    return from_epoch_seconds(start + F.lit(origin_seconds))


def slot_end(ts: Column, hours: int = 3, origin_seconds: int = 0) -> Column:
    """End of the half-open ``hours`` tumbling window holding ``ts``.

    Windows are aligned to midnight by default, so with 3 hours 02:59:59 falls in
    the slot ending 03:00 and 03:00:00 in the slot ending 06:00.  NULL stays NULL.
    """
    step = int(hours * 3600)
    return add_seconds(floor_time(ts, step, origin_seconds), step)


def day_start(ts: Column) -> Column:
    return floor_time(ts, 86400)


def month_start_date(ts: Column) -> Column:
    """First day of the calendar month, as a ``date``."""
    return F.trunc(F.to_date(ts), "month")


# --- text ---------------------------------------------------------------------------------


def blank_to_null(c: Column) -> Column:
    """Empty text means NULL in the source systems."""
    return F.nullif(c, F.lit(""))


def strip_leading_seven(c: Column) -> Column:
    """Remove one leading ``7`` (the country code) from a phone number."""
    return F.regexp_replace(c, r"^7", "")


# Digits among the last three characters of a value.
_LAST_THREE_DIGITS = r"(?s)[0-9](?=.{0,2}\z)"


def mask_last_three(c: Column) -> Column:
    """Replace every digit among the last three characters with ``*``."""
    return F.regexp_replace(c, _LAST_THREE_DIGITS, "*")


# A decimal literal: optional sign, digits with at most one '.', at least one digit,
# then an optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_literal(c: Column) -> Column:
    """True when the space-trimmed text is a decimal literal; NULL for NULL input."""
    return F.trim(c).rlike(DECIMAL_LITERAL)


def numeric_flag(c: Column) -> Column:
    """``'Y'`` for a valid number, NULL or empty text, else ``'N'``."""
    t = F.trim(c)
    return F.when(c.isNull() | (t == ""), F.lit("Y")).when(t.rlike(DECIMAL_LITERAL), F.lit("Y")).otherwise(F.lit("N"))


def parse_decimal(c: Column) -> Column:
    """The number in a decimal-literal text, else NULL (``'55,1'``, ``'n/a'``, ``'NaN'`` give NULL)."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def tac_of(imei: Column) -> Column:
    """Type allocation code: the first 8 characters of an IMEI."""
    return F.substring(imei, 1, 8)


# --- device buckets -----------------------------------------------------------------------

# Handset device types per report bucket, matched exactly (case and spaces included).
DEVICE_BUCKETS = {
    "phones": ["Phone"],
    "smartphones": ["Smartphone", "SmartPhone", "Mobile Phone/Feature phone"],
    "modems": ["USB modem", "Modem"],
    "routers": ["WLAN Router", "Router"],
    "tablets": ["Tablet"],
    "network_devices": ["Network device"],
    "data_cards": ["Data card"],
    "laptops": ["Laptop"],
}
OTHER_BUCKET = "others"
BUCKET_COLUMNS = ["phones", "smartphones", "modems", "routers", "tablets", "data_cards",
                  "network_devices", "laptops", "others"]


def device_bucket(device_type: Column) -> Column:
    expr = None
    for bucket, labels in DEVICE_BUCKETS.items():
        cond = device_type.isin(*labels)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(OTHER_BUCKET))


# --- geometry -----------------------------------------------------------------------------

EARTH_RADIUS_KM = 6371.0
DEG_TO_RAD = 0.0174532925  # degrees to radians, to the ten places that results are defined with


def sphere_distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the spherical law of cosines, argument clamped to [-1, 1]."""
    a = lat_a * DEG_TO_RAD
    b = lat_b * DEG_TO_RAD
    dlon = (lon_b - lon_a) * DEG_TO_RAD
    arg = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(dlon)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg))
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)


def bearing_to_complaint(st_lat: Column, st_lon: Column, c_lat: Column, c_lon: Column) -> Column:
    """Direction in degrees [0, 360) from the station towards the complaint.

    It is the initial bearing from the complaint to the station, turned by 180.
    """
    s = st_lat * DEG_TO_RAD
    c = c_lat * DEG_TO_RAD
    d = (st_lon - c_lon) * DEG_TO_RAD
    ang = F.atan2(F.sin(d) * F.cos(s), F.cos(c) * F.sin(s) - F.sin(c) * F.cos(s) * F.cos(d))
    return (F.degrees(ang) + F.lit(180.0)) % F.lit(360.0)


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / F.lit(86400.0)
