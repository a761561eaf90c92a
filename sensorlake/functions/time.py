"""Time expressions that never depend on the session time zone.

Sensor times are UTC instants. Spark's ``hour``, ``to_date`` and friends read the
session time zone, so the lake's date parts are computed from epoch seconds
instead; the results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.config import MAX_EVENT_MILLIS, MIN_EVENT_MILLIS

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(numerator: Column, divisor: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    return ((numerator - F.pmod(numerator, F.lit(divisor))) / divisor).cast("long")


def event_time_from_millis(millis: str | Column) -> Column:
    """Whole-second timestamp of an epoch-millisecond value, null outside the valid range.

    The milliseconds are dropped toward zero (``millis div 1000``).
    """
    m = _col(millis)
    in_range = m.between(F.lit(MIN_EVENT_MILLIS), F.lit(MAX_EVENT_MILLIS))
    whole_seconds = ((m - m % 1000) / 1000).cast("long")
    return F.when(in_range, F.timestamp_seconds(whole_seconds))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(_floor_div(secs, _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return (F.pmod(secs, F.lit(_SECONDS_PER_DAY)) / _SECONDS_PER_HOUR).cast("int")


def utc_year(ts: str | Column) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: str | Column) -> Column:
    """Month (1-12) of a timestamp in UTC."""
    return F.month(utc_date(ts))


def utc_day(ts: str | Column) -> Column:
    """Day of month of a timestamp in UTC."""
    return F.dayofmonth(utc_date(ts))


def to_utc_micros(value: str | _dt.datetime) -> int:
    """Epoch microseconds of a UTC time given as ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * _SECONDS_PER_DAY + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal naming a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_utc_micros(value)))


def utc_date_before(value: str | _dt.datetime) -> _dt.date:
    """UTC calendar date of the last instant before a time."""
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=(to_utc_micros(value) - 1) // (_SECONDS_PER_DAY * 1_000_000))


def utc_date_of(value: str | _dt.datetime) -> _dt.date:
    """UTC calendar date of a time given as ISO text or a datetime."""
    micros = to_utc_micros(value)
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=micros // (_SECONDS_PER_DAY * 1_000_000))
