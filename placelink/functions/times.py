"""Timestamp and UTC time-bucketing functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROS_PER_HOUR = 3_600_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def period_number(timestamp: Column | str, hours: int) -> Column:
    """Return the number of complete periods of length ``hours`` since the Unix epoch."""
    return F.floor(F.unix_micros(timestamp) / (hours * MICROS_PER_HOUR))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(period_number(timestamp, 1) * MICROS_PER_HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, 24).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
