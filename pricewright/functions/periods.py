"""Truncate timestamps to UTC hours, days and weeks, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds (``unix_micros``), which round-trip between Spark and Python."""
    return (timestamp.astimezone(UTC) - _EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Inverse of ``to_micros``."""
    return _EPOCH + micros * MICROSECOND


def period_start(timestamp: Column, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its interval. Intervals are aligned to 1970-01-01 00:00 UTC."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(timestamp, timedelta(hours=1))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
