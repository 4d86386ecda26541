"""Timestamp, date and duration helpers. Day boundaries use the session time zone, which the library pins to UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_trunc, lit, timestamp_micros, unix_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000


def audit_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of`` or the current time. Call once per run; ``current_timestamp()`` changes between actions."""
    return as_of or datetime.now(UTC)


def timestamp_literal(value: datetime | None) -> Column:
    """Build a timestamp literal that is exact even for sentinels like 0001-01-01, which ``lit`` shifts by two days."""
    micros = (
        None
        if value is None
        else (value.astimezone(UTC) - EPOCH) // timedelta(microseconds=1)
    )
    return timestamp_micros(lit(micros).cast("long"))


def day_bucket(time: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return date_trunc("day", time)


def duration_micros(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def duration_seconds(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, or null if either is null."""
    return duration_micros(start, end) / MICROS_PER_SECOND
