"""Run timestamps and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)


def to_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be UTC, and None defaults to now."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal, so that task retries and separate writes see the same value."""
    return lit(to_utc(dt))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    duration_micros = lit(duration // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, duration_micros), duration_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
