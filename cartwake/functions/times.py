"""Timestamp parsing, truncation and formatting, always in UTC."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from cartwake.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Spark's casts validate calendar dates but accept many formats, so these patterns enforce the format.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp. Returns null for invalid input."""
    text = as_column(text)
    epoch_seconds = (text.try_cast("timestamp_ntz") - expr(_EPOCH)).cast("long")
    return when(
        text.rlike(_TIMESTAMP_PATTERN + r"\z"), timestamp_seconds(epoch_seconds)
    )


def parse_day(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string as a date. Returns null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def start_of_day(day: date | str) -> Column:
    """Return a timestamp literal for midnight UTC at the start of ``day``."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return lit(datetime.combine(day, time.min, timezone.utc))


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def floor_time(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp. ``to_date`` would use the session time zone."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, truncating each timestamp to the second first."""
    return unix_seconds(end) - unix_seconds(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in milliseconds, truncating each timestamp to the millisecond first."""
    return unix_millis(end) - unix_millis(start)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(_EPOCH)).cast("string")
