"""Timestamp parsing and arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session or system time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

_EPOCH = date(1970, 1, 1)

# Accepted formats. The patterns only check syntax; the subsequent cast rejects out-of-range values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,9})?"
_UTC_TIMESTAMP_PATTERN = (
    rf"^ *{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?:{_SECONDS_PATTERN})?)? *\z"
)
_ZONED_TIMESTAMP_PATTERN = (
    rf"^ *{_DATE_PATTERN}[ T]\d\d:\d\d{_SECONDS_PATTERN}(?:Z|[+-]\d\d:\d\d) *\z"
)
_EPOCH_NANOS_PATTERN = r"^\d+\z"
_LEADING_DATE_PATTERN = rf"^ *({_DATE_PATTERN})(?:[ T]|\z)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Return a UTC timestamp literal. ``F.lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def midnight_lit(day: date) -> Column:
    return timestamp_lit(datetime(day.year, day.month, day.day))


def from_epoch_micros(epoch_micros: Column) -> Column:
    return timestamp_add("MICROSECOND", epoch_micros, midnight_lit(_EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval since the epoch, which sorts like the timestamp and can be negated to sort descending."""
    return timestamp - midnight_lit(_EPOCH)


def to_zoned(timestamp: Column) -> Column:
    """Convert to the ``timestamp`` type that watermarks require. A cast would apply the session time zone."""
    return timestamp_micros(micros_between(midnight_lit(_EPOCH), timestamp))


def from_zoned(timestamp: Column) -> Column:
    return from_epoch_micros(unix_micros(timestamp))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains the timestamp."""
    # A zone offset can put a timestamp just before year 1; adding a day keeps the dividend non-negative.
    return call_function(
        "div", timestamp - midnight_lit(date.min) + lit(timedelta(days=1)), lit(width)
    )


def parse_visit_time(text: Column) -> Column:
    """Parse a raw visit timestamp, truncated to microseconds; return null if it is unparseable.

    All-digit strings are epoch nanoseconds. Other strings must be an ISO date with an optional time. A zone
    offset may follow the seconds, in which case the value is converted to UTC.
    """
    return (
        when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_EPOCH_NANOS_PATTERN),
            from_epoch_micros(call_function("div", text.try_cast("long"), lit(1000))),
        )
        .when(
            text.rlike(_ZONED_TIMESTAMP_PATTERN),
            from_zoned(text.try_cast("timestamp_ltz")),
        )
    )


def time_format(text: Column, parsed: Column) -> Column:
    """Classify the format of a raw timestamp as ``missing``, ``unreadable``, ``epoch`` or ``text``."""
    return (
        when(text.isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .when(text.rlike(_EPOCH_NANOS_PATTERN), "epoch")
        .otherwise("text")
    )


def parse_signup_day(text: Column) -> Column:
    """Parse the leading ISO date of a signup string, ignoring any time or zone offset after it."""
    return regexp_extract(text, _LEADING_DATE_PATTERN, 1).try_cast("date")
