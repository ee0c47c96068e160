"""Helpers for timezone-naive timestamps. None of these expressions depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
)

# The timestamp format of all payloads, as a Spark datetime pattern and as a regular expression.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal, rounded down to whole seconds."""
    return expr(f"INTERVAL '{duration // timedelta(seconds=1)}' SECOND")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def parse_wire_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, or return null if it is invalid or not in the exact wire format."""
    return when(text.rlike(_WIRE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def tidy_wire_time(text: Column) -> Column:
    """Normalize common format errors: a space instead of ``T``, a trailing ``Z`` and fractional seconds."""
    with_t_separator = regexp_replace(text, r"\A(.{10}) ", "$1T")
    return regexp_replace(with_t_separator, r"(\.\d+)?Z?\z", "")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a naive timestamp to microseconds since the Unix epoch."""
    return ((timestamp - time_literal(EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def to_instant(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC. Watermarks and time windows require an instant."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a naive UTC timestamp; the inverse of :func:`to_instant`."""
    return time_literal(EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    return timestamp - pmod(
        epoch_micros(timestamp), lit(interval // timedelta(microseconds=1))
    ) * expr(_MICROSECOND)


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the start of the week (Monday) for a timestamp column."""
    return trunc(day_of(column), "week")


def is_weekend(column: str) -> Column:
    """Check whether a timestamp or date column falls on a Saturday or Sunday."""
    return weekday(day_of(column)) >= 5
