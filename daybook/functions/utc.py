"""Date and time arithmetic in UTC.

Spark's built-in ``to_date`` and ``date_trunc`` depend on the session time zone. These functions use
epoch microseconds instead, so a timestamp maps to the same date in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_add,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    when,
)

# Durations in seconds.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MICROS_PER_SECOND = 1_000_000

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket; negative before 1970."""
    micros = unix_micros(timestamp)
    width = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), lit(24))


def start_of_week(day: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(day, "week")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def next_midnight_day(timestamp: Column | str) -> Column:
    """Return the date of the first UTC midnight at or after a timestamp."""
    return date_add(day_of(timestamp_micros(unix_micros(timestamp) - 1)), 1)


def add_millis(timestamp: Column | str, millis: Column | str) -> Column:
    """Add milliseconds to a timestamp, clamping to Spark's maximum timestamp on overflow."""
    micros = unix_micros(timestamp)
    remainder = pmod(micros, lit(1000))
    total_millis = try_add(call_function("div", micros - remainder, lit(1000)), millis)
    total_micros = try_add(try_multiply(total_millis, lit(1000)), remainder)
    overflow_fallback = when(
        isnotnull(timestamp) & isnotnull(millis), _MAX_TIMESTAMP_MICROS
    )
    return timestamp_micros(coalesce(total_micros, overflow_fallback))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros - pmod(micros, lit(1000)), lit(1000))
