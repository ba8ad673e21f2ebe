"""Conversions between raw source strings and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    length,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, IntegralType, TimestampType

from daybook.functions import utc

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Regex fragments for an ISO 8601 timestamp.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:[+-]\d\d(?::?\d\d)?| ?[A-Z][\w/]*)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC. Return null for invalid input.

    A plain cast would use the session time zone and also accept strings like ``2025`` or ``12:30``.
    The first branch handles the most common format, so most values need only one regex match.
    """
    trimmed = btrim(text, lit(_WHITE_SPACE))
    time_padding = substring(lit("T00:00:00"), length(trimmed) - 9, 9)
    zoned_text = (
        when(text.rlike(rf"^{_DATE}{_MINUTES}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(trimmed.rlike(rf"^{_DATE}{_MINUTES}{_SECONDS}{_ZONE}\z"), trimmed)
        .when(
            trimmed.rlike(rf"^{_DATE}(?:{_MINUTES}(?:{_SECONDS})?)?\z"),
            concat(trimmed, time_padding, lit("Z")),
        )
    )
    return zoned_text.try_cast("timestamp")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-ddTHH:mm:ss``, appending microseconds if non-zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = epoch + expr("INTERVAL 1 SECOND") * utc.time_bucket(timestamp, 1)
    micros = pmod(unix_micros(timestamp), lit(utc.MICROS_PER_SECOND))
    micros_suffix = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(timestamp_ntz.cast("string"), lit(" "), lit("T")),
        when(micros > 0, micros_suffix).otherwise(""),
    )


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string as ``target_type``, returning null for invalid input.

    Integers are validated first, because a plain cast also ignores surrounding control characters.
    """
    if isinstance(target_type, TimestampType):
        return parse_timestamp(text)
    if isinstance(target_type, IntegralType):
        return when(text.rlike(r"^\s*+[+-]?[0-9]++\s*+\z"), text.try_cast(target_type))
    return text.try_cast(target_type)


def format_as_text(value: Column, source_type: DataType) -> Column:
    """Format a value as a string that round-trips through :func:`parse_text`."""
    return (
        format_timestamp(value)
        if isinstance(source_type, TimestampType)
        else value.cast("string")
    )
