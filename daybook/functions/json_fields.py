"""Extract the names and types of the top-level fields in a JSON line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)

# Reader options that disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "s"

# Maps a value's first character to its JSON type, after strings are prefixed with the marker.
_JSON_TYPE_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def field_types(line: Column) -> Column:
    """Return an array of ``(field_name, json_type)``, or null unless the line is one JSON object.

    Parsed as a map of strings, ``"1"`` and ``1`` are indistinguishable, so every string is first
    prefixed with a marker. The parser also ignores trailing text after a complete value, so the
    line is wrapped in an array that must end with an unmarked sentinel. For duplicate field names,
    the last value is used.
    """
    marked = regexp_replace(line, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    wrapped = concat(lit("["), marked, lit(',{"end":null}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    return _evaluate_once(parsed, _extract_first_object_fields)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _extract_first_object_fields(objects: Column) -> Column:
    is_single_object = (size(objects) == 2) & map_contains_key(get(objects, 1), "end")
    return when(
        is_single_object,
        _evaluate_once(reverse(map_entries(get(objects, 0))), _describe_fields),
    )


def _describe_fields(reversed_entries: Column) -> Column:
    deduplicated_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(reversed_entries["key"], entry["key"])
        == index + 1,
    )
    return transform(
        deduplicated_entries,
        lambda entry: struct(
            substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _json_type(value: Column) -> Column:
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")
