"""Array expressions that scale to texts with a large number of matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would recompute it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        zero = lit(0)
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - offset), zero))
        )

    def scan(array: Column) -> Column:
        last_step = log2(size(array).cast("double") + 0.5).cast("int")
        return aggregate(
            sequence(lit(0), greatest(last_step, lit(0))), array, scan_step
        )

    return let(values, scan)


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10 of a non-empty digit string. Valid card numbers give zero."""

    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.ascii(digits.substr(-position, lit(1))) - ord("0")
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return acc + when(position % 2 == 0, doubled).otherwise(digit)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10
