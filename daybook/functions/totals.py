"""Overflow-safe sums of 64-bit integers.

Partial sums are kept as wide decimals, including when persisted. Only the final total is cast back
to long, and a total that overflows becomes null without affecting other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def sum_as_decimal(column: Column | str) -> Column:
    """Sum a column as a wide decimal that is safe to aggregate further."""
    return F.sum(
        (col(column) if isinstance(column, str) else column).cast(WIDE_DECIMAL_TYPE)
    )


def sum_as_long(column: Column | str) -> Column:
    """Sum a column as a 64-bit integer, returning null on overflow."""
    return sum_as_decimal(column).try_cast("long")


def cast_sum_to_long(totals: DataFrame, column: str = "total_ms") -> DataFrame:
    """Cast a column of decimal sums to long, returning null on overflow."""
    return totals.withColumn(column, col(column).try_cast("long"))
