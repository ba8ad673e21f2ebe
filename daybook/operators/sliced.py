"""Skew-resistant window operations that never send all rows of a key to a single task.

A window partitioned by user sends a user with a third of the rows to one task. Here each key's
rows are split into time slices that are processed independently. State that crosses slices (an
adjacent row, an opening balance) is computed from one aggregate row per slice and added to each
slice as a boundary row. The number of aggregate rows per key is bounded by the time range covered.

Timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from daybook.functions import utc
from daybook.session import estimate_shuffle_partitions
from daybook.sources.scratch import materialize, release

SLICE = "_slice"

# Sorts a boundary row before (-1) or after (1) the slice's data rows (0).
_IS_BOUNDARY = "_edge"


def with_next(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    name: str,
    *tie_breakers: Column,
) -> DataFrame:
    """Add a struct of ``columns`` from the next row of each key, or null for its last row.

    Rows are ordered by ``columns`` (the first must be a timestamp), then by ``tie_breakers``.
    """
    return _with_adjacent_row(rows, key, columns, name, *tie_breakers, side=1)


def with_previous(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """Like :func:`with_next`, but for the previous row."""
    return _with_adjacent_row(rows, key, columns, name, side=-1)


def with_running_totals(
    rows: DataFrame,
    time_col: str,
    value_col: str,
    totals: Mapping[str, Sequence[str]],
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add a cumulative sum of ``value_col`` for each ``{name: key}`` entry in ``totals``.

    Sums run up to and including each row's timestamp. Each key must extend the previous one, so
    that all totals share one shuffle of the rows. Without ``slice_seconds``, slices are range
    partitions of roughly equal size, which also spreads a burst within a single hour. The slice
    and task counts then scale with the row count, which keeps each task's sorts small.
    """
    first_key = next(iter(totals.values()))
    num_partitions = None
    if slice_seconds:
        sliced_df = rows.withColumn(SLICE, utc.time_bucket(time_col, slice_seconds))
    else:
        materialized_df = materialize(rows)
        num_partitions = estimate_shuffle_partitions(
            rows.sparkSession, materialized_df.count()
        )
        partitioned_df = materialized_df.repartitionByRange(
            num_partitions, *first_key, time_col
        )
        sliced_df = materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))
        release(materialized_df)
    result_df = sliced_df.withColumns(
        {_IS_BOUNDARY: lit(0), **{name: col(value_col) for name in totals}}
    )
    for name, key in totals.items():
        preceding_window = (
            Window.partitionBy(*key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        opening_balances_df = (
            sliced_df.groupBy(*key, SLICE)
            .agg(F.sum(value_col).alias(name))
            .withColumns(
                {name: F.sum(name).over(preceding_window), _IS_BOUNDARY: lit(-1)}
            )
            .filter(col(name) != 0)
        )
        result_df = result_df.unionByName(opening_balances_df, allowMissingColumns=True)
    if num_partitions:
        result_df = result_df.repartition(num_partitions, *first_key, SLICE)
    for name, key in totals.items():
        running_window = Window.partitionBy(*key, SLICE).orderBy(_IS_BOUNDARY, time_col)
        result_df = result_df.withColumn(name, F.sum(name).over(running_window))
    return result_df.filter(col(_IS_BOUNDARY) == 0).drop(SLICE, _IS_BOUNDARY)


def _with_adjacent_row(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    name: str,
    *tie_breakers: Column,
    side: int,
) -> DataFrame:
    boundary_agg, offset_fn = (F.min, lead) if side > 0 else (F.max, lag)
    sliced_df = rows.withColumns(
        {
            SLICE: utc.time_bucket(columns[0], utc.SECONDS_PER_HOUR),
            _IS_BOUNDARY: lit(0),
            name: struct(*columns),
        }
    )
    cross_slice_window = Window.partitionBy(*key).orderBy(SLICE)
    boundary_df = (
        sliced_df.groupBy(*key, SLICE)
        .agg(boundary_agg(name).alias(name))
        .withColumns(
            {name: offset_fn(name).over(cross_slice_window), _IS_BOUNDARY: lit(side)}
        )
        .filter(isnotnull(name))
    )
    slice_window = Window.partitionBy(*key, SLICE).orderBy(
        _IS_BOUNDARY, *columns, *tie_breakers
    )
    return (
        sliced_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(name, offset_fn(name).over(slice_window))
        .filter(col(_IS_BOUNDARY) == 0)
        .drop(SLICE, _IS_BOUNDARY)
    )
