"""Assign consecutive row numbers without a global window, and use them to pair adjacent rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lead,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from daybook.sources.scratch import materialize

# monotonically_increasing_id stores the partition id above this many bits of row number.
_ROW_BITS = 33
# Consecutive rows are paired in blocks of 2**12.
_BLOCK_BITS = 12


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number rows from 0 in the given order.

    Each partition of a distributed sort is numbered independently. The result is materialized to
    keep the numbers stable, and only one count per partition is collected to compute the offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_column, offset + col(output_column).bitwiseAND(2**_ROW_BITS - 1)
    )


def pair_consecutive_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Pair each row's key and ``value_columns`` with the following row's values in ``next``.

    The last row of each key is dropped. The distributed sort picks its range boundaries by
    sampling, so partitions stay balanced even if all of a key's rows share one timestamp. Each
    block also includes the first row of the next block, so pairs can cross block boundaries.
    """
    row_block, previous_row_block = (
        shiftright(col("_number") - offset, _BLOCK_BITS) for offset in (0, 1)
    )
    block_window = Window.partitionBy("_block").orderBy("_number")
    return (
        add_row_numbers(df, [*key, *order_by], "_number")
        .withColumn("_block", explode(sequence(previous_row_block, row_block)))
        .withColumn("_next_key", lead(struct(*key)).over(block_window))
        .withColumn("next", lead(struct(*value_columns)).over(block_window))
        .filter(col("_next_key") == struct(*key))
        .select(*key, *value_columns, "next")
    )
