"""Merge time intervals into sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from daybook.functions import utc


def merge_intervals(
    intervals_df: DataFrame,
    key: Sequence[str],
    start_column: str,
    end_column: str,
    gap_seconds: int,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals into sessions, splitting on gaps longer than ``gap_seconds``.

    The result has the same columns, so sessions can be merged again with later intervals.

    Intervals that start in the same ``gap_seconds`` time bucket always share a session. They are
    aggregated before the shuffle, so the window sees one row per bucket even for hot keys.
    """
    aggregates = [
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    buckets_df = intervals_df.groupBy(
        *key, utc.time_bucket(start_column, gap_seconds).alias("_slot")
    ).agg(*aggregates)

    key_window = Window.partitionBy(*key).orderBy("_slot")
    max_previous_end = F.max(end_column).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_cutoff_micros = unix_micros(start_column) - gap_seconds * utc.MICROS_PER_SECOND
    session_index = count_if("_opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets_df.withColumn(
            "_opens", gap_cutoff_micros > unix_micros(max_previous_end)
        )
        .withColumn("_session", session_index)
        .groupBy(*key, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
