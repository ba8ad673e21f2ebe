"""Delivery health checks: missing drops, volume anomalies, late events and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    unix_date,
    when,
)

from daybook.columns import SNAPSHOT_DATE, EVENT_DATE, FIRST_DELIVERED
from daybook.declaration import Feed
from daybook.operators import refine


def build_delivery_calendar(raw_df: DataFrame) -> DataFrame:
    """Build a date spine from the first drop to the last, including dates with no drop."""
    date_range_df = raw_df.agg(
        F.min(SNAPSHOT_DATE).alias("first"), F.max(SNAPSHOT_DATE).alias("last")
    )
    return date_range_df.select(
        explode(sequence(unix_date("first"), unix_date("last")))
    ).select(date_from_unix_date("col").alias(SNAPSHOT_DATE))


def row_counts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count the delivered, rejected, superseded and kept rows in each drop."""
    is_valid = feed.is_valid()
    keys_df = refine.cast_raw_rows(feed, raw_df).select(
        SNAPSHOT_DATE,
        is_valid.alias("_valid"),
        *(when(is_valid, col(name)).alias(name) for name in feed.key),
    )
    row_count = col("count")
    return (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.sum(row_count).alias("delivered_rows"),
            F.sum(when(col("_valid"), 0).otherwise(row_count)).alias("rejected_rows"),
            F.sum(when(col("_valid"), row_count - 1).otherwise(0)).alias(
                "superseded_rows"
            ),
            count_if("_valid").alias("kept_rows"),
        )
    )


def check_delivery_volume(
    feed: Feed,
    raw_df: DataFrame,
    lookback_days: int = 7,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Return :func:`row_counts` for every calendar date, with a volume ``status``.

    The baseline, ``usual_rows``, is the mean row count of the drops in the preceding
    ``lookback_days``. The status is ``missing`` if no rows arrived, ``low`` below ``min_ratio``
    times the baseline, ``high`` above ``max_ratio`` times the baseline, and ``ok`` otherwise.
    """
    baseline_df = (
        raw_df.groupBy(SNAPSHOT_DATE)
        .count()
        .withColumn("ahead", explode(sequence(lit(1), lit(lookback_days))))
        .groupBy(date_add(SNAPSHOT_DATE, "ahead").alias(SNAPSHOT_DATE))
        .agg(avg("count").alias("usual_rows"))
    )
    delivered_rows = col("delivered_rows")
    status = (
        when(delivered_rows == 0, "missing")
        .when(delivered_rows < col("usual_rows") * min_ratio, "low")
        .when(delivered_rows > col("usual_rows") * max_ratio, "high")
        .otherwise("ok")
    )
    daily_counts_df = (
        build_delivery_calendar(raw_df)
        .join(row_counts(feed, raw_df), SNAPSHOT_DATE, "left")
        .fillna(0)
    )
    return daily_counts_df.join(baseline_df, SNAPSHOT_DATE, "left").withColumn(
        "status", status
    )


def find_late_events(silver_df: DataFrame) -> DataFrame:
    """Return Silver events delivered after their event date, with a ``days_late`` column."""
    return silver_df.withColumn(
        "days_late", datediff(SNAPSHOT_DATE, EVENT_DATE)
    ).filter(col("days_late") > 0)


def measure_completeness(events_df: DataFrame) -> DataFrame:
    """Count deduplicated events per event date by days to first delivery, with running totals."""
    delivery_lag_days = greatest(datediff(FIRST_DELIVERED, EVENT_DATE), lit(0))
    event_date_window = Window.partitionBy(EVENT_DATE)
    return (
        events_df.filter(isnotnull(EVENT_DATE))
        .groupBy(EVENT_DATE, delivery_lag_days.alias("days_after"))
        .agg(count("*").alias("plays"))
        .withColumn(
            "plays_so_far", F.sum("plays").over(event_date_window.orderBy("days_after"))
        )
        .withColumn(
            "share_so_far", col("plays_so_far") / F.sum("plays").over(event_date_window)
        )
    )
