"""Transform a feed's raw text into clean rows and rejected rows.

Rows are always cast, then validated, then deduplicated, so a newer invalid row never replaces
a valid one. ``raw_df`` is any DataFrame with the feed's string columns and ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from daybook.columns import (
    SNAPSHOT_DATE,
    EFFECTIVE_AT,
    EVENT_DATE,
    FAILED_RULES,
    FIRST_DELIVERED,
    LAST_DELIVERED,
)
from daybook.declaration import DimensionFeed, EventFeed, Feed
from daybook.functions import utc
from daybook.operators.cleaning import cast_to_schema, keep_latest, split_valid_invalid
from daybook.operators.skew import preaggregate_hot_keys


def cast_raw_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Cast every row to the feed's schema, keeping its snapshot date."""
    return cast_to_schema(raw_df, feed.schema, keep=[SNAPSHOT_DATE])


def get_valid_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass every validation rule, including duplicates."""
    valid_df, _ = split_valid_invalid(cast_raw_rows(feed, raw_df), feed.is_valid())
    return valid_df


def rejected_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that fail validation, including duplicates, with their failed rules."""
    _, invalid_df = split_valid_invalid(cast_raw_rows(feed, raw_df), feed.is_valid())
    return invalid_df.withColumn(FAILED_RULES, feed.failed_rules())


def with_event_date(feed: EventFeed, typed_df: DataFrame) -> DataFrame:
    """Add the date on which each event occurred, regardless of its delivery date."""
    return typed_df.withColumn(EVENT_DATE, utc.day_of(feed.event_time))


def with_change_time(feed: DimensionFeed, typed_df: DataFrame) -> DataFrame:
    """Add the time at which each row took effect."""
    return typed_df.withColumn(EFFECTIVE_AT, coalesce(*feed.change_time))


def build_daily_events(
    feed: EventFeed, raw_df: DataFrame, *, in_ranges: bool = False
) -> DataFrame:
    """Build silver events: the latest valid row per key in each daily drop.

    With ``in_ranges``, the result is range-partitioned, so each task holds few dates and can be
    written without another shuffle.
    """
    return deduplicate_per_drop(feed, get_valid_rows(feed, raw_df), in_ranges=in_ranges)


def deduplicate_per_drop(
    feed: EventFeed, valid_df: DataFrame, *, in_ranges: bool = False
) -> DataFrame:
    """Build silver events by deduplicating already typed and validated rows within each drop."""
    key = [SNAPSHOT_DATE, *feed.key]
    candidates_df = valid_df.select(*feed.schema.names, SNAPSHOT_DATE)

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_latest(df, key, feed.order, cluster_by_key=in_ranges)

    if in_ranges:
        candidates_df = preaggregate_hot_keys(
            candidates_df, key, deduplicate
        ).repartitionByRange(*key)
    return with_event_date(feed, deduplicate(candidates_df)).select(
        *feed.silver_schema.names
    )


def build_distinct_events(
    feed: EventFeed, raw_df: DataFrame, last_column: str | None = None
) -> DataFrame:
    """Return the latest valid row per key across all drops, with its first and last delivery dates.

    ``last_column`` names the last column needed. Later columns and the delivery dates are pruned
    before the shuffle. Later columns only break ties between rows equal in all earlier ones.
    """
    if last_column:
        leading_columns = feed.schema.names[: feed.schema.names.index(last_column) + 1]
        columns = list(dict.fromkeys([*leading_columns, *feed.key, *feed.order]))
        candidates_df = get_valid_rows(feed, raw_df).select(*columns)
        latest_df = keep_latest(
            candidates_df, feed.key, feed.order, cluster_by_key=True
        )
        return (
            with_event_date(feed, latest_df)
            if feed.event_time in columns
            else latest_df
        )
    delivery_dates = {
        FIRST_DELIVERED: col(SNAPSHOT_DATE),
        LAST_DELIVERED: col(SNAPSHOT_DATE),
    }
    return deduplicate_across_drops(
        feed, get_valid_rows(feed, raw_df).withColumns(delivery_dates)
    )


def deduplicate_across_drops(feed: EventFeed, events_df: DataFrame) -> DataFrame:
    """Deduplicate events by key and merge their delivery dates. The output is also valid input.

    The result is clustered by key, so a lookup in a key index needs no extra shuffle.
    """
    date_aggregates = {FIRST_DELIVERED: F.min, LAST_DELIVERED: F.max}
    candidates_df = events_df.select(*feed.schema.names, *date_aggregates)
    latest_df = keep_latest(
        candidates_df,
        feed.key,
        feed.order,
        combine=date_aggregates,
        cluster_by_key=True,
    )
    return with_event_date(feed, latest_df).select(
        *feed.schema.names, EVENT_DATE, *date_aggregates
    )


def build_daily_snapshots(feed: DimensionFeed, raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per key in each extract, with its change time."""
    valid_df = with_change_time(feed, get_valid_rows(feed, raw_df))
    return keep_latest(valid_df, [SNAPSHOT_DATE, *feed.key], [EFFECTIVE_AT])


def build_snapshot(feed: DimensionFeed, raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per key in a single extract, clustered for a join on the key."""
    valid_df = with_change_time(feed, get_valid_rows(feed, raw_df)).drop(SNAPSHOT_DATE)
    return keep_latest(valid_df, feed.key, [EFFECTIVE_AT], cluster_by_key=True)
