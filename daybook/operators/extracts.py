"""Change data capture across consecutive full extracts of a dimension.

Windows are partitioned by key and run after deduplication, so they hold at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from daybook.columns import SNAPSHOT_DATE, EFFECTIVE_AT
from daybook.declaration import DimensionFeed
from daybook.operators import refine
from daybook.operators.scd2 import differs

_NEXT_SNAPSHOT_DATE = "_next_day"


def build_change_feed(
    feed: DimensionFeed, raw_df: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between the valid rows of consecutive extracts.

    An update is a difference in any of ``compare_columns``; ``changed_columns`` lists those that
    differ. A delete carries the row's last known values.
    """
    key_window = Window.partitionBy(*feed.key).orderBy(SNAPSHOT_DATE)
    snapshots_df = _with_next_snapshot_date(
        refine.build_daily_snapshots(feed, raw_df), raw_df
    ).select(
        *feed.key,
        SNAPSHOT_DATE,
        _NEXT_SNAPSHOT_DATE,
        struct(*compare_columns).alias("now"),
    )
    was_present = lag(_NEXT_SNAPSHOT_DATE).over(key_window) == col(SNAPSHOT_DATE)
    with_previous_df = snapshots_df.withColumns(
        {
            "before": when(was_present, lag("now").over(key_window)),
            "leaves": _missing_from_next_extract(key_window),
        }
    )
    old, new = col("before"), col("now")
    changed_columns = concat_ws(
        ",", *(when(differs(old, new, [name]), name) for name in compare_columns)
    )

    def build_change(
        condition: Column,
        date_column: str,
        operation: str,
        detail: Column | None = None,
    ) -> Column:
        return struct(
            col(date_column).alias(SNAPSHOT_DATE),
            when(condition, operation).alias("operation"),
            (lit(None) if detail is None else detail).alias("changed_columns"),
        )

    changes = array(
        build_change(old.isNull(), SNAPSHOT_DATE, "insert"),
        build_change(
            old.isNotNull() & (changed_columns != ""),
            SNAPSHOT_DATE,
            "update",
            changed_columns,
        ),
        build_change(col("leaves"), _NEXT_SNAPSHOT_DATE, "delete"),
    )
    return (
        with_previous_df.select(*feed.key, "now", inline(changes))
        .filter(isnotnull("operation"))
        .select(SNAPSHOT_DATE, *feed.key, "operation", "now.*", "changed_columns")
    )


def build_presence_history(feed: DimensionFeed, raw_df: DataFrame) -> DataFrame:
    """Build a history by snapshot date in which a key missing from an extract closes its version.

    ``closed_by`` is ``change`` or ``absence``. A key with only invalid rows counts as present and
    unchanged. A key that reappears opens a new version even if its values are the same.
    """
    typed_df = refine.with_change_time(feed, refine.cast_raw_rows(feed, raw_df))
    valid_row = when(feed.is_valid(), struct(EFFECTIVE_AT, *feed.schema.names))
    present_df = (
        typed_df.dropna(subset=feed.key)
        .groupBy(*feed.key, SNAPSHOT_DATE)
        .agg(F.max(valid_row).alias("row"))
    )

    key_window = Window.partitionBy(*feed.key).orderBy(SNAPSHOT_DATE)
    state = struct(*(col("row")[name].alias(name) for name in feed.tracked))
    state_events = array(
        struct(
            when(isnotnull("row"), col(SNAPSHOT_DATE)).alias(SNAPSHOT_DATE),
            state.alias("state"),
        ),
        struct(
            when(col("leaves"), col(_NEXT_SNAPSHOT_DATE)).alias(SNAPSHOT_DATE),
            lit(None).alias("state"),
        ),
    )
    transitions_df = (
        _with_next_snapshot_date(present_df, raw_df)
        .withColumn("leaves", _missing_from_next_extract(key_window))
        .select(*feed.key, inline(state_events))
        .filter(isnotnull(SNAPSHOT_DATE))
        .withColumn("before", lag("state").over(key_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .withColumn("after", lead(struct(SNAPSHOT_DATE, "state")).over(key_window))
    )
    close_reason = when(isnotnull("after.state"), "change").when(
        isnotnull("after"), "absence"
    )
    return transitions_df.filter(isnotnull("state")).select(
        *feed.key,
        col(SNAPSHOT_DATE).alias("known_from"),
        col("after")[SNAPSHOT_DATE].alias("known_to"),
        "state.*",
        close_reason.alias("closed_by"),
    )


def _with_next_snapshot_date(df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add the date of the next extract. The broadcast side has one row per calendar day."""
    dates_df = raw_df.agg(sort_array(collect_set(SNAPSHOT_DATE)).alias("days"))
    calendar_df = dates_df.select(
        "days", posexplode("days").alias("position", SNAPSHOT_DATE)
    ).select(SNAPSHOT_DATE, get("days", col("position") + 1).alias(_NEXT_SNAPSHOT_DATE))
    return df.join(broadcast(calendar_df), SNAPSHOT_DATE)


def _missing_from_next_extract(key_window: WindowSpec) -> Column:
    return ~lead(SNAPSHOT_DATE).over(key_window).eqNullSafe(col(_NEXT_SNAPSHOT_DATE))
