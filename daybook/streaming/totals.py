"""Incrementally maintain listening totals from a stream of raw plays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull
from pyspark.sql.types import DateType, StructType

from daybook.analytics.listening import get_user_validity_intervals, with_user_version
from daybook.columns import CHANGE_TYPE, SNAPSHOT_DATE, EVENT_DATE
from daybook.declaration import extend_schema
from daybook.feeds import PLAYS_WITH_REQUIRED_ID, PLAYS
from daybook.functions import utc
from daybook.functions.totals import WIDE_DECIMAL_TYPE, cast_sum_to_long, sum_as_decimal
from daybook.operators import refine
from daybook.operators.cleaning import split_valid_invalid
from daybook.plans.upserts import LatestEvents
from daybook.session import run_concurrently
from daybook.sources.published import PublishedTable
from daybook.sources.scratch import materialize
from daybook.sources.table import Table
from daybook.streaming.consumer import Consumer, WholeDayConsumer


def _totals_schema(
    group_cols_ddl: str, total_type: str = WIDE_DECIMAL_TYPE
) -> StructType:
    return StructType.fromDDL(f"{group_cols_ddl}, plays long, total_ms {total_type}")


def _aggregate_plays(plays_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return plays_df.groupBy(*group_cols).agg(
        count("*").alias("plays"), sum_as_decimal("ms_played").alias("total_ms")
    )


def _sum_totals(totals_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return totals_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("plays", "total_ms"))
    )


class HourlyListeningTotals(Consumer):
    """Maintain hourly totals of deduplicated plays from batches of any size and order.

    Each batch is upserted into a plays table. Superseded records are subtracted from the totals
    and new ones added, so a correction retracts the previous contribution even if the hour changes.
    Totals are published under the batch label before the upsert commits, because replaying the
    batch after the upsert would produce no changes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.plays = LatestEvents(spark, PLAYS_WITH_REQUIRED_ID, root)
        schema = _totals_schema("hour_start timestamp")
        self.totals = PublishedTable(spark, f"{root}/totals", schema)

    def consume(self, batch_df: DataFrame, label: str) -> None:
        def update_totals(changes_df: DataFrame) -> None:
            deltas_df = changes_df.filter(isnotnull("played_at")).select(
                utc.hour_of("played_at").alias("hour_start"),
                col(CHANGE_TYPE).alias("plays"),
                (col(CHANGE_TYPE) * col("ms_played")).alias("total_ms"),
            )
            updated_df = _sum_totals(
                self.totals.read().unionByName(deltas_df), "hour_start"
            )
            self.totals.publish_once(updated_df.filter(col("plays") > 0), label)

        self.plays.upsert(batch_df, update_totals)


class FinalizedDailyTotals(WholeDayConsumer):
    """Publish each event date's totals once, from complete snapshots processed in date order.

    An event date is finalized once a snapshot dated at least ``wait_days`` later has been read.
    Only snapshot dates advance this watermark, never event timestamps. Plays that arrive too late,
    are future-dated or have no timestamp are quarantined in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, root: str, wait_days: int = 2) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.wait_days = wait_days
        final_schema, partial_schema = (
            _totals_schema("event_date date", total_type)
            for total_type in ("long", WIDE_DECIMAL_TYPE)
        )
        self.closed = Table(spark, f"{root}/closed", final_schema, EVENT_DATE)
        self.by_drop = Table(
            spark,
            f"{root}/by_drop",
            extend_schema(partial_schema, {SNAPSHOT_DATE: DateType()}),
        )
        self.set_aside = Table(spark, f"{root}/set_aside", PLAYS.silver_schema)

    def consume_days(
        self, batch_df: DataFrame, snapshot_dates: list[str], label: str
    ) -> None:
        on_time_df, quarantined_df = split_valid_invalid(
            materialize(refine.build_daily_events(PLAYS, batch_df)),
            datediff(SNAPSHOT_DATE, EVENT_DATE).between(0, self.wait_days),
        )

        def aggregate_and_finalize() -> None:
            self.by_drop.overwrite(
                _aggregate_plays(on_time_df, SNAPSHOT_DATE, EVENT_DATE), snapshot_dates
            )
            self._close(snapshot_dates)

        run_concurrently(
            self.spark,
            [aggregate_and_finalize, lambda: self.set_aside.overwrite(quarantined_df)],
        )

    def _close(self, snapshot_dates: list[str]) -> None:
        """Publish totals for the event dates newly finalized by these snapshots."""
        partitions = self.by_drop.partitions()
        earlier_partitions = [
            partition for partition in partitions if partition < snapshot_dates[0]
        ]
        prev_watermark = (
            self._closes(max(earlier_partitions))
            if earlier_partitions
            else str(date.min)
        )
        published_df = self.closed.read(
            d for d in self.closed.partitions() if d > prev_watermark
        )
        event_date = col(EVENT_DATE)
        should_finalize = (event_date > prev_watermark) & (
            event_date <= self._closes(snapshot_dates[-1])
        )
        partial_totals_df = self.by_drop.read(
            partition for partition in partitions if partition > prev_watermark
        )
        totals_df = cast_sum_to_long(
            _sum_totals(partial_totals_df.filter(should_finalize), EVENT_DATE)
        )
        self.closed.append(totals_df.join(published_df, EVENT_DATE, "left_anti"))

    def _closes(self, snapshot_date: str) -> str:
        """Return the watermark: the latest event date finalized by this snapshot."""
        return str(date.fromisoformat(snapshot_date) - timedelta(self.wait_days))


class PlanListeningTotals(WholeDayConsumer):
    """Aggregate by event date and plan tier at play time, from complete snapshots in any order."""

    needs_order = False

    def __init__(
        self, spark: SparkSession, root: str, user_history_df: DataFrame
    ) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.spans = get_user_validity_intervals(user_history_df)
        schema = _totals_schema("event_date date, plan_tier string")
        self.totals = PublishedTable(spark, f"{root}/totals", schema)

    def consume_days(
        self, batch_df: DataFrame, snapshot_dates: list[str], label: str
    ) -> None:
        plays_df = with_user_version(
            refine.build_daily_events(PLAYS, batch_df), self.spans
        )
        combined_df = self.totals.read().unionByName(
            _aggregate_plays(plays_df, EVENT_DATE, "plan_tier")
        )
        self.totals.publish_once(
            _sum_totals(combined_df, EVENT_DATE, "plan_tier"), label
        )
