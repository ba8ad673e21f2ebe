"""Validate each delivery before publishing, so that a bad one never overwrites good data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from daybook.columns import SNAPSHOT_DATE
from daybook.operators import refine
from daybook.plans.loads import FeedLoad
from daybook.sources import landing
from daybook.sources.scratch import materialize, scratch_scope
from daybook.sources.table import Partition, Table, in_partitions, collect_partitions

PUBLISHED, HELD = "published", "held"

_DECISIONS_SCHEMA = f"{SNAPSHOT_DATE} date, delivery int, delivered_rows long, rejected_rows long, decision string"


class QualityGate:
    """Holds back a day's delivery if its fraction of invalid rows exceeds ``max_invalid_ratio``.

    The decision is written last, so an interrupted submission is completed by retrying it. Once
    decided, a delivery is skipped on later submissions so that it cannot overwrite a newer one.
    """

    def __init__(
        self, load: FeedLoad, root: str, max_invalid_ratio: float = 0.1
    ) -> None:
        self.load = load
        self.root = root
        self.tolerated_share = max_invalid_ratio
        self.decisions = Table(
            load.spark, f"{root}/decisions", StructType.fromDDL(_DECISIONS_SCHEMA)
        )

    def held(self, delivery_number: int) -> Table:
        """Return the table of raw rows, with provenance, held back under this delivery number."""
        path = f"{self.root}/held/{int(delivery_number)}"
        return Table(self.load.spark, path, self.load.feed.bronze_schema)

    def offer(self, raw_df: DataFrame, delivery_number: int) -> list[Partition]:
        """Validate each day in ``raw_df``, publish or hold it, and return all submitted days.

        Each day must be complete, and is recorded under ``delivery_number``.
        """
        days = collect_partitions(raw_df)
        prior_decisions_df = self.decisions.read(days).filter(
            col("delivery") == delivery_number
        )
        exceeds_threshold = (
            col("rejected_rows") / col("delivered_rows") > self.tolerated_share
        )
        with scratch_scope(self.load.spark):
            decisions_df = materialize(
                refine.cast_raw_rows(
                    self.load.feed,
                    raw_df.filter(
                        ~in_partitions(collect_partitions(prior_decisions_df))
                    ),
                )
                .groupBy(SNAPSHOT_DATE)
                .agg(
                    count("*").alias("delivered_rows"),
                    count_if(~self.load.feed.is_valid()).alias("rejected_rows"),
                )
                .withColumn("delivery", lit(delivery_number))
                .withColumn(
                    "decision", when(exceeds_threshold, HELD).otherwise(PUBLISHED)
                )
            )
            if failed_days := collect_partitions(
                decisions_df.filter(exceeds_threshold)
            ):
                held_df = landing.with_provenance(
                    raw_df.filter(in_partitions(failed_days))
                )
                self.held(delivery_number).overwrite(held_df, failed_days)
            if passed_days := collect_partitions(
                decisions_df.filter(~exceeds_threshold)
            ):
                self.load.deliver(raw_df.filter(in_partitions(passed_days)))
            self.decisions.append(decisions_df)
        return days
