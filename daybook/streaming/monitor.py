"""Monitor the invalid-row ratio of each incoming file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from daybook.columns import SNAPSHOT_DATE, SOURCE_FILE
from daybook.declaration import Feed, extend_schema
from daybook.operators.cleaning import cast_to_schema
from daybook.sources.scratch import materialize
from daybook.sources.table import Table, collect_partitions
from daybook.streaming.consumer import Consumer


class QualityMonitor(Consumer):
    """Track per-file counts of delivered rows, rule failures (``failed_<rule>``) and rejected rows.

    ``alert`` is true while a file's rejected-row ratio exceeds ``tolerated_share``. Each batch adds
    its counts to the stored totals, so a file can span batches without any streaming state.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, root: str, tolerated_share: float = 0.1
    ) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.feed = feed
        self.tolerated_share = tolerated_share
        self._tallies = {
            "delivered_rows": count("*"),
            **{f"failed_{rule.name}": count_if(~rule.holds()) for rule in feed.rules},
            "rejected_rows": count_if(~feed.is_valid()),
        }
        columns = {
            SNAPSHOT_DATE: DateType(),
            SOURCE_FILE: StringType(),
            **dict.fromkeys(self._tallies, LongType()),
            "alert": BooleanType(),
        }
        self.counts = Table(
            spark, f"{root}/counts", extend_schema(StructType(), columns)
        )

    def consume(self, batch_df: DataFrame, label: str) -> None:
        self.counts.finish_rewrite()
        batch_counts_df = materialize(
            cast_to_schema(
                batch_df, self.feed.schema, keep=[SNAPSHOT_DATE, SOURCE_FILE]
            )
            .groupBy(SNAPSHOT_DATE, SOURCE_FILE)
            .agg(*(agg_expr.alias(name) for name, agg_expr in self._tallies.items()))
        )
        snapshot_dates = collect_partitions(batch_counts_df)
        rejected_ratio = col("rejected_rows") / col("delivered_rows")
        merged_counts_df = (
            self.counts.read(snapshot_dates)
            .drop("alert")
            .unionByName(batch_counts_df)
            .groupBy(SNAPSHOT_DATE, SOURCE_FILE)
            .agg(*(F.sum(name).alias(name) for name in self._tallies))
            .withColumn("alert", rejected_ratio > self.tolerated_share)
        )
        self.counts.rewrite(merged_counts_df, snapshot_dates, label=label)
