"""Shared streaming source and base classes for idempotent micro-batch writes.

The feeds have unbounded lateness, and a row dated years ahead would advance a watermark past all
valid data, so no stream uses a watermark. Long-lived state is kept in tables instead, partitioned
so that a batch only touches the days it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.declaration import Feed
from daybook.sources import files
from daybook.sources.landing import create_file_stream_reader
from daybook.sources.scratch import scratch_scope
from daybook.sources.table import collect_partitions


def stream_records(
    spark: SparkSession, feed: Feed, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's raw records from Parquet files in the folders ``<inbox>/*``.

    For consumers that need complete days, move each day into the inbox as a fully written folder
    and leave ``files_per_batch`` unset.
    """
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(feed.raw_schema)
        .parquet(f"{inbox}/*")
    )


class Consumer(ABC):
    """Base class for ``foreachBatch`` sinks that keep tables up to date from a stream."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self.checkpoint = checkpoint

    @abstractmethod
    def consume(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent: a restart replays it with the same label."""

    def start(self, df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with each new checkpoint, so the query ID keeps labels unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                self.consume(batch_df, f"{query_id}-{batch_id}")

        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(df, availableNow=True).awaitTermination()


class WholeDayConsumer(Consumer):
    """A consumer that requires all rows of a day to arrive in a single micro-batch.

    It records each day's batch label in the checkpoint folder, and fails the stream before writing
    anything if a day spans two batches, or arrives out of order when ``needs_order`` is set.
    """

    needs_order = True

    @abstractmethod
    def consume_days(self, batch_df: DataFrame, days: list[str], label: str) -> None:
        """Write a micro-batch that contains all rows for ``days``."""

    def consume(self, batch_df: DataFrame, label: str) -> None:
        days = collect_partitions(batch_df)
        if not days:
            return
        log_path = f"{self.checkpoint}/days"
        logged_days = [
            day
            for day in files.list_names(self.spark, log_path)
            if not day.startswith("_")
        ]
        for day in logged_days:
            has_conflict = day >= days[0] if self.needs_order else day in days
            if (
                has_conflict
                and files.read_text(self.spark, f"{log_path}/{day}") != label
            ):
                raise ValueError(
                    f"rows of {days} came after {day} had been processed as a whole"
                )
        for day in set(days) - set(logged_days):
            files.write_note(self.spark, f"{log_path}/{day}", label)
        self.consume_days(batch_df, days, label)
