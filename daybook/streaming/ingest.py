"""Streaming loads for Bronze, Silver events, SCD Type 2 history and downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size, struct, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from daybook.columns import CHANGE_TYPE, SNAPSHOT_DATE, EFFECTIVE_AT
from daybook.declaration import DimensionFeed, EventFeed, Feed, extend_schema
from daybook.operators import refine, scd2, versions
from daybook.operators.cleaning import keep_latest
from daybook.operators.matching import compute_signed_changes
from daybook.operators.screening import prefilter_by_keys
from daybook.session import run_concurrently
from daybook.sources import landing
from daybook.sources.files import PARQUET_CODEC
from daybook.sources.index import KeyIndex
from daybook.sources.published import PublishedTable
from daybook.sources.scratch import materialize
from daybook.sources.table import Table, in_partitions, collect_partitions
from daybook.streaming.consumer import Consumer, WholeDayConsumer


class BronzeIngest:
    """Appends each landing file to Bronze exactly once, partitioned by its folder's date.

    The file sink keeps a log of committed files. Read the table through :meth:`read` or from its
    root folder, so that uncommitted files from an interrupted batch are ignored.
    """

    def __init__(self, spark: SparkSession, feed: Feed, source: str, root: str) -> None:
        self.spark = spark
        self.feed = feed
        self.source = source
        self.root = root

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        df = landing.stream_drops(self.spark, self.feed, self.source, files_per_batch)
        writer = df.writeStream.format("parquet").partitionBy(SNAPSHOT_DATE)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start(
            f"{self.root}/bronze"
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Ingest all files that have arrived since the last run, then stop."""
        self.start(files_per_batch, availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the Bronze rows ingested so far."""
        return self.spark.read.schema(self.feed.bronze_schema).parquet(
            f"{self.root}/bronze"
        )


class SilverEvents(Consumer):
    """Loads Silver and quarantine from batches that may split a day and arrive in any order.

    Silver upserts the highest-ranked row per key and day, so replays are idempotent. New keys are
    appended, and a day is rewritten only if an existing row is superseded. Quarantine is not
    deduplicated, so each batch is appended as separate files, once per label.
    """

    def __init__(self, spark: SparkSession, feed: EventFeed, root: str) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.feed = feed
        self.silver = Table(
            spark, f"{root}/silver", feed.silver_schema, codec=PARQUET_CODEC
        )
        self.quarantine = Table(spark, f"{root}/quarantine", feed.quarantine_schema)

    def consume(self, batch_df: DataFrame, label: str) -> None:
        def upsert_valid_rows() -> None:
            self.silver.finish_rewrite()
            self.silver.apply(
                self._changes(
                    materialize(refine.build_daily_events(self.feed, batch_df))
                )
            )

        def quarantine_invalid_rows() -> None:
            self.quarantine.append_once(
                refine.rejected_rows(self.feed, batch_df), label
            )

        run_concurrently(self.spark, [upsert_valid_rows, quarantine_invalid_rows])

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Compute the signed changes that upsert ``incoming_df`` into Silver.

        Only rows that may match an existing key are compared; all others are plain inserts.
        """
        existing_days = set(collect_partitions(incoming_df)) & set(
            self.silver.partitions()
        )
        if not existing_days:
            return incoming_df.withColumn(CHANGE_TYPE, lit(1))
        key_cols = [SNAPSHOT_DATE, *self.feed.key]
        join_key = struct(*key_cols).alias("_identity")
        existing_df = self.silver.read(existing_days).select("*", join_key)
        incoming_keys_df = incoming_df.filter(in_partitions(existing_days)).select(
            join_key
        )
        matched_df = materialize(
            existing_df.join(incoming_keys_df, "_identity", "semi").drop("_identity")
        )
        candidates_df, inserts_df = prefilter_by_keys(incoming_df, matched_df, key_cols)
        deduped_df = refine.deduplicate_per_drop(
            self.feed, matched_df.unionByName(candidates_df)
        )
        changes_df = materialize(compute_signed_changes(matched_df, deduped_df))
        return inserts_df.withColumn(CHANGE_TYPE, lit(1)).unionByName(changes_df)


class DimensionHistory(WholeDayConsumer):
    """Maintains an SCD Type 2 history from batches of full snapshots, in date order."""

    def __init__(self, spark: SparkSession, feed: DimensionFeed, root: str) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.feed = feed
        self.history = PublishedTable(spark, f"{root}/silver", feed.silver_schema)
        self.quarantine = Table(spark, f"{root}/quarantine", feed.quarantine_schema)

    def seed(self, history_df: DataFrame) -> None:
        """Repair and publish an initial history. Does nothing if one is already published."""
        if not self.history.editions():
            self.history.publish(versions.repair_history(history_df, self.feed.key))

    def consume_days(self, batch_df: DataFrame, days: list[str], label: str) -> None:
        def apply_snapshots(history_df: DataFrame) -> DataFrame:
            snapshots_df = refine.build_daily_snapshots(self.feed, batch_df)
            return scd2.replay_snapshots(
                history_df, snapshots_df, self.feed.key, self.feed.tracked, EFFECTIVE_AT
            )

        def update_history() -> None:
            if not self.history.ends_with(label):
                self.history.advance(
                    self.history.newest(), scd2.is_closed(), apply_snapshots, label
                )

        def quarantine_invalid_rows() -> None:
            self.quarantine.overwrite(refine.rejected_rows(self.feed, batch_df), days)

        run_concurrently(self.spark, [update_history, quarantine_invalid_rows])


class FirstSeenEvents(WholeDayConsumer):
    """Appends each event once, from the first drop in which its key has a valid row.

    An index bucketed by key tracks the emitted events and is written after the output. New rows
    are anti-joined against the output for the batch's days, so a replay after a failure between
    the two writes adds no duplicates.
    """

    def __init__(self, spark: SparkSession, feed: EventFeed, root: str) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        feed.check_key_is_required()
        self.feed = feed
        self.output = Table(
            spark,
            f"{root}/events",
            extend_schema(feed.schema, {SNAPSHOT_DATE: DateType()}),
        )
        index_schema = StructType(
            [self.output.schema[name] for name in (*feed.key, SNAPSHOT_DATE)]
        )
        self.index = KeyIndex(f"{root}/index", index_schema, feed.key)

    def consume_days(self, batch_df: DataFrame, days: list[str], label: str) -> None:
        key_cols = list(self.feed.key)
        valid_df = refine.get_valid_rows(self.feed, batch_df).withColumn(
            "_earliness", -unix_date(SNAPSHOT_DATE)
        )
        first_seen_df = keep_latest(
            valid_df, key_cols, ["_earliness", *self.feed.order], cluster_by_key=True
        )
        unseen_df = materialize(
            self.index.look_up(first_seen_df, "_seen").filter(size("_seen") == 0)
        )
        self.output.append(
            unseen_df.join(self.output.read(days), key_cols, "left_anti")
        )
        self.index.add(unseen_df)
