"""Upsert tables that hold the latest row per key.

A merge keeps the higher-ranked of the existing and incoming rows, so merges are idempotent and
order-independent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    inline,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType, TimestampType

from daybook.columns import (
    CHANGE_TYPE,
    SNAPSHOT_DATE,
    EFFECTIVE_AT,
    EVENT_DATE,
    FIRST_DELIVERED,
    LAST_DELIVERED,
)
from daybook.declaration import DimensionFeed, EventFeed, extend_schema
from daybook.operators import refine
from daybook.operators.cleaning import keep_latest
from daybook.operators.matching import compute_signed_changes
from daybook.operators.screening import prefilter_by_keys
from daybook.session import run_concurrently
from daybook.sources import files
from daybook.sources.index import KeyIndex
from daybook.sources.published import PublishedTable
from daybook.sources.scratch import materialize, scratch_scope
from daybook.sources.table import Table, create_empty_df, collect_partitions


class LatestEvents:
    """Events deduplicated across all drops and partitioned by event date.

    A correction can arrive at any time and move an event to any partition. A narrow index,
    bucketed by key, therefore records the event date, rank, delivery dates and digest of every row
    ever written. It identifies which incoming rows are new or changed, and which partitions can
    contain existing rows with the same keys.

    Index entries are written before their rows, so every stored row is indexed. Until the write is
    committed, its entries only identify partitions to scan and do not prove that the rows exist.
    """

    def __init__(self, spark: SparkSession, feed: EventFeed, root: str) -> None:
        feed.check_key_is_required()
        self.spark = spark
        self.feed = feed
        self._writes = f"{root}/writes"
        date_fields = dict.fromkeys(
            (EVENT_DATE, FIRST_DELIVERED, LAST_DELIVERED), DateType()
        )
        schema = extend_schema(feed.schema, date_fields)
        self.table = Table(
            spark, f"{root}/events", schema, EVENT_DATE, files.PARQUET_CODEC
        )
        self.quarantine = Table(spark, f"{root}/quarantine", feed.quarantine_schema)
        entries_df = self._entries(create_empty_df(spark, self.table.schema), "")
        self.index = KeyIndex(f"{root}/index", entries_df.schema, feed.key)

    def merge(self, raw_df: DataFrame) -> None:
        """Merge complete drops: upsert the valid rows and quarantine the invalid ones."""

        def write_quarantine() -> None:
            self.quarantine.overwrite(
                refine.rejected_rows(self.feed, raw_df), collect_partitions(raw_df)
            )

        run_concurrently(self.spark, [lambda: self.upsert(raw_df), write_quarantine])

    def upsert(
        self,
        raw_df: DataFrame,
        pre_write_hook: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert the valid rows of any batch, rewriting only partitions whose rows change.

        If there are changes, ``pre_write_hook`` is called with the rows to delete and insert,
        including their ``_change`` column.
        """
        self.table.finish_rewrite()
        with scratch_scope(self.spark):
            changes_df = self._changes(refine.build_distinct_events(self.feed, raw_df))
            if changes_df.isEmpty():
                return
            if pre_write_hook:
                pre_write_hook(changes_df)
            write_id = uuid.uuid4().hex
            files.write_note(self.spark, f"{self._writes}/begun/{write_id}", "")
            self.index.add(
                self._entries(changes_df.filter(col(CHANGE_TYPE) > 0), write_id)
            )
            self.table.apply(changes_df)
            files.move(
                self.spark,
                f"{self._writes}/begun/{write_id}",
                f"{self._writes}/done/{write_id}",
            )

    def rebuild_index(self, buckets: int | None = None) -> None:
        """Rebuild the index from the table, compacting small files and removing stale entries.

        Run this between merges. Increase ``buckets`` when the table outgrows its bucket count.
        """
        self.table.finish_rewrite()
        self.index.replace(self._entries(self.table.read(), "rebuilt"), buckets)

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        key_cols = list(self.feed.key)
        columns = self.table.schema.names
        uncommitted_writes = files.list_names(self.spark, f"{self._writes}/begun")

        def supersedes_incoming(entry: Column) -> Column:
            return (
                ((entry["_digest"] == self._digest()) | (entry["_rank"] > self._rank()))
                & (entry[FIRST_DELIVERED] <= col(FIRST_DELIVERED))
                & (entry[LAST_DELIVERED] >= col(LAST_DELIVERED))
                & ~entry["_write"].isin(uncommitted_writes)
            )

        with_entries_df = self.index.look_up(incoming_df, "_entries")
        upserts_df = materialize(
            with_entries_df.filter(~exists("_entries", supersedes_incoming))
        )
        matched_df = upserts_df.filter(size("_entries") > 0)
        partitions = collect_partitions(
            matched_df.select(inline("_entries")), EVENT_DATE
        )
        inserts_df = upserts_df.filter(size("_entries") == 0).select(
            *columns, lit(1).alias(CHANGE_TYPE)
        )
        if not partitions:
            return inserts_df
        candidates_df, _ = prefilter_by_keys(
            self.table.read(partitions), matched_df, key_cols
        )
        existing_df = materialize(
            candidates_df.join(matched_df.select(*key_cols), key_cols, "left_semi")
        )
        latest_df = refine.deduplicate_across_drops(
            self.feed, existing_df.unionByName(matched_df.select(*columns))
        )
        return inserts_df.unionByName(
            materialize(compute_signed_changes(existing_df, latest_df))
        )

    def _entries(self, events_df: DataFrame, write_id: str) -> DataFrame:
        return events_df.select(
            *self.feed.key,
            EVENT_DATE,
            FIRST_DELIVERED,
            LAST_DELIVERED,
            self._rank().alias("_rank"),
            self._digest().alias("_digest"),
            lit(write_id).alias("_write"),
        )

    def _rank(self) -> Column:
        return struct(lit(0), *self.feed.order)

    def _digest(self) -> Column:
        columns = self.feed.schema.names
        return xxhash64(*columns, *map(isnull, columns))


class LatestStates:
    """The latest state of each dimension key (SCD Type 1), including untracked columns.

    Keeps the row with the latest effective time, breaking ties by the latest snapshot date.
    """

    def __init__(self, spark: SparkSession, feed: DimensionFeed, path: str) -> None:
        self.feed = feed
        date_fields = dict.fromkeys(
            ("first_seen", "last_seen", SNAPSHOT_DATE), DateType()
        )
        schema = extend_schema(
            feed.schema, {EFFECTIVE_AT: TimestampType(), **date_fields}
        )
        self.table = PublishedTable(spark, path, schema)

    def merge(self, raw_df: DataFrame) -> None:
        """Merge extracts from any snapshot dates. A failed merge leaves the table unchanged."""
        seen_aggs = {"first_seen": F.min, "last_seen": F.max}
        incoming_df = refine.with_change_time(
            self.feed, refine.get_valid_rows(self.feed, raw_df)
        )
        combined_df = self.table.read().unionByName(
            incoming_df.withColumns(dict.fromkeys(seen_aggs, col(SNAPSHOT_DATE)))
        )
        self.table.publish(
            keep_latest(
                combined_df,
                self.feed.key,
                [EFFECTIVE_AT, SNAPSHOT_DATE],
                combine=seen_aggs,
            )
        )

    def read(self) -> DataFrame:
        """Return the latest state of each key with the dates it was first and last seen."""
        return self.table.read().drop(SNAPSHOT_DATE)
