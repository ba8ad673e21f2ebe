"""Insert-only merges: an anti join followed by an append, so existing rows are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.columns import CORRUPTED, SNAPSHOT_DATE
from daybook.declaration import Feed
from daybook.operators.matching import find_unmatched_rows, find_new_distinct_rows
from daybook.sources import landing
from daybook.sources.catalog import CatalogBronze
from daybook.sources.table import Table, collect_partitions


def insert_unmatched(table: Table, batch_df: DataFrame, key: Sequence[str]) -> None:
    """Insert the batch rows whose key is not in the table, creating the table if needed.

    If the key includes the partition column, only the batch's partitions are read.
    """
    partitions = (
        collect_partitions(batch_df, table.partition)
        if table.partition in key
        else None
    )
    table.append(find_unmatched_rows(batch_df, table.read(partitions), key))


def merge_into_bronze(
    bronze: Table | CatalogBronze,
    feed: Feed,
    batch_df: DataFrame,
    days: Sequence[str] | None = None,
) -> None:
    """Append rows not already in their day's partition. Pass the batch's ``days`` to avoid a scan.

    Rows are deduplicated by day and raw content, never by source file or load time. Reruns are
    therefore idempotent, duplicate lines are stored once, and an id redelivered with different
    values is stored as a new row.
    """
    days = collect_partitions(batch_df) if days is None else days
    dedup_key = [SNAPSHOT_DATE, *feed.schema.names, CORRUPTED]
    incoming_df = landing.with_provenance(batch_df)
    existing_df = bronze.read(days)
    bronze.append(
        find_new_distinct_rows(
            incoming_df, existing_df, dedup_key, in_ranges=len(days) > 1
        ),
        balance=False,
    )


def merge_drop(
    bronze: Table | CatalogBronze, feed: Feed, landing_path: str, day: str
) -> None:
    """Merge the files in ``<landing_path>/<day>`` into append-only Bronze."""
    df = landing.read_drops(bronze.spark, feed, landing_path, [day])
    merge_into_bronze(bronze, feed, df, [landing.day_name(day)])
