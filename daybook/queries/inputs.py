"""Helpers that read archive tables and prepare them as query inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.columns import SNAPSHOT_DATE
from daybook.declaration import Feed
from daybook.feeds import PLAYS_WITH_REQUIRED_ID, PLAYS, USERS
from daybook.operators import refine
from daybook.plans.loads import FeedLoad, Locations, open_load
from daybook.sources.archive import read_archive
from daybook.sources.published import PublishedTable
from daybook.sources.replay import replay_lines
from daybook.sources.scratch import scratch_folder
from daybook.sources.table import in_partitions, collect_partitions

RECORD_TABLES = {PLAYS.name: "play_drops", USERS.name: "user_drops"}
LINE_TABLES = {PLAYS.name: "play_lines", USERS.name: "user_lines"}


def records(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's original deliveries as raw records."""
    return read_archive(spark, sf_dir, RECORD_TABLES[feed.name])


def lines(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's unparsed lines."""
    return read_archive(spark, sf_dir, LINE_TABLES[feed.name])


def user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored user history as is, including any integrity errors."""
    return read_archive(spark, sf_dir, "user_versions")


def silver_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid plays, deduplicated by ID within each drop."""
    return refine.build_daily_events(PLAYS, records(spark, sf_dir, PLAYS))


def distinct_plays(
    spark: SparkSession, sf_dir: str, through: str | None = None
) -> DataFrame:
    """Return valid plays, deduplicated by ID across all drops.

    If ``through`` is given, only the fields up to that one are included.
    """
    return refine.build_distinct_events(
        PLAYS_WITH_REQUIRED_ID, records(spark, sf_dir, PLAYS), through
    )


def create_landing_zone(
    spark: SparkSession, sf_dir: str, feed: Feed
) -> tuple[str, list[str]]:
    """Write the feed's lines as daily JSON drops and return the landing path and drop dates."""
    landing_path = f"{scratch_folder(spark, 'landing')}/{feed.name}"
    return landing_path, replay_lines(lines(spark, sf_dir, feed), landing_path)


def create_empty_load(spark: SparkSession, feed: Feed) -> FeedLoad:
    """Create a load for the feed in an empty scratch directory."""
    return open_load(spark, feed, Locations.under(scratch_folder(spark, "lake"), feed))


def published(df: DataFrame) -> PublishedTable:
    """Create a scratch table and publish ``df`` as its first version."""
    spark = df.sparkSession
    table = PublishedTable(spark, scratch_folder(spark, "table"), df.schema)
    table.publish(df)
    return table


def split_by_latest_day(raw_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows for all snapshot dates but the latest, the latest, and the earliest."""
    partitions = collect_partitions(raw_df)
    is_latest = in_partitions(partitions[-1:])
    return (
        raw_df.filter(~is_latest),
        raw_df.filter(is_latest),
        raw_df.filter(in_partitions(partitions[:1])),
    )


def union_feed_reports(build_report: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union ``build_report(feed)`` for plays and users, with the feed name as the first column."""
    plays_df, users_df = (
        build_report(feed).select(lit(feed.name).alias("feed"), "*")
        for feed in (PLAYS, USERS)
    )
    return plays_df.unionByName(users_df)


def cast_day_to_string(df: DataFrame) -> DataFrame:
    """Cast the snapshot date to a string, matching the format used in directory names."""
    return df.withColumn(SNAPSHOT_DATE, col(SNAPSHOT_DATE).cast("string"))
