"""Queries for each Bronze-to-Silver step: casting, validation, quarantine and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from daybook.columns import SNAPSHOT_DATE, EFFECTIVE_AT, EVENT_DATE, FAILED_RULES
from daybook.declaration import Feed
from daybook.feeds import PLAYS, USERS
from daybook.operators import cleaning, refine
from daybook.quality.health import find_late_events
from daybook.queries import inputs
from daybook.sources.archive import read_archive
from daybook.sources.table import collect_partitions


def cast_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast play records to the declared schema; unparseable values become null."""
    return cleaning.cast_to_schema(inputs.records(spark, sf_dir, PLAYS), PLAYS.schema)


def split_valid_invalid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each typed play as ``valid`` or ``invalid`` in a ``side`` column."""
    valid_df, invalid_df = cleaning.split_valid_invalid(
        _read_typed_records(spark, sf_dir, PLAYS), PLAYS.is_valid()
    )
    return valid_df.withColumn("side", lit("valid")).unionByName(
        invalid_df.withColumn("side", lit("invalid"))
    )


def event_validity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the play records in each drop by the validation rules they fail."""
    return _count_by_rule_outcome(spark, sf_dir, PLAYS)


def dimension_validity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the user records in each extract by the validation rules they fail."""
    return _count_by_rule_outcome(spark, sf_dir, USERS)


def event_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each play record with its event date."""
    plays_df = refine.with_event_date(PLAYS, _read_typed_records(spark, sf_dir, PLAYS))
    return plays_df.select(SNAPSHOT_DATE, "play_id", "played_at", EVENT_DATE)


def effective_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user record with its effective timestamp."""
    users_df = refine.with_change_time(USERS, _read_typed_records(spark, sf_dir, USERS))
    return users_df.select(
        SNAPSHOT_DATE, "user_id", "created_at", "updated_at", EFFECTIVE_AT
    )


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid row per play ID across all drops, with its last snapshot date."""
    valid_df = refine.get_valid_rows(PLAYS, inputs.records(spark, sf_dir, PLAYS))
    return cleaning.keep_latest(valid_df, PLAYS.key, PLAYS.order)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Silver plays delivered after their event date."""
    return find_late_events(inputs.silver_plays(spark, sf_dir)).select(
        SNAPSHOT_DATE,
        "play_id",
        "user_id",
        "played_at",
        "created_at",
        "ms_played",
        EVENT_DATE,
        "days_late",
    )


def plays_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid play records and return them with their failed rules."""
    return _load_and_read_quarantine(spark, sf_dir, PLAYS, "play_drops")


def users_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid user records and return them with their failed rules."""
    return _load_and_read_quarantine(spark, sf_dir, USERS, "user_drops")


def quarantine_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plays quarantine table after redelivered drops overwrite their partitions.

    A redelivery with no invalid rows clears its partition.
    """
    return _load_and_read_quarantine(spark, sf_dir, PLAYS, "play_drops", "play_redrops")


def _read_typed_records(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    return refine.cast_raw_rows(feed, inputs.records(spark, sf_dir, feed))


def _count_by_rule_outcome(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    outcome_cols = [
        feed.is_valid().alias("is_valid"),
        feed.failed_rules().alias(FAILED_RULES),
    ]
    return (
        _read_typed_records(spark, sf_dir, feed)
        .groupBy(SNAPSHOT_DATE, *outcome_cols)
        .agg(count("*").alias("records"))
    )


def _load_and_read_quarantine(
    spark: SparkSession, sf_dir: str, feed: Feed, *source_tables: str
) -> DataFrame:
    load = inputs.create_empty_load(spark, feed)
    for source_table in source_tables:
        raw_df = read_archive(spark, sf_dir, source_table)
        load.write_quarantine(raw_df, collect_partitions(raw_df))
    return inputs.cast_day_to_string(load.quarantine.read())
