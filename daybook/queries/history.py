"""Queries that maintain, audit and read the SCD Type 2 user history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.analytics import listening
from daybook.columns import EFFECTIVE_AT, VALID_FROM
from daybook.declaration import required
from daybook.feeds import USERS
from daybook.functions import utc
from daybook.operators import extracts, refine, scd2, timeline, versions
from daybook.queries import inputs
from daybook.sources.scratch import scratch_folder
from daybook.sources.table import Table, in_partitions, collect_partitions

# Tracks email and plan tier, both of which are nullable.
USER_CONTACTS = replace(
    USERS,
    name="user_contacts",
    rules=(required("user_id"), required("created_at")),
    tracked=("email", "plan_tier"),
)

REPORTING_DATES = (date(2025, 1, 1), date(2025, 9, 15), date(2025, 10, 1))

_SCD2_ARGS = (USERS.key, USERS.tracked, EFFECTIVE_AT)


def scd2_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the stored history's validity intervals and apply the next snapshot."""
    history_df = _read_repaired_history(spark, sf_dir)
    return scd2.apply_snapshot(
        history_df, _read_next_snapshot(spark, sf_dir), *_SCD2_ARGS
    )


def scd2_change_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each user's changes in the next snapshot, including untracked changes."""
    history_df = inputs.user_history(spark, sf_dir)
    return scd2.detect_changes(
        history_df, _read_next_snapshot(spark, sf_dir), *_SCD2_ARGS, ["email"]
    )


def scd2_current_history_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each stored version as ``current`` or ``history`` in a ``part`` column."""
    current_df, historical_df = scd2.split_current(inputs.user_history(spark, sf_dir))
    return current_df.withColumn("part", lit("current")).unionByName(
        historical_df.withColumn("part", lit("history"))
    )


def scd2_union_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the next snapshot and return all versions with the ``action`` taken on each."""
    history_df = _read_repaired_history(spark, sf_dir)
    with_actions_df = scd2.apply_snapshot_with_actions(
        history_df, _read_next_snapshot(spark, sf_dir), *_SCD2_ARGS
    )
    return with_actions_df.withColumnRenamed(scd2.ACTION, "action")


def scd2_open_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions that the next snapshot opens for new and changed users."""
    return _get_versions_by_action(spark, sf_dir, "opened")


def scd2_close_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions closed by the next snapshot, each ending when its successor starts."""
    return _get_versions_by_action(spark, sf_dir, "closed")


def scd2_carry_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions still current after the next snapshot, including for absent users."""
    return _get_versions_by_action(spark, sf_dir, "carried")


def dimension_read_or_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history by replaying all snapshots onto a dimension that has never been written."""
    empty_history_df = inputs.create_empty_load(spark, USERS).silver.read()
    return scd2.replay_snapshots(
        empty_history_df, _read_all_snapshots(spark, sf_dir), *_SCD2_ARGS
    )


def dimension_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all snapshots, overwriting the dimension from a query plan that also reads it."""
    dimension = inputs.published(_read_repaired_history(spark, sf_dir))
    snapshots_df = _read_all_snapshots(spark, sf_dir)
    dimension.publish(
        scd2.replay_snapshots(dimension.read(), snapshots_df, *_SCD2_ARGS)
    )
    return dimension.read()


def scd2_declared_tracking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an email and plan tier history in which a change to or from null opens a version."""
    load = inputs.create_empty_load(spark, USER_CONTACTS)
    load.backfill(raw=inputs.records(spark, sf_dir, USERS))
    return load.silver.read()


def scd2_close_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a history by snapshot date, closing the versions of users missing from an extract."""
    history_df = extracts.build_presence_history(
        USERS, inputs.records(spark, sf_dir, USERS)
    )
    return inputs.published(history_df).read()


def scd2_validity_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the dimension, deriving each version's end and current flag from its successor."""
    dimension = inputs.published(inputs.user_history(spark, sf_dir))
    repaired_df = versions.repair_history(dimension.read(), USERS.key)
    repaired_dimension = replace(dimension, schema=repaired_df.schema)
    repaired_dimension.publish(repaired_df)
    return repaired_dimension.read()


def scd2_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each user's history for gaps, overlaps, inverted intervals and wrong current flags."""
    return versions.audit_history(inputs.user_history(spark, sf_dir), USERS.key)


def scd2_history_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the dimension by removing versions that are redundant or were never in effect."""
    dimension = inputs.published(inputs.user_history(spark, sf_dir))
    dimension.publish(versions.compact(dimension.read(), USERS.key, USERS.tracked))
    return dimension.read()


def extract_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a CDC feed of inserts, updates and deletes between consecutive extracts."""
    raw_df = inputs.records(spark, sf_dir, USERS)
    changes_df = extracts.build_change_feed(
        USERS, raw_df, ["email", "country", "plan_tier"]
    )
    table = Table(spark, scratch_folder(spark, "table"), changes_df.schema)
    table.overwrite(changes_df, collect_partitions(raw_df))
    return table.read()


def users_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's state as of the start of each reporting date."""
    as_of_timestamps = [utc.start_of_day(lit(day)) for day in REPORTING_DATES]
    as_of_df = timeline.versions_as_of(
        inputs.user_history(spark, sf_dir),
        USERS.key,
        [*USERS.tracked, "email"],
        as_of_timestamps,
    )
    return as_of_df.select(
        "as_of", "user_id", "email", "country", "plan_tier", VALID_FROM
    )


def plays_with_user_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each play with the user's country and plan tier as of the time it was played."""
    plays_df = inputs.distinct_plays(spark, sf_dir)
    return listening.with_user_version(
        plays_df.select("play_id", "user_id", "content_id", "played_at", "ms_played"),
        listening.get_user_validity_intervals(inputs.user_history(spark, sf_dir)),
    )


def _read_repaired_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return versions.repair_history(inputs.user_history(spark, sf_dir), USERS.key).drop(
        versions.REPAIRED
    )


def _read_next_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw_df = inputs.records(spark, sf_dir, USERS)
    return refine.build_snapshot(
        USERS, raw_df.filter(in_partitions(collect_partitions(raw_df)[:1]))
    )


def _read_all_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refine.build_daily_snapshots(USERS, inputs.records(spark, sf_dir, USERS))


def _get_versions_by_action(spark: SparkSession, sf_dir: str, action: str) -> DataFrame:
    return (
        scd2_union_versions(spark, sf_dir)
        .filter(col("action") == action)
        .drop("action")
    )
