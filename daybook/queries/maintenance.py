"""Table maintenance: upserts, aggregate refreshes, compaction, user erasure and sampling."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from daybook.analytics.listening import get_user_validity_intervals
from daybook.columns import SNAPSHOT_DATE, SOURCE_FILE
from daybook.feeds import PLAYS_WITH_REQUIRED_ID, PLAYS, USERS
from daybook.plans import compaction, erasure
from daybook.plans.attribution import AttributedPlays
from daybook.plans.sampling import copy_user_sample
from daybook.plans.totals import ContentTotals
from daybook.plans.upserts import LatestEvents, LatestStates
from daybook.queries import inputs
from daybook.session import run_concurrently
from daybook.sources import landing
from daybook.sources.archive import read_archive
from daybook.sources.replay import replay_appends
from daybook.sources.scratch import materialize, scratch_folder
from daybook.sources.table import Table

# Tables containing user data, mapped to the alias of their row count column.
_USER_TABLES = {
    "play_drops": "play_rows",
    "user_drops": "extract_rows",
    "user_versions": "version_rows",
}


def plays_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the earlier drops, the latest, then the first again, and return one row per play."""
    plays = LatestEvents(spark, PLAYS_WITH_REQUIRED_ID, scratch_folder(spark, "lake"))
    for batch in inputs.split_by_latest_day(inputs.records(spark, sf_dir, PLAYS)):
        plays.merge(batch)
    return plays.table.read()


def users_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the earlier extracts, the latest, then the first again, and return one row per user."""
    users = LatestStates(spark, USERS, scratch_folder(spark, "table"))
    for batch in inputs.split_by_latest_day(inputs.records(spark, sf_dir, USERS)):
        users.merge(batch)
    return users.read()


def plays_attribution_restate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each play's country and plan, both original and restated from later extracts."""
    users = inputs.create_empty_load(spark, USERS)
    users.silver.publish(inputs.user_history(spark, sf_dir))
    plays = AttributedPlays(spark, scratch_folder(spark, "table"))
    plays.store(
        inputs.distinct_plays(spark, sf_dir),
        get_user_validity_intervals(users.silver.read()),
    )
    users.deliver(inputs.records(spark, sf_dir, USERS))
    plays.restate(users.spans())
    return plays.read()


def daily_totals_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh totals by event date and content with the latest drop and the redeliveries."""
    totals = ContentTotals(spark, scratch_folder(spark, "lake"))
    earlier_df, latest_df, _ = inputs.split_by_latest_day(
        inputs.records(spark, sf_dir, PLAYS)
    )
    for batch in (earlier_df, latest_df, read_archive(spark, sf_dir, "play_redrops")):
        totals.refresh(batch)
    return totals.totals.read()


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact fragmented Bronze and report row counts and before/after file counts per day."""
    bronze = inputs.create_empty_load(spark, PLAYS).bronze
    replay_appends(
        landing.with_provenance(inputs.records(spark, sf_dir, PLAYS)), bronze
    )

    def count_files(alias: str) -> DataFrame:
        return compaction.file_counts(bronze).select(
            SNAPSHOT_DATE, col("files").alias(alias)
        )

    files_before = materialize(count_files("files_before"))
    compaction.compact(bronze)
    compacted_df = bronze.read()
    row_counts = compacted_df.groupBy(SNAPSHOT_DATE).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*PLAYS.schema.names)).alias("distinct_rows"),
    )
    source_counts = compacted_df.groupBy(SNAPSHOT_DATE).agg(
        count_distinct(SOURCE_FILE).alias("source_files")
    )
    return (
        row_counts.join(source_counts, SNAPSHOT_DATE)
        .join(files_before, SNAPSHOT_DATE)
        .join(count_files("files_after"), SNAPSHOT_DATE)
    )


def departed_user_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase users no longer in the source and report before/after row counts by table and day."""
    root = scratch_folder(spark, "lake")
    departed_users = erasure.find_departed_users(
        inputs.records(spark, sf_dir, USERS), inputs.user_history(spark, sf_dir)
    )

    def write_and_erase(name: str) -> DataFrame:
        df = read_archive(spark, sf_dir, name)
        if SNAPSHOT_DATE in df.columns:
            table = Table(spark, f"{root}/{name}", df.schema)
            date_col = col(SNAPSHOT_DATE)
            table.overwrite(df)
        else:
            table = inputs.published(df).storage
            date_col = lit(None).cast("date")
        report = erasure.erase_users(table, departed_users)
        return report.select(
            lit(name).alias("table_name"),
            date_col.alias(SNAPSHOT_DATE),
            *report.columns[1:],
        )

    reports = run_concurrently(
        spark, (partial(write_and_erase, name) for name in _USER_TABLES)
    )
    return reduce(DataFrame.unionByName, reports)


def dev_user_sample(
    spark: SparkSession, sf_dir: str, rate: float = 0.1, salt: str = "development"
) -> DataFrame:
    """Copy a sample of users for development and count each user's rows in each copied table."""
    tables = {name: read_archive(spark, sf_dir, name) for name in _USER_TABLES}
    samples = copy_user_sample(
        spark, tables, scratch_folder(spark, "sample"), rate, salt
    )
    tagged_dfs = (
        df.select("user_id", lit(name).alias("table")) for name, df in samples.items()
    )
    table_col = col("table")
    counts = (
        count_if(table_col == name).alias(alias) for name, alias in _USER_TABLES.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy("user_id").agg(*counts)
