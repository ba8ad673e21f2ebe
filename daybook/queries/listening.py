"""Listening and account reporting queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import (
    accounts,
    activity,
    audience,
    estimates,
    listening,
    networks,
)
from daybook.feeds import PLAYS, USERS
from daybook.operators import refine
from daybook.quality.health import build_delivery_calendar
from daybook.queries import inputs
from daybook.queries.history import plays_with_user_version
from daybook.sources.scratch import scratch_folder

HEADCOUNT_PERIOD = (date(2025, 1, 1), date(2025, 10, 3))


def daily_listening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate plays, listening time and listeners by event date, including late-arriving data."""
    return listening.compute_daily_totals(inputs.silver_plays(spark, sf_dir))


def listening_by_plan_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate listening by the user's plan and country as of play time, with subtotals."""
    return listening.compute_plan_country_totals(plays_with_user_version(spark, sf_dir))


def weekly_country_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 content items by listener count for each country and week."""
    return listening.build_weekly_charts(plays_with_user_version(spark, sf_dir))


def user_listening_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each listener's volume, variety, favourite content and longest daily streak."""
    return listening.build_listener_profiles(inputs.distinct_plays(spark, sf_dir))


def listening_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's plays, splitting on inactivity gaps longer than 30 minutes."""
    return activity.sessionize_plays(inputs.distinct_plays(spark, sf_dir))


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count 1-, 7- and 28-day active users for each date from the first drop to the last."""
    calendar = build_delivery_calendar(inputs.records(spark, sf_dir, PLAYS)).toDF(
        "activity_date"
    )
    return audience.active_users(inputs.distinct_plays(spark, sf_dir), calendar)


def signup_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly listening retention for each weekly sign-up cohort."""
    valid_users = refine.get_valid_rows(USERS, inputs.records(spark, sf_dir, USERS))
    all_users = inputs.user_history(spark, sf_dir).unionByName(
        valid_users, allowMissingColumns=True
    )
    return audience.compute_cohort_retention(
        inputs.distinct_plays(spark, sf_dir), all_users
    )


def daily_plan_headcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accounts by plan and country for each day of the reporting period."""
    return accounts.count_daily_accounts(
        inputs.user_history(spark, sf_dir), *HEADCOUNT_PERIOD
    )


def plan_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize monthly plan changes and users' tenure on their previous plan."""
    return accounts.summarize_plan_changes(inputs.user_history(spark, sf_dir))


def peak_concurrent_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays in each hour."""
    return activity.compute_hourly_peak_concurrency(
        inputs.distinct_plays(spark, sf_dir)
    )


def simultaneous_device_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days on which an account had overlapping plays on different devices."""
    return activity.count_cross_device_overlaps(inputs.distinct_plays(spark, sf_dir))


def similar_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most similar items for each content item, ranked by audience overlap."""
    return networks.compute_audience_overlap(
        inputs.distinct_plays(spark, sf_dir, through="content_id")
    )


def linked_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices."""
    return networks.group_accounts_by_shared_device(
        inputs.distinct_plays(spark, sf_dir)
    )


def content_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score content with PageRank over transitions between consecutive plays."""
    return networks.compute_content_page_rank(inputs.distinct_plays(spark, sf_dir))


def approx_listener_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct listeners from sketches stored per drop."""
    sketches = estimates.ListenerSketches(spark, scratch_folder(spark, "table"))
    sketches.record(inputs.records(spark, sf_dir, PLAYS))
    return sketches.listeners()


def approx_play_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of play duration and recording delay per drop."""
    return estimates.estimate_play_quantiles(inputs.silver_plays(spark, sf_dir))
