"""Listening metrics by day, plan, country, content and user.

Distinct listeners are counted by grouping on the user first. This avoids skew: no high-volume
user, day or country sends all its plays to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    grouping,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from daybook.columns import SNAPSHOT_DATE, EVENT_DATE
from daybook.functions import utc
from daybook.functions.totals import sum_as_long, sum_as_decimal
from daybook.operators import timeline

PLAN_AND_COUNTRY = ["country", "plan_tier"]


def get_user_validity_intervals(history: DataFrame) -> DataFrame:
    """Return non-overlapping validity intervals per user, with each version's country and plan."""
    return timeline.resolve_overlapping_intervals(
        history, ["user_id"], PLAN_AND_COUNTRY
    )


def with_user_version(plays: DataFrame, user_intervals: DataFrame) -> DataFrame:
    """Add the user's ``country``, ``plan_tier`` and ``valid_from`` as of each play's start."""
    return timeline.join_as_of(plays, user_intervals, ["user_id"], "played_at")


def compute_daily_totals(silver_df: DataFrame) -> DataFrame:
    """Aggregate plays, listening time, listeners and late-arriving plays per event date."""
    return silver_df.groupBy(EVENT_DATE).agg(
        count("*").alias("plays"),
        sum_as_long("ms_played").alias("total_ms"),
        count_distinct("user_id").alias("listeners"),
        count_if(col(EVENT_DATE) < col(SNAPSHOT_DATE)).alias("late_plays"),
    )


def compute_plan_country_totals(enriched_plays: DataFrame) -> DataFrame:
    """Aggregate totals over a cube of country and plan; ``level`` identifies the grouping set."""
    level = lit(["both", "country", "plan", "all"])[grouping_id().cast("int")]
    return (
        enriched_plays.groupBy(*PLAN_AND_COUNTRY, "user_id")
        .agg(count("*").alias("plays"), sum_as_decimal("ms_played").alias("total_ms"))
        .cube(*PLAN_AND_COUNTRY)
        .agg(
            level.alias("level"),
            F.sum("plays").alias("plays"),
            sum_as_long("total_ms").alias("total_ms"),
            count_distinct("user_id").alias("listeners"),
        )
        .select("level", *PLAN_AND_COUNTRY, "plays", "total_ms", "listeners")
    )


def build_weekly_charts(enriched_plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top content by listeners per week and country, with the previous week's rank."""
    week = utc.start_of_week(utc.day_of("played_at")).alias("week_start")
    rank_window = Window.partitionBy("week_start", "country").orderBy(
        desc("listeners"), desc("plays"), "content_id"
    )
    content_window = Window.partitionBy("country", "content_id").orderBy("week_start")
    charted_last_week = (
        datediff("week_start", lag("week_start").over(content_window)) == 7
    )
    return (
        enriched_plays.dropna(subset=["country", "content_id"])
        .groupBy(week, "country", "content_id")
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
        .withColumn("chart_rank", row_number().over(rank_window))
        .filter(col("chart_rank") <= top_n)
        .select(
            "week_start", "country", "chart_rank", "content_id", "listeners", "plays"
        )
        .withColumn(
            "previous_rank",
            when(charted_last_week, lag("chart_rank").over(content_window)),
        )
    )


def build_listener_profiles(plays: DataFrame) -> DataFrame:
    """Summarize each user's listening volume, variety, top content and longest daily streak.

    Grouping sets aggregate the plays by content, by device and by day in a single pass. The only
    collected list holds a user's distinct active days, so its size is bounded by the date range.
    """
    dimensions = ["content_id", "device_id", EVENT_DATE]
    dimension_totals = plays.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(
        (grouping(EVENT_DATE) == 0).alias("by_day"),
        count("*").alias("plays"),
        sum_as_decimal("ms_played").alias("total_ms"),
        F.max("played_at").alias("last_played"),
    )
    content_sort_key = when(
        isnotnull("content_id"), struct(-col("plays"), "content_id")
    )
    return dimension_totals.groupBy("user_id").agg(
        F.sum(when(col("by_day"), col("plays"))).alias("plays"),
        sum_as_long(when(col("by_day"), col("total_ms"))).alias("total_ms"),
        count("content_id").alias("contents"),
        count("device_id").alias("devices"),
        F.min(content_sort_key)["content_id"].alias("top_content"),
        count(EVENT_DATE).alias("active_days"),
        _longest_streak(sort_array(collect_list(unix_date(EVENT_DATE)))).alias(
            "longest_streak"
        ),
        F.max("last_played").alias("last_played"),
    )


def _longest_streak(sorted_values: Column) -> Column:
    """Return the length of the longest run of consecutive values in a sorted array."""

    def make_state(
        last_value: Column, run_length: Column, max_length: Column
    ) -> Column:
        return struct(
            last_value.alias("last"), run_length.alias("run"), max_length.alias("best")
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return make_state(value, run_length, greatest(acc["best"], run_length))

    return aggregate(sorted_values, make_state(lit(0), lit(0), lit(0)), update_state)[
        "best"
    ].cast("long")
