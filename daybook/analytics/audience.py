"""Active user counts and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from daybook.columns import EVENT_DATE
from daybook.functions import utc


def active_users(
    plays: DataFrame, calendar: DataFrame, lookback_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct listeners in rolling windows ending on each calendar ``activity_date``.

    On any date, a user is counted only through their most recent active day, which covers the dates
    up to their next one. Active days can therefore be aggregated by the number of days they cover,
    and only those counts are exploded by day, which avoids a row per user per day.
    """
    user_window = Window.partitionBy("user_id").orderBy(EVENT_DATE)
    days_until_next = datediff(lead(EVENT_DATE).over(user_window), EVENT_DATE)
    days_covered = least(days_until_next, lit(max(lookback_days)))
    age, user_count = col("age"), col("count")
    conditions = {f"active_{days}d": age < days for days in lookback_days}
    conditions["first_time_users"] = col("is_first") & (age == 0)
    counts = (
        plays.select("user_id", EVENT_DATE)
        .dropna()
        .distinct()
        .withColumns(
            {
                "days": days_covered,
                "is_first": lag(EVENT_DATE).over(user_window).isNull(),
            }
        )
        .groupBy(EVENT_DATE, "days", "is_first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add(EVENT_DATE, age).alias("activity_date"))
        .agg(
            *(
                F.sum(when(condition, user_count)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return calendar.join(counts, "activity_date", "left").fillna(0)


def compute_cohort_retention(plays: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week since sign-up.

    ``accounts`` may have multiple rows per ``user_id``; the earliest ``created_at`` is used.
    """
    cohorts = accounts.groupBy("user_id").agg(
        utc.start_of_week(utc.day_of(F.min("created_at"))).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        plays.select("user_id", utc.start_of_week(EVENT_DATE).alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "weeks_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
