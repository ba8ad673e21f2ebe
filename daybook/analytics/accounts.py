"""Account counts per plan and transitions between plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    trunc,
    unix_micros,
)

from daybook.analytics.listening import PLAN_AND_COUNTRY, get_user_validity_intervals
from daybook.columns import VALID_FROM
from daybook.functions import utc
from daybook.operators import versions
from daybook.operators.sliced import with_previous
from daybook.operators.timeline import SINCE, UNTIL


def count_daily_accounts(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count accounts per country and plan at the start of each day in an inclusive date range.

    Each validity interval emits +1 on the first day it applies and -1 on the first day it no longer
    does. Only the running totals are exploded by day, which avoids a row per user per day.
    """
    end_exclusive = date_add(lit(end_date), 1)
    interval_start = greatest(utc.next_midnight_day(SINCE), lit(start_date))
    interval_end = least(utc.next_midnight_day(UNTIL), end_exclusive)
    segment_window = Window.partitionBy(*PLAN_AND_COUNTRY).orderBy("day")
    return (
        get_user_validity_intervals(history)
        .filter(interval_start < interval_end)
        .select(
            *PLAN_AND_COUNTRY,
            stack(lit(2), interval_start, lit(1), interval_end, lit(-1)).alias(
                "day", "change"
            ),
        )
        .groupBy(*PLAN_AND_COUNTRY, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("accounts", F.sum("change").over(segment_window))
        .withColumn("days", datediff(lead("day").over(segment_window), "day"))
        .filter(col("accounts") > 0)
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            date_add("day", "offset").alias("count_date"), *PLAN_AND_COUNTRY, "accounts"
        )
    )


def summarize_plan_changes(history: DataFrame) -> DataFrame:
    """Count plan transitions per month, with the mean time spent on the previous plan."""
    changed_versions = versions.get_changed_versions(
        history, ["user_id"], ["plan_tier"]
    )
    plan_periods = changed_versions.select("user_id", VALID_FROM, "plan_tier")
    tenure_micros = unix_micros(VALID_FROM) - unix_micros(col("old")[VALID_FROM])
    return (
        with_previous(plan_periods, ["user_id"], [VALID_FROM, "plan_tier"], "old")
        .filter(isnotnull("old"))
        .groupBy(
            trunc(utc.day_of(VALID_FROM), "month").alias("month_start"),
            col("old.plan_tier").alias("from_plan"),
            col("plan_tier").alias("to_plan"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("movers"),
            avg(tenure_micros / (utc.SECONDS_PER_DAY * utc.MICROS_PER_SECOND)).alias(
                "mean_stay_days"
            ),
        )
    )
