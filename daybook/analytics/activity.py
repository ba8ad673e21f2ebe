"""Interval analytics on plays: sessionization, peak concurrency and cross-device overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    stack,
    struct,
    timestamp_seconds,
    when,
)

from daybook.columns import EVENT_DATE
from daybook.functions import utc
from daybook.functions.totals import WIDE_DECIMAL_TYPE, cast_sum_to_long
from daybook.operators.sessions import merge_intervals
from daybook.operators.sliced import with_running_totals
from daybook.sources.scratch import materialize

SESSION_GAP_SECONDS = 30 * utc.SECONDS_PER_MINUTE


def sessionize_plays(
    plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each user's plays into sessions, split on inactivity longer than ``gap_seconds``."""
    intervals = plays.filter(isnotnull("played_at")).select(
        "user_id",
        col("played_at").alias("session_start"),
        utc.add_millis("played_at", "ms_played").alias("session_end"),
        lit(1).alias("plays"),
        col("ms_played").cast(WIDE_DECIMAL_TYPE).alias("total_ms"),
    )
    sessions = merge_intervals(
        intervals,
        ["user_id"],
        "session_start",
        "session_end",
        gap_seconds,
        ["plays", "total_ms"],
    )
    return cast_sum_to_long(sessions)


def compute_hourly_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per hour and when it was first reached.

    Each minute's peak is computed independently, relative to the concurrency at the start of that
    minute. Those baselines are a running total over the minutes, computed in daily buckets, so the
    only unpartitioned window processes one row per day.
    """
    minute_window = Window.partitionBy("minute").orderBy("at")
    is_start = col("started") > 0
    minute_stats = materialize(
        _get_play_intervals(plays)
        .select(_explode_interval_endpoints(lit(1)))
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn(
            "minute",
            timestamp_seconds(
                utc.time_bucket("at", utc.SECONDS_PER_MINUTE) * utc.SECONDS_PER_MINUTE
            ),
        )
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.sum("started").alias("started"),
            F.min(when(is_start, struct(-col("rise"), "at", "rise"))).alias("top"),
        )
    )
    minute_peak = col("closing") - col("change") + col("top.rise")
    return (
        with_running_totals(
            minute_stats, "minute", "change", {"closing": []}, utc.SECONDS_PER_DAY
        )
        .filter(is_start)
        .groupBy(utc.hour_of("minute").alias("hour_start"))
        .agg(
            F.sum("started").alias("started_plays"),
            F.max(minute_peak).alias("peak_plays"),
            min_by("top.at", struct(-minute_peak, "top.at")).alias("peak_at"),
        )
    )


def count_cross_device_overlaps(plays: DataFrame) -> DataFrame:
    """Count, per user and day, the plays that started while another of their devices was playing.

    A play overlaps when the user's active play count exceeds the count on the play's own device, so
    two running totals replace a self-join. Plays that start at the same time on the same device are
    collapsed into the longest interval.
    """
    deltas = (
        _get_play_intervals(plays.filter(col("device_id") != ""))
        .groupBy("user_id", "device_id", "played_at")
        .agg(F.max("end").alias("end"), count("*").alias("plays"))
        .select("user_id", "device_id", _explode_interval_endpoints(col("plays")))
    )
    running_total_keys = {
        "on_any_device": ["user_id"],
        "on_this_device": ["user_id", "device_id"],
    }
    overlapping_plays = when(
        col("on_any_device") > col("on_this_device"), col("started")
    )
    return (
        with_running_totals(deltas, "at", "change", running_total_keys)
        .filter(col("started") > 0)
        .groupBy("user_id", utc.day_of("at").alias(EVENT_DATE), "device_id")
        .agg(
            F.sum("started").alias("plays"), F.sum(overlapping_plays).alias("clashing")
        )
        .groupBy("user_id", EVENT_DATE)
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("clashing").alias("clashing_plays"),
            count("clashing").alias("clashing_devices"),
        )
        .filter(col("clashing_devices") > 0)
    )


def _get_play_intervals(plays: DataFrame) -> DataFrame:
    """Keep plays with a start time and a positive duration, and add their ``end`` timestamp."""
    valid_plays = plays.filter(isnotnull("played_at") & (col("ms_played") > 0))
    return valid_plays.withColumn("end", utc.add_millis("played_at", "ms_played"))


def _explode_interval_endpoints(start_count: Column) -> Column:
    """Emit one row per interval endpoint, with its timestamp ``at`` and concurrency ``change``."""
    start = (col("played_at"), lit(1), start_count)
    end = (col("end"), lit(-1), start_count * 0)
    return stack(lit(2), *start, *end).alias("at", "change", "started")
