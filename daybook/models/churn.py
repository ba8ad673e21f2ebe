"""Churn prediction: identify recent listeners who will have no plays in the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, lit, log, when

from daybook.columns import EVENT_DATE
from daybook.models.logistic import fit_probability
from daybook.sources.scratch import materialize

_FEATURES = ["log_plays", "log_active_days", "log_idle_days"]


def predict_churn(
    plays: DataFrame, cut_off: date, lookback_days: int = 14, horizon_days: int = 7
) -> DataFrame:
    """Return ``churn_probability`` and the actual outcome for users active in the lookback window.

    The model is trained on a snapshot taken one horizon earlier, so all of its labels are known
    by the cut-off.
    """
    day_offset = datediff(EVENT_DATE, lit(cut_off))
    activity = materialize(
        plays.filter(
            day_offset.between(-lookback_days - horizon_days, horizon_days - 1)
        )
        .groupBy("user_id", day_offset.alias("day"))
        .count()
    )
    train_df = _build_listener_features(
        activity, -horizon_days, lookback_days, horizon_days
    )
    probability = fit_probability(train_df, _FEATURES, "churned", penalty=0.01)
    return _build_listener_features(activity, 0, lookback_days, horizon_days).select(
        "user_id", "recent_plays", "churned", probability.alias("churn_probability")
    )


def _build_listener_features(
    activity: DataFrame, as_of_day: int, lookback: int, horizon: int
) -> DataFrame:
    days_ago = as_of_day - col("day")
    is_recent = days_ago.between(1, lookback)
    return (
        activity.groupBy("user_id")
        .agg(
            F.sum(when(is_recent, col("count"))).alias("recent_plays"),
            log(count_if(is_recent)).alias("log_active_days"),
            log(F.min(when(is_recent, days_ago))).alias("log_idle_days"),
            (count_if(days_ago.between(1 - horizon, 0)) == 0).alias("churned"),
        )
        .filter(isnotnull("recent_plays"))
        .withColumn("log_plays", log("recent_plays"))
    )
