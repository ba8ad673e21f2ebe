"""ML queries that train on plays before a cutoff date and predict for the period after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.models.churn import predict_churn
from daybook.models.recommendations import recommend
from daybook.models.segments import segment_listeners
from daybook.models.skips import predict_skips
from daybook.queries import inputs

CUTOFF_DATE = date(2025, 10, 6)


def content_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 10 content items per listener, excluding those they played before the cutoff."""
    return recommend(
        inputs.distinct_plays(spark, sf_dir, through="played_at"), CUTOFF_DATE
    )


def churn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recent listener's probability of no plays in the week starting at the cutoff."""
    return predict_churn(inputs.distinct_plays(spark, sf_dir), CUTOFF_DATE)


def skip_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of a skip within 30 seconds for each play on or after the cutoff."""
    return predict_skips(inputs.distinct_plays(spark, sf_dir), CUTOFF_DATE)


def listener_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster listeners into four segments by volume, skipping and time of day, using all plays."""
    return segment_listeners(inputs.distinct_plays(spark, sf_dir))
