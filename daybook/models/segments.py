"""Listener segmentation by play count, skip rate and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    isnotnull,
    lit,
    log,
    radians,
    sin,
    stddev_pop,
    struct,
)

from daybook.functions import utc
from daybook.models.skips import is_skipped
from daybook.sources.scratch import materialize

_FEATURES = ["log_plays", "skip_share", "hour_sine", "hour_cosine"]

# Features with a smaller standard deviation are constant up to rounding error and are dropped.
_MIN_STDDEV = 1e-9


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, seed: int = 0, max_rounds: int = 1000
) -> DataFrame:
    """Assign each listener a ``segment`` using k-means on standardised features.

    The hour is cyclically encoded, so 23:00 is adjacent to midnight. Raises ``RuntimeError`` if
    k-means does not converge before reaching ``max_rounds`` iterations.
    """
    angle = radians(utc.hour_of_day("played_at") * 15)
    listeners = materialize(
        plays.filter(isnotnull("played_at"))
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            log(count("*")).alias("log_plays"),
            avg(is_skipped().cast("int")).alias("skip_share"),
            avg(sin(angle)).alias("hour_sine"),
            avg(cos(angle)).alias("hour_cosine"),
        )
    )
    profile_cols = ["user_id", "plays", "skip_share"]
    moments = listeners.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURES)
    )
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments.first())
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not standardised:
        return listeners.select(*profile_cols, lit(0).alias("segment"))

    features_df = listeners.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=max_rounds,
        tol=0.005,
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_rounds:
        raise RuntimeError(f"the segments did not settle within {max_rounds} rounds")
    return model.transform(features_df).select(*profile_cols, "segment")
