"""Skip prediction: estimate whether a play will be abandoned early."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log

from daybook.columns import EVENT_DATE
from daybook.models.logistic import fit_probability
from daybook.operators.skew import Salting
from daybook.sources.scratch import materialize

SKIP_MS = 30_000

# Pseudo-count per target-encoded column, used to smooth skip rates towards the global rate.
_PRIOR_PLAYS = {"user_id": 8, "content_id": 20}


def is_skipped() -> Column:
    """Return whether a play was shorter than ``SKIP_MS``."""
    return col("ms_played") < SKIP_MS


def predict_skips(plays: DataFrame, cut_off: date) -> DataFrame:
    """Return ``skip_probability`` and the ``skipped`` label for each play on or after the cut-off.

    The features are the log-odds of a skip for the play's user and content before the cut-off.
    Training rows use leave-one-out encoding to avoid target leakage.
    """
    labelled = materialize(
        plays.select(
            "play_id", EVENT_DATE, *_PRIOR_PLAYS, is_skipped().alias("skipped")
        )
    )
    is_train = col(EVENT_DATE) < cut_off
    history = labelled.filter(is_train).drop("play_id")
    (global_rate,) = history.agg((count_if("skipped") + 1) / (count("*") + 2)).first()
    n_plays = col("seen") - is_train.cast("int")
    n_skips = col("skips") - (is_train & col("skipped")).cast("int")

    train_df, test_df = history, labelled.filter(~is_train)
    for column, prior in _PRIOR_PLAYS.items():
        salting = Salting.of(labelled, [column])
        skip_stats = history.groupBy(column).agg(
            count("*").alias("seen"), count_if("skipped").alias("skips")
        )
        rate = coalesce(
            (n_skips + prior * global_rate) / (n_plays + prior), lit(global_rate)
        )
        train_df, test_df = (
            salting.join(df, skip_stats, "left")
            .withColumn(f"{column}_odds", log(rate / (1 - rate)))
            .drop("seen", "skips")
            for df in (train_df, test_df)
        )

    features = [f"{column}_odds" for column in _PRIOR_PLAYS]
    probability = fit_probability(train_df, features, "skipped")
    return test_df.select("play_id", "skipped", probability.alias("skip_probability"))
