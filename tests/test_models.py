"""Test model quality on held-out plays and check for data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from daybook.models.churn import predict_churn
from daybook.models.logistic import fit_probability
from daybook.models.recommendations import recommend
from daybook.models.segments import segment_listeners
from daybook.models.skips import predict_skips
from daybook.queries import inputs, predictions
from daybook.sources.scratch import materialize
from tests.helpers import at, to_multiset, query_plays, create_df, rows

CUT_OFF = pd.Timestamp(predictions.CUTOFF_DATE)

# Accuracy is checked on the sample data only; the "odd" archive is random and has no signal.
ARCHIVES = ["sf0.01", "odd"]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


@pytest.fixture(scope="module")
def odd_plays(spark, archives):
    return materialize(inputs.distinct_plays(spark, archives["odd"]))


@pytest.mark.parametrize("archive", ARCHIVES)
def test_recommendations_are_unplayed_and_beat_popularity_baseline(
    spark, archives, archive
):
    plays = query_plays(archives[archive]).dropna(subset=["content_id", "played_at"])
    train = plays[plays.played_at < CUT_OFF]
    holdout = plays[plays.played_at >= CUT_OFF]
    train_items, holdout_items = (
        split.groupby("user_id").content_id.agg(set) for split in (train, holdout)
    )
    listener_counts = train.groupby("content_id").user_id.nunique()
    popular_items = sorted(
        listener_counts.index, key=lambda item: (-listener_counts[item], item)
    )
    actual = (
        predictions.content_recommendations(spark, archives[archive])
        .toArrow()
        .to_pandas()
    )

    assert set(actual.user_id) <= set(train_items.index)
    hits = baseline_hits = 0
    for user, played in train_items.items():
        user_recs = actual[actual.user_id == user].sort_values("pick_rank")
        unplayed = [item for item in popular_items if item not in played]
        assert list(user_recs.pick_rank) == list(range(1, len(unplayed[:10]) + 1))
        assert user_recs.content_id.is_unique and set(user_recs.content_id) <= set(
            unplayed
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
        hits += bool(holdout_items.get(user, set()) & set(user_recs.content_id))
        baseline_hits += bool(holdout_items.get(user, set()) & set(unplayed[:10]))
    assert archive == "odd" or hits >= 1.8 * baseline_hits


@pytest.mark.parametrize("archive", ARCHIVES)
def test_churn_model_beats_constant_baseline(spark, archives, archive):
    plays = query_plays(archives[archive])
    day_offsets = (plays.played_at - CUT_OFF) / timedelta(1)
    recent_counts = (
        plays[(day_offsets >= -14) & (day_offsets < 0)].groupby("user_id").size()
    )
    retained_users = set(plays[(day_offsets >= 0) & (day_offsets < 7)].user_id)
    result = predictions.churn_prediction(spark, archives[archive]).toArrow()
    actual = result.to_pandas()

    expected = [
        (user, count, user not in retained_users)
        for user, count in recent_counts.items()
    ]
    assert to_multiset(result, "user_id", "recent_plays", "churned") == to_multiset(
        expected
    )
    assert actual.churn_probability.between(0, 1).all()
    if archive != "odd":
        play_count_auc = area_under_curve(actual.churned, -actual.recent_plays)
        assert (
            area_under_curve(actual.churned, actual.churn_probability)
            >= play_count_auc - 0.01
        )
        assert (
            (actual.churn_probability - actual.churned) ** 2
        ).mean() < actual.churned.var(ddof=0)


@pytest.mark.parametrize("archive", ARCHIVES)
def test_skip_model_beats_per_user_skip_rate_baseline(spark, archives, archive):
    plays = (
        query_plays(archives[archive])
        .eval("skipped = ms_played < 30000")
        .set_index("play_id")
    )
    train = plays[plays.played_at < CUT_OFF]
    holdout = plays[plays.played_at >= CUT_OFF]
    result = predictions.skip_prediction(spark, archives[archive]).toArrow()
    predicted = result.to_pandas().set_index("play_id").skip_probability[holdout.index]

    assert to_multiset(result, "play_id", "skipped") == to_multiset(
        holdout.skipped.items()
    )
    assert predicted.between(0, 1).all()
    if archive != "odd":
        global_rate = train.skipped.mean()
        user_rate = holdout.user_id.map(train.groupby("user_id").skipped.mean()).fillna(
            global_rate
        )
        baseline_auc = area_under_curve(holdout.skipped, user_rate)
        assert area_under_curve(holdout.skipped, predicted) > baseline_auc
        assert ((predicted - holdout.skipped) ** 2).mean() < (
            (global_rate - holdout.skipped) ** 2
        ).mean()


@pytest.mark.parametrize("archive", ARCHIVES)
def test_segments_have_low_within_cluster_variance(spark, archives, archive):
    plays = query_plays(archives[archive]).dropna(subset="played_at")
    angle = np.radians(plays.played_at.dt.hour * 15)
    skipped = plays.ms_played < 30000
    play_features = pd.DataFrame(
        {"skip": skipped, "sin": np.sin(angle), "cos": np.cos(angle)}
    )
    by_user = play_features.groupby(plays.user_id)
    features = by_user.mean().assign(volume=np.log(by_user.size()))
    result = predictions.listener_segments(spark, archives[archive]).toArrow()

    expected = zip(features.index, by_user.size(), features.skip)
    assert to_multiset(result, "user_id", "plays", "skip_share") == to_multiset(
        expected
    )

    points = (features - features.mean()) / features.std(ddof=0)
    segment = result.to_pandas().set_index("user_id").segment[points.index]
    centroids = points.groupby(segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == segment).mean() >= 0.98
    assert (
        distances[range(len(segment)), segment].sum()
        <= 0.65 * (points**2).to_numpy().sum()
    )


def test_listeners_with_identical_features_share_one_segment(spark):
    records = [(user, at(0), 1) for user in "abc"]
    plays_df = create_df(
        spark, "user_id string, played_at timestamp, ms_played long", records
    )

    assert to_multiset(segment_listeners(plays_df), "segment") == {(0,): 3}


def test_holdout_plays_do_not_leak_into_recommendations_or_churn(odd_plays):
    train_df = odd_plays.where(col("event_date") < predictions.CUTOFF_DATE)

    def run_models(plays_df):
        recommendations_df = recommend(plays_df, predictions.CUTOFF_DATE)
        churn_df = predict_churn(plays_df, predictions.CUTOFF_DATE)
        return to_multiset(recommendations_df), to_multiset(
            churn_df, "user_id", "churn_probability"
        )

    assert run_models(train_df) == run_models(odd_plays)


def test_holdout_durations_do_not_leak_into_skip_predictions(odd_plays):
    is_train = col("event_date") < predictions.CUTOFF_DATE
    masked_df = odd_plays.withColumn(
        "ms_played", when(is_train, col("ms_played")).otherwise(0)
    )
    expected_df, actual_df = (
        predict_skips(df, predictions.CUTOFF_DATE) for df in (odd_plays, masked_df)
    )

    assert to_multiset(expected_df, "play_id", "skip_probability") == to_multiset(
        actual_df, "play_id", "skip_probability"
    )


def test_single_class_training_data_yields_valid_probabilities(odd_plays):
    no_skips_df = odd_plays.withColumn("ms_played", lit(60_000))
    predictions_df = predict_skips(no_skips_df, predictions.CUTOFF_DATE)
    [(probability,)] = set(rows(predictions_df, "skip_probability"))

    assert 0 < probability < 0.01


def test_recommendations_are_independent_of_initial_link_limit(spark, archives):
    plays_df = materialize(inputs.distinct_plays(spark, archives["sf0.01"]))
    low_limit_df, high_limit_df = (
        recommend(plays_df, predictions.CUTOFF_DATE, first_links=n) for n in (1, 10**6)
    )

    assert to_multiset(low_limit_df) == to_multiset(high_limit_df)


def test_logistic_fit_separates_classes_with_small_feature_differences(spark):
    train_df = create_df(
        spark, "x double, outcome boolean", [(0.01, False), (0.02, True)] * 20
    )
    probability = fit_probability(train_df, ["x"], "outcome")

    assert train_df.where((probability > 0.9) == col("outcome")).count() == 40


def test_segmentation_raises_when_not_converged(odd_plays):
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_listeners(odd_plays, max_rounds=1)
