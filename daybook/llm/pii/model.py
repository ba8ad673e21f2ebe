"""Gradient-boosted trees over candidate spans, with a calibrated threshold for each PII kind.

Spark extracts and labels the candidates in the training texts and counts them by feature vector.
The trees are fitted to that bounded table of counts using Newton steps on the logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exists, inline, xxhash64

from daybook.llm.frames import text_or_empty
from daybook.llm.pii.candidates import KINDS, find_candidates

_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.limit
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features: str) -> str:
        branches = f"{self.low.sql(features)}, {self.high.sql(features)}"
        return f"if({features}[{self.feature}] <= {self.limit}, {branches})"


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble that predicts a span's log odds, with a threshold for each of ``KINDS``."""

    trees: tuple[Leaf | Split, ...]
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_rounds: int = 40,
        max_depth: int = 4,
        recall_weight: float = 2.0,
        max_candidates: int = 100_000,
    ) -> SpanModel:
        """Train on ``text`` and ``spans``, which lists the ``start`` and ``end`` of all PII in it.

        A candidate is positive if it matches a labelled span exactly. At most ``max_candidates``
        are sampled by hash. Candidates from a quarter of the texts are held out, and each threshold
        is chosen to maximize their F-beta score, with ``recall_weight`` as beta.
        """
        rows = sorted(_count_labelled_candidates(labelled_df, max_candidates).collect())
        if not rows:
            raise ValueError("the labelled texts hold no candidate to learn from")
        is_holdout, kinds, features, positives, totals = map(np.array, zip(*rows))
        trees, scores, is_train = [], np.zeros(len(rows)), ~is_holdout
        for _ in range(num_rounds):
            probs = 1 / (1 + np.exp(-scores))
            gradients = totals * probs - positives
            hessians = totals * probs * (1 - probs)
            trees.append(
                _grow_tree(
                    features[is_train],
                    gradients[is_train],
                    hessians[is_train],
                    max_depth,
                )
            )
            scores += trees[-1].predict(features)
        kind_masks = (is_holdout & (kinds == kind) for kind in range(len(KINDS)))
        thresholds = (
            _select_threshold(scores[m], positives[m], totals[m], recall_weight)
            for m in kind_masks
        )
        return cls(tuple(trees), tuple(thresholds))

    def accepts_sql(self, candidate: str) -> str:
        """Return a SQL predicate: the struct named ``candidate`` scores above its threshold."""
        score = (
            " + ".join(tree.sql(f"{candidate}.features") for tree in self.trees) or "0D"
        )
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        return f"{score} > array({thresholds})[{candidate}.kind]"


def _count_labelled_candidates(
    labelled_df: DataFrame, max_candidates: int
) -> DataFrame:
    start = col("start")
    end = col("end")
    text_hash = xxhash64("text").alias("draw")
    is_positive = exists(
        "spans", lambda span: (span["start"] == start) & (span["end"] == end)
    )
    return (
        labelled_df.select(text_hash, "spans", inline(find_candidates(text_or_empty())))
        .select("draw", "start", "kind", "features", is_positive.alias("is_right"))
        .orderBy("draw", "start", "features")
        .limit(max_candidates)
        .groupBy(col("draw") % 4 == 0, "kind", "features")
        .agg(count_if("is_right"), count("*"))
    )


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Leaf | Split:
    def score_leaf(grad_sum, hess_sum):
        return grad_sum**2 / (hess_sum + _LEAF_PENALTY)

    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_score = score_leaf(grad_sum, hess_sum) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, column in enumerate(features.T if max_depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        low_sums = [
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (gradients, hessians)
        ]
        split_scores = score_leaf(*low_sums) + score_leaf(
            grad_sum - low_sums[0], hess_sum - low_sums[1]
        )
        if len(split_scores) and split_scores.max() > best_score:
            best_score = split_scores.max()
            best_split = (feature, int(values[split_scores.argmax()]))
    if best_split is None:
        return Leaf(float(-_LEARNING_RATE * grad_sum / (hess_sum + _LEAF_PENALTY)))
    is_low = features[:, best_split[0]] <= best_split[1]
    masks = (is_low, ~is_low)
    return Split(
        *best_split,
        *(
            _grow_tree(features[m], gradients[m], hessians[m], max_depth - 1)
            for m in masks
        ),
    )


def _select_threshold(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray, beta: float
) -> float:
    """Return the score midpoint that maximizes F-beta, or 0 (even odds) if a class is missing."""
    if not 0 < positives.sum() < totals.sum():
        return 0.0
    negated_scores, bins = np.unique(-scores, return_inverse=True)
    true_pos, predicted_pos = (
        np.bincount(bins, counts).cumsum() for counts in (positives, totals)
    )
    best_index = (true_pos / (beta**2 * positives.sum() + predicted_pos)).argmax()
    return float(
        -np.append(negated_scores, negated_scores[-1] + 1)[
            best_index : best_index + 2
        ].mean()
    )
