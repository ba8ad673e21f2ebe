"""Logistic regression on a few numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from daybook.sources.scratch import materialize


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 0.001
) -> Column:
    """Fit a model for a boolean ``label`` and return its probability as a column expression.

    Examples are neither sampled nor binned; duplicates are aggregated into a single weighted row.
    If either class is missing, no model is fitted and the smoothed base rate is returned.
    """
    feature_cols = [col(name).cast("double").alias(name) for name in features]
    weighted_examples = materialize(examples.groupBy(*feature_cols, label).count())
    class_counts = dict(weighted_examples.groupBy(label).sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))

    train_df = weighted_examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(regParam=penalty, weightCol="count").fit(train_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
