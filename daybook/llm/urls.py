"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams.

Host and path n-grams are hashed with different prefixes, so the model can tell which part of the
URL they came from. Classification is a single map over the pages and runs inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from daybook.llm.frames import unique_column_name, stored
from daybook.sources.scratch import release

ALLOW, BLOCK = "allow", "block"

_NGRAM_ORDERS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or just a ``prior`` if the training data lacked a class."""

    regression: LogisticRegressionModel | None
    prior: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 20_000,
        num_features: int = 2**15,
        penalty: float = 0.001,
    ) -> UrlClassifier:
        """Train on the ``url`` and ``verdict`` columns, skipping rows with an unknown verdict.

        At most ``max_examples`` distinct rows are used, sampled by hash. Class weights are
        balanced, so both verdicts contribute equally however rare one of them is.
        """
        examples = stored(
            labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
            .select("url", (col("verdict") == BLOCK).cast("double").alias("label"))
            .transform(split_urls)
            .drop("url")
            .distinct()
            .orderBy(xxhash64("host", "path"), "host", "path", "label")
            .limit(max_examples)
        )
        prior = examples.agg(avg("label")).first()[0] or 0.0
        regression = None
        if 0 < prior < 1:
            weight = 0.5 / when(col("label") == 1, prior).otherwise(1 - prior)
            regression = LogisticRegression(
                regParam=penalty, standardization=False, tol=1e-4, weightCol="weight"
            ).fit(
                _with_features(examples, "features", num_features).withColumn(
                    "weight", weight
                )
            )
        release(examples)
        return cls(regression, prior)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability of a block, to rows with ``host`` and ``path``."""
        if self.regression is None:
            return pages.withColumn("block_score", lit(self.prior))
        model = self.regression
        features_col = unique_column_name(pages, "features")
        prob_col = unique_column_name(pages, "chances")
        params = {
            model.featuresCol: features_col,
            model.probabilityCol: prob_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return (
            model.transform(
                _with_features(pages, features_col, model.numFeatures), params
            )
            .withColumn("block_score", vector_to_array(col(prob_col))[1])
            .drop(features_col, prob_col)
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when its score
    exceeds the threshold. Each row is classified independently on its whole URL, so duplicates get
    the same verdict and empty input gives empty output. A null URL has an empty host and path, and
    falls back to the classifier.
    """
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = classifier.score(apply_rules(pages, rules))
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties go to the rule with the longer host, then to the block rule.
    """
    ranked = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in ranked
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return split_urls(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def _with_features(pages: DataFrame, output_col: str, num_features: int) -> DataFrame:
    ngrams_col = unique_column_name(pages, "grams")
    tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=num_features, binary=True
    )
    ngrams = concat(_extract_ngrams("host"), _extract_ngrams("path"))
    return tf.transform(pages.withColumn(ngrams_col, ngrams)).drop(ngrams_col)


def _extract_ngrams(url_part: str) -> Column:
    padded = concat(lit("^"), col(url_part), lit("$"))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}})).")) for n in _NGRAM_ORDERS
    )
    return transform(concat(*ngrams), lambda ngram: concat(lit(url_part[0]), ngram))
