"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical
k-means fits several centroids per language to cover different registers and scripts. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is below a threshold. Short texts have low similarity to every centroid, so the threshold
depends on the number of distinct n-grams.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    size,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.arrays import (
    to_bytes_list,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
)
from daybook.llm.frames import unique_column_name, text_or_empty, with_struct_fields

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = 0x9E3779B1
_SPACE = ord(" ")
_SLICE_BYTES = 2**18
_TEXTS_PER_CENTROID = 20
_SIZE_BINS = 12
# Each centroid takes 128 kB, so this caps the collected and broadcast model at 128 MB.
_MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, centroids and calibration curves for language identification.

    ``centroids`` has one column per entry in ``languages``. ``typical`` maps each language to its
    calibration curve: distinct n-gram counts and the median cosine similarity of its training
    texts at those counts.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical: dict[str, tuple[list[float], list[float]]]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, num_centroids: int = 4, max_examples: int = 1000
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, skipping rows with no language or no letters.

        Document frequencies are computed over all remaining rows. Each language gets up to
        ``num_centroids`` centroids and a calibration curve, fitted on a hash-based sample of at
        most ``max_examples`` texts.
        """
        train_df = labelled_df.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        train_df = train_df.select("text", col("lang").cast("string"))
        counts_df = train_df.groupBy("lang").agg(
            F.count("*"), approx_count_distinct("text")
        )
        count_rows = counts_df.limit(_MAX_CENTROIDS + 1).collect()
        num_docs = sum(row[1] for row in count_rows)
        text_counts = {lang: count for lang, _, count in count_rows}
        if len(text_counts) * num_centroids > _MAX_CENTROIDS:
            raise ValueError(
                f"a model holds at most {_MAX_CENTROIDS} centroids of all languages"
            )
        idf = np.log((1 + num_docs) / (1 + _count_document_frequencies(train_df))) + 1
        idf = idf.astype(np.float32)
        fitted = sorted(
            _fit_languages(
                _sample_per_language(train_df, text_counts, max_examples),
                idf,
                num_centroids,
            )
        )
        blocks = [
            np.frombuffer(row.centroids, "<f4").reshape(-1, _NUM_FEATURES)
            for row in fitted
        ]
        return cls(
            idf,
            np.concatenate(
                [np.zeros((0, _NUM_FEATURES), np.float32), *blocks]
            ).T.copy(),
            tuple(row.lang for row, block in zip(fitted, blocks) for _ in block),
            {row.lang: (row.sizes, row.cosines) for row in fitted},
        )

    def predict(self, texts: pa.Array, tolerance: float) -> list[np.ndarray]:
        """Return the predicted language, cosine similarity and rejection flag for each text."""
        offsets, features, weights = _compute_tfidf_vectors(texts, self.idf)
        ngram_counts = np.diff(offsets)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = ngram_counts == 0
        for i in np.flatnonzero(ngram_counts) if self.languages else ():
            row_slice = slice(offsets[i], offsets[i + 1])
            similarities = weights[row_slice] @ self.centroids.take(
                features[row_slice], axis=0
            )
            nearest = similarities.argmax()
            labels[i], scores[i] = self.languages[nearest], min(
                similarities[nearest], 1.0
            )
        for language, curve in self.typical.items():
            rejected |= (labels == language) & (
                scores < tolerance * np.interp(ngram_counts, *curve)
            )
        return [labels, scores, rejected]


def identify_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    A text is rejected if its score is below ``tolerance`` times the typical score for its n-gram
    count; it is still assigned the nearest language. Predictions depend only on the untruncated
    text, so duplicate rows get the same result. Ties go to the language that sorts first.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. An empty
    model also labels all other texts ``und``, but does not reject them. Empty input returns an
    empty DataFrame.
    """
    return with_struct_fields(docs, _predict_language(docs, model, tolerance))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the others unchanged."""
    prediction_col = unique_column_name(docs, "prediction")
    predictions_df = docs.withColumn(
        prediction_col, _predict_language(docs, model, tolerance)
    )
    return predictions_df.filter(~col(prediction_col)["rejected"]).drop(prediction_col)


def _predict_language(
    docs: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.map_rows(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts, tolerance),
        "lang_pred string, score double, rejected boolean",
        text_or_empty(),
        slice_bytes=_SLICE_BYTES,
    )


def _count_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(batches):
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for (texts,) in tasks.iter_slices(batch.columns, _SLICE_BYTES):
                doc_counts += np.bincount(
                    _count_ngrams(texts)[1], minlength=_NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    tasks.ship_package(df.sparkSession)
    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    frequencies = np.zeros(_NUM_FEATURES)
    for feature, doc_count in (
        partial_counts_df.groupBy("feature").sum("texts").collect()
    ):
        frequencies[feature] = doc_count
    return frequencies


def _sample_per_language(
    df: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, pre-filtering to reduce the shuffle."""
    fractions = [
        lit(value)
        for lang, count in text_counts.items()
        for value in (lang, 2 * limit / count)
    ]
    fraction = create_map(*fractions).cast("map<string,double>")[col("lang")]
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample_df = (
        df.withColumn("draw", sample_key).filter(col("draw") < fraction).distinct()
    )
    return sample_df.withColumn("place", row_number).filter(col("place") <= limit)


def _fit_languages(sample_df: DataFrame, idf: np.ndarray, num_centroids: int) -> list:
    def vectorize(texts, langs, row_numbers):
        offsets, features, weights = _compute_tfidf_vectors(texts, idf)
        return [
            langs,
            row_numbers,
            to_list_array(offsets, features),
            to_list_array(offsets, weights),
        ]

    def fit_language(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("place")
        features, weights = (
            examples[name].combine_chunks() for name in ("features", "weights")
        )
        offsets = features.offsets.to_numpy()
        active_features, col_indices = np.unique(
            features.flatten().to_numpy(), return_inverse=True
        )
        vectors = np.zeros((len(examples), len(active_features)), np.float32)
        vectors[get_parent_indices(offsets), col_indices] = weights.flatten().to_numpy()
        centroids, similarities = _fit_spherical_kmeans(
            vectors, min(num_centroids, 1 + len(vectors) // _TEXTS_PER_CENTROID)
        )
        full_centroids = np.zeros((len(centroids), _NUM_FEATURES), "<f4")
        full_centroids[:, active_features] = centroids
        ngram_counts = np.diff(offsets)
        bins = np.array_split(
            np.argsort(ngram_counts, kind="stable"), min(_SIZE_BINS, len(ngram_counts))
        )
        curve = [
            [0.0, *(float(np.median(metric[indices])) for indices in bins)]
            for metric in (ngram_counts, similarities)
        ]
        values = [examples["lang"][0].as_py(), full_centroids.tobytes(), *curve]
        return pa.table(
            [[value] for value in values], ["lang", "centroids", "sizes", "cosines"]
        )

    return (
        tasks.flat_map(
            sample_df.select("text", "lang", "place"),
            vectorize,
            "lang string, place int, features array<int>, weights array<float>",
        )
        .filter(size("features") > 0)
        .groupBy("lang")
        .applyInArrow(
            fit_language,
            "lang string, centroids binary, sizes array<double>, cosines array<double>",
        )
        .collect()
    )


def _fit_spherical_kmeans(
    vectors: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit unit centroids and return them with each vector's best leave-one-out similarity."""
    centroids = vectors[:num_clusters]
    objective = -1.0
    while True:
        _, labels = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        sums = (labels == np.arange(labels.max() + 1)[:, None]).astype(
            np.float32
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums / norms[:, None]
        prev_objective = objective
        objective = norms.sum()
        if objective <= prev_objective:
            break
    similarities = vectors @ centroids.T
    assignments = (np.arange(len(vectors)), labels)
    dot = similarities[assignments] * norms[labels]
    similarities[assignments] = (dot - 1) / np.sqrt(
        np.maximum(norms[labels] ** 2 - 2 * dot + 1, 1)
    )
    return centroids, similarities.max(axis=1)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors in CSR form: row offsets, feature indices and weights."""
    offsets, features, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(
        np.bincount(get_parent_indices(offsets), weights**2, len(texts))
    ).astype(np.float32)
    return offsets, features, weights / np.repeat(norms, np.diff(offsets))


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams after lowercasing and collapsing each run of non-letters to a space."""
    padded = [f" {text.decode(errors='replace')} " for text in to_bytes_list(texts)]
    lengths = np.array([len(text) for text in padded])
    code_points = _build_case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    code_points = code_points[keep_mask]
    key_prefixes = np.repeat(text_prefixes[:-1], lengths)[keep_mask]

    hashes = code_points * _HASH_MULTIPLIER
    keys = [(key_prefixes | hashes >> (32 - _FEATURE_BITS))[code_points != _SPACE]]
    for shift in range(1, _MAX_NGRAM_ORDER):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        keys.append(
            (key_prefixes[shift:] | hashes >> (32 - _FEATURE_BITS))[
                key_prefixes[shift:] == key_prefixes[:-shift]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    features = (sorted_keys[run_starts] % _NUM_FEATURES).astype(np.int32)
    return (
        np.searchsorted(sorted_keys[run_starts], text_prefixes),
        features,
        np.diff(run_starts, append=len(sorted_keys)),
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
