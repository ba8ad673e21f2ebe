"""Queries that run each corpus operator on full tables and return a summary row per document.

A query is a function of ``(spark, sf_dir)``. The directory contains ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``. Long outputs are reported as digests so that
two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from daybook.llm import (
    bpe,
    decontamination,
    exact,
    language,
    lines,
    near_duplicates,
    pii,
    substrings,
    token_files,
    urls,
)
from daybook.llm.minhash import MinHash
from daybook.llm.urls import ALLOW, BLOCK, UrlRule
from daybook.sources.scratch import scratch_folder

NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=4, percent=80)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_byte_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the byte-level BPE codec from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.BytePairCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def load_word_encoder(tokenizer_dir: str | None = None) -> token_files.TextEncoder:
    """Load the word-level tokenizer, using id 1 as the end-of-document token."""
    path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return token_files.TextEncoder.from_file(path, end_id=1, by_word=True)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, sf_dir)
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.LanguageModel.fit(docs.filter(~is_holdout))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL, training the classifier on the URLs that match a rule."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classifier = urls.UrlClassifier.fit(urls.apply_rules(pages, URL_RULES))
    return urls.classify_urls(pages, URL_RULES, classifier).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document and report removals per document."""
    deduped_df = lines.remove_repeated_lines(_read_texts(spark, sf_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return exact.find_exact_duplicates(_read_texts(spark, sf_dir))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and report removals per document."""
    deduped_df = substrings.remove_repeated_passages(_read_texts(spark, sf_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept")
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively cluster documents that share at least 80% of their 4-word shingles."""
    return near_duplicates.find_near_duplicates(
        _read_texts(spark, sf_dir), NEAR_DUPLICATE_MINHASH
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of its base spans."""
    model = pii.SpanModel.fit(pii.starter_examples(spark))
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return pii.find_personal_data(_read_texts(spark, sf_dir), model).select(
        "doc_id",
        *map(count_base_spans, pii.KINDS),
        _sha256(_format_spans(base_spans), "base"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded bytes."""
    return bpe.round_trip(_read_texts(spark, sf_dir), load_byte_codec()).select(
        "doc_id", *token_digests()
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, sf_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_stream_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, read it back and summarize each document."""
    path = f"{scratch_folder(spark, 'tokens')}/stream"
    token_files.write_tokens(_read_texts(spark, sf_dir), path, load_word_encoder())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_digests() -> list[Column]:
    """Return ``n_tokens`` and digest columns for the decimal ``token_ids`` and ``decoded`` bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " "), "ids"),
        _sha256("decoded", "decoded"),
    ]


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""

    def to_sort_key(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(array_position(lit(list(pii.KINDS)), span["kind"]), span, label)

    return array_join(sort_array(transform(spans, to_sort_key))["label"], ",")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(f"{name}_sha256")
