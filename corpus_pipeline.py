"""Corpus preprocessing pipeline: language ID, line dedup, near-dedup, decontamination and BPE.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``, and receives the previous stage's full output.
Every stage except the last preserves its input columns, regardless of their names. All stages
return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from daybook.llm import bpe, decontamination, language, lines, near_duplicates, queries
from daybook.llm.stages import resume_stages, run_stages
from daybook.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled rows and drop documents that match no known language.

    Documents whose text is null or has no letters are also dropped. Rows without ``lang`` are
    classified like any other; if no row is labelled, every text containing a letter is kept.
    Duplicate rows are either all kept or all dropped.
    """
    return language.drop_rejected(docs, language.LanguageModel.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the document with the smallest id (nulls last).

    No rows are dropped, even if all their lines are removed. ``n_chars`` is recomputed when the
    text changes. Rows with no lines removed, including those with null text, are unchanged.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("whole"))
    updated_row = col("whole").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("whole"))
    return lines.remove_repeated_lines(packed).select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of each duplicate row.

    Documents are near duplicates if they share 80% of their 5-word shingles. Documents with no
    words or no id are not clustered, so they are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from a benchmark item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip check.

    Null text produces no tokens. The two digest columns come from ``queries.token_digests``.
    """
    encoded = bpe.round_trip(docs.select("doc_id", "text"), queries.load_byte_codec())
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id", *queries.token_digests(), "token_ids", is_lossless.alias("intact")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    return run_stages(queries.read_table(spark, sf_dir), STAGES, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work`` so a rerun skips completed stages."""
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    return resume_stages(
        queries.read_table(spark, sf_dir), STAGES, sf_dir, work, input_paths
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="folder or URI with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result for a rerun to use"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if args.work:
        tokens = resume(spark, args.folder, args.work)
    else:
        tokens = run(spark, args.folder)
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
