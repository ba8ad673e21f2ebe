"""Exact deduplication with separate handling of heavy hitters.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. A Misra-Gries summary finds candidate frequent digests, an exact count verifies them and
selects the id to keep, and that small table is broadcast so their duplicates are resolved map-side.
Only the remaining digests are shuffled, and none accounts for more than 1/``counters`` of all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    regexp_replace,
    row_number,
    sha2,
    struct,
)

from daybook.llm.frames import unique_column_name, stored, text_or_empty
from daybook.sources.scratch import release

HEAVY_HITTER_COUNTERS = 10_000

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest id in the duplicate group, and ``kept`` is true if it is the row's
    own id. Null text is treated as empty, and null ids sort last. Repeated rows each count towards
    ``group_size`` and get the same result. Empty input produces empty output.
    """
    digests = _compute_digests(docs)
    heavy_hitters = broadcast(summarize_frequent_digests(digests, counters))
    window = Window.partitionBy("text_sha256")
    frequent = digests.join(heavy_hitters, "text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {"keep_id": F.min("doc_id").over(window), "group_size": count("*").over(window)}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return frequent.unionByName(infrequent).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping one full row with the smallest id, even if that row repeats."""
    digests = _compute_digests(docs)
    heavy_hitters = summarize_frequent_digests(digests, counters)
    release(digests)
    digest_col, heavy_hitter_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    is_duplicate = (col(digest_col) == col(heavy_hitter_col)["text_sha256"]) & ~col(
        "doc_id"
    ).eqNullSafe(col(heavy_hitter_col)["keep_id"])
    window = Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_col, text_digest())
        .join(
            broadcast(heavy_hitters.select(struct("*").alias(heavy_hitter_col))),
            is_duplicate,
            "left_anti",
        )
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(digest_col, rank_col)
    )


def text_digest() -> Column:
    """Return the hex SHA-256 digest of the whitespace-normalised text."""
    return sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256)


def summarize_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each heavy-hitter digest.

    Heavy hitters are repeated digests with more than 1/(counters + 1) of the rows, so there are at
    most ``counters`` of them. Each task builds a Misra-Gries summary. The summaries are mergeable,
    so the top ``counters`` digests by total weight include every heavy hitter.
    """

    def misra_gries(batches):
        summary = None
        for batch in batches:
            incoming = pa.table(
                [batch.column(0), np.ones(len(batch), np.int64)], ["key", "weight"]
            )
            combined = (
                incoming if summary is None else pa.concat_tables([summary, incoming])
            )
            sums = combined.group_by("key", use_threads=False).aggregate(
                [("weight", "sum")]
            )
            weights = sums["weight_sum"].to_numpy()
            if len(weights) > counters:
                weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
            summary = pa.table([sums["key"], weights], ["key", "weight"]).filter(
                weights > 0
            )
        if summary is not None:
            yield from summary.to_batches()

    candidates = (
        digests.select("text_sha256")
        .mapInArrow(misra_gries, "key string, weight long")
        .groupBy(col("key").alias("text_sha256"))
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "text_sha256")
        .limit(counters)
    )
    return stored(
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", text_digest().alias("text_sha256")))
