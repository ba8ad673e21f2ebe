from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from daybook.llm import lines, queries
from daybook.llm.perfect_hash import PerfectHash
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    preserves_internal_name_columns,
    get_executed_plan,
    run_expected_sql,
    with_internal_name_columns,
)

PARAMETRIZE_RESIDENT_BYTES = pytest.mark.parametrize("resident_bytes", [2**20, 0])


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, (2, count), np.uint64)


def test_query_matches_reference_sql_without_shuffling_text(spark, corpus):
    result_df = queries.line_dedup(spark, corpus)

    assert to_multiset(result_df) == to_multiset(run_expected_sql(corpus, "line_dedup"))
    assert "Exchange" not in get_executed_plan(result_df)


def test_distributed_shard_lookup_matches_reference_sql(spark, corpus):
    docs_df = queries.read_table(spark, corpus)
    cleaned_df = lines.remove_repeated_lines(docs_df, shard_keys=200, resident_bytes=0)
    result_df = cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256)
    )

    assert to_multiset(result_df) == to_multiset(run_expected_sql(corpus, "line_dedup"))


@PARAMETRIZE_RESIDENT_BYTES
def test_respects_min_documents_and_keeps_first_occurrence(spark, resident_bytes):
    def make_text(doc_id: int) -> str:
        return f"shared by pair {doc_id // 2}\nonly in number {doc_id}"

    records = [
        (doc_id, f"Accept all cookies\n{make_text(doc_id)}") for doc_id in range(400)
    ]
    docs_df = with_internal_name_columns(documents(spark, records))
    cleaned_df = lines.remove_repeated_lines(
        docs_df, min_documents=3, shard_keys=50, resident_bytes=resident_bytes
    )

    expected = [records[0], *((doc_id, make_text(doc_id)) for doc_id in range(1, 400))]
    assert to_multiset(cleaned_df, "doc_id", "kept_text") == to_multiset(expected)
    assert preserves_internal_name_columns(cleaned_df)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = random_keys(count)
    perfect_hash = PerfectHash.of(*keys)

    assert sorted(perfect_hash.slots(*keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(*np.ones((2, 2), np.uint64))


def test_fingerprints_filter_out_unknown_keys():
    keys = random_keys(5000)
    ones = np.ones(5000, np.int64)
    shard = lines.Shard.unpack(lines.Shard.of(*keys, 300 * ones, 0 * ones).pack())

    assert len(shard.losers(*keys, ones, 300)) == 5000
    assert len(shard.losers(*keys, ones, 100_000)) == 0
    assert len(shard.losers(*random_keys(5000, seed=1), ones, 2)) == 0
