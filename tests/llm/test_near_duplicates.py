from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from daybook.llm import components, near_duplicates, queries
from daybook.llm.minhash import MinHash, permutations
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import (
    PASSAGE,
    documents,
    replace_random_words,
    preserves_internal_name_columns,
    generate_text,
    run_expected_sql,
    with_internal_name_columns,
    write_corpus,
)


def track_verification_counts(monkeypatch) -> list[tuple[int, int]]:
    """Return a list that records candidate pair and verified edge counts as each round runs."""
    round_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        edges_df = original_verify(pairs_df, *args)
        round_counts.append((pairs_df.count(), edges_df.count()))
        return edges_df

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return round_counts


def test_query_matches_reference_sql(spark, corpus):
    assert to_multiset(queries.near_dedup(spark, corpus)) == to_multiset(
        run_expected_sql(corpus, "near_dedup")
    )


def test_prefix_filter_finds_all_edges_missed_by_pivots(spark, tmp_path, monkeypatch):
    base_text = generate_text("base", 200)
    rng = random.Random(0)
    variants = [
        replace_random_words(base_text, i, rng.randint(4, 9)) for i in range(150)
    ]
    derived_variants = [
        replace_random_words(text, 1000 + i, rng.randint(3, 6))
        for i, text in enumerate(variants)
    ]
    corpus_dir = write_corpus(
        tmp_path, list(enumerate(variants + derived_variants)), []
    )
    select_pivots = near_duplicates._pivots
    empty_pivots = F.slice("pivots", 1, 0)
    monkeypatch.setattr(
        near_duplicates,
        "_pivots",
        lambda *args: select_pivots(*args).withColumn("pivots", empty_pivots),
    )
    round_counts = track_verification_counts(monkeypatch)

    assert to_multiset(queries.near_dedup(spark, corpus_dir)) == to_multiset(
        run_expected_sql(corpus_dir, "near_dedup")
    )
    assert round_counts[-1][1] > 0


def test_large_groups_generate_few_candidate_pairs(spark, monkeypatch):
    base_text = generate_text("base", 300)
    near_duplicate_rows = [
        (doc_id, replace_random_words(base_text, doc_id, 2)) for doc_id in range(1500)
    ]
    shared_passage_rows = [
        (doc_id, f"{PASSAGE} {generate_text(doc_id, 25)}")
        for doc_id in range(1500, 3000)
    ]
    round_counts = track_verification_counts(monkeypatch)
    result_df = near_duplicates.find_near_duplicates(
        documents(spark, near_duplicate_rows + shared_passage_rows)
    )

    expected = [(doc_id, 0 if doc_id < 1500 else doc_id) for doc_id in range(3000)]
    assert to_multiset(result_df, "doc_id", "component_id") == to_multiset(expected)
    assert sum(num_pairs for num_pairs, _ in round_counts) < 15 * 3000


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    records = [(size, " ".join(words[: size + 4])) for size in (125, 100, 80, 63)]
    result_df = near_duplicates.find_near_duplicates(documents(spark, records))

    expected = [(125, 80), (100, 80), (80, 80), (63, 63)]
    assert to_multiset(result_df, "n_shingles", "component_id") == to_multiset(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    records = [
        (2, PASSAGE),
        (1, PASSAGE.upper()),
        (1, PASSAGE.upper()),
        (None, PASSAGE),
        (3, None),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        with_internal_name_columns(documents(spark, records))
    )

    assert to_multiset(deduplicated_df, "doc_id") == to_multiset([(1,), (None,), (3,)])
    assert preserves_internal_name_columns(deduplicated_df)


def test_minhash_signatures_use_circular_shifts_and_estimate_jaccard():
    minhash, text = MinHash(), generate_text(0, 2000)
    shingle_sets = minhash.shingle_sets(
        pa.array([text, replace_random_words(text, 0, 100)])
    )
    signature_a, signature_b = minhash.signatures(shingle_sets)
    first_perm, shifted_perms = permutations(minhash.seed, len(signature_a))
    second_perm = shifted_perms[:, 0]
    positions = first_perm[shingle_sets[0] % len(first_perm)]
    jaccard = len(np.intersect1d(*shingle_sets)) / len(np.union1d(*shingle_sets))

    assert signature_a.tolist() == [
        second_perm[(positions + k) % len(second_perm)].min()
        for k in range(len(signature_a))
    ]
    assert abs((signature_a == signature_b).mean() - jaccard) < 0.1


@pytest.mark.parametrize("links_per_task", [10**6, 40])
def test_finds_chain_star_and_pair_components_across_tasks(spark, links_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *((leaf, 700) for leaf in range(300, 900)), (1001, 1000)]
    roots_df = components.find_star_roots(
        create_df(session, "leaf long, hub long", edges), links_per_task
    )

    expected_components = (range(200), range(300, 900), (1000, 1001))
    assert to_multiset(roots_df) == to_multiset(
        (node, component[0]) for component in expected_components for node in component
    )


@pytest.mark.parametrize(
    ("batches", "parts"),
    [([], []), ([0, 4, 6], [10]), ([7, 7, 0, 7], [10, 10, 1]), ([30], [10, 10, 10])],
)
def test_edges_are_split_into_bounded_chunks(batches, parts):
    edges = pa.record_batch(
        {"leaf": np.arange(sum(batches)), "hub": -np.arange(sum(batches))}
    )
    input_batches = [
        edges[start:end] for start, end in pairwise(np.cumsum([0, *batches]))
    ]
    chunks = list(components._iter_edge_chunks(input_batches, 10))

    assert [chunk.shape for chunk in chunks] == [(2, size) for size in parts]
    assert [edge for chunk in chunks for edge in zip(*chunk)] == [
        (n, -n) for n in range(sum(parts))
    ]


def test_relabelling_large_component_avoids_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    members_df = create_df(
        session, "node long, root long", [(node, 7) for node in range(7, 8007)]
    )
    root_updates_df = create_df(session, "node long, root long", [(7, 3), (3, 3)])
    roots_df = components.compose_root_mappings(members_df, root_updates_df)

    assert to_multiset(roots_df, "root") == {(3,): 8001}
    assert max(to_multiset(roots_df.select(spark_partition_id())).values()) < 4500
