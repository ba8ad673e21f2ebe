from __future__ import annotations

from collections import Counter

from daybook.llm import exact, queries
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    documents,
    preserves_internal_name_columns,
    run_expected_sql,
    with_internal_name_columns,
)

# Two hot keys cover a third and a ninth of the rows. Every other text occurs at most twice.
SKEWED_ROWS = [
    (n, "hot  text" if n % 3 == 0 else "warm" if n % 9 == 1 else f"t{n // 3}")
    for n in range(900)
]


def test_query_matches_reference_sql(spark, corpus):
    assert to_multiset(queries.exact_dedup(spark, corpus)) == to_multiset(
        run_expected_sql(corpus, "exact_dedup")
    )


def test_selects_exactly_the_frequent_digests_for_broadcast(spark):
    digests_df = documents(spark, SKEWED_ROWS).select(
        "doc_id", exact.text_digest().alias("text_sha256")
    )

    def get_heavy_hitters(num_counters: int) -> Counter:
        return to_multiset(
            exact.summarize_frequent_digests(digests_df, num_counters),
            "keep_id",
            "group_size",
        )

    assert get_heavy_hitters(1) == to_multiset([])
    assert get_heavy_hitters(3) == to_multiset([(0, 300)])
    assert get_heavy_hitters(20) == to_multiset([(0, 300), (1, 100)])


def test_skew_handling_does_not_change_result(spark):
    docs_df = documents(spark, SKEWED_ROWS)
    group_sizes = Counter(text for _, text in SKEWED_ROWS)
    min_ids = {text: doc_id for doc_id, text in reversed(SKEWED_ROWS)}
    expected = [
        (doc_id, min_ids[text], group_sizes[text], doc_id == min_ids[text])
        for doc_id, text in SKEWED_ROWS
    ]

    assert to_multiset(
        exact.find_exact_duplicates(docs_df, counters=3).drop("text_sha256")
    ) == to_multiset(expected)


def test_deduplication_keeps_one_complete_row_per_text(spark):
    records = [*SKEWED_ROWS, (0, "hot\ttext"), (None, "warm"), (None, None), (None, "")]
    deduplicated_df = exact.drop_exact_duplicates(
        with_internal_name_columns(documents(spark, records)), counters=3
    )
    min_ids = {text: doc_id for doc_id, text in reversed(SKEWED_ROWS)}

    assert Counter(doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")) == Counter(
        [*min_ids.values(), None]
    )
    assert preserves_internal_name_columns(deduplicated_df)
