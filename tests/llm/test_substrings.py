from __future__ import annotations

import random

import pytest

from daybook.llm import queries, substrings
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    PASSAGE,
    documents,
    replace_random_words,
    preserves_internal_name_columns,
    generate_text,
    run_expected_sql,
    with_internal_name_columns,
)


def brute_force(records: list[tuple[int, str]], window: int) -> list[tuple[int, str]]:
    first_doc_by_ngram, deduplicated = {}, []
    for doc_id, text in sorted(records):
        words, removed_positions = text.split(), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        deduplicated.append(
            (
                doc_id,
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ),
            )
        )
    return deduplicated


def test_substring_dedup_matches_reference_sql(spark, corpus):
    assert to_multiset(queries.substring_dedup(spark, corpus)) == to_multiset(
        run_expected_sql(corpus, "substring_dedup")
    )


@pytest.mark.parametrize(("window", "group_size"), [(1, 3), (9, 10_000), (13, 2)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, group_size):
    rng = random.Random(window)
    records = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    cleaned_df = substrings.remove_repeated_passages(
        documents(spark, records), window, group_size
    )

    assert to_multiset(cleaned_df, "doc_id", "kept_text") == to_multiset(
        brute_force(records, window)
    )


def test_skewed_prefixes_are_extended_to_fit_group_size(spark, monkeypatch):
    base_text = generate_text("base", 200)
    text_factories = (
        lambda doc_id: f"{generate_text(doc_id, 40)} {PASSAGE} {generate_text(-doc_id, 40)}",
        lambda doc_id: replace_random_words(base_text, doc_id, 3),
        lambda doc_id: base_text,
    )
    records = [(doc_id, text_factories[doc_id % 3](doc_id)) for doc_id in range(300)]
    group_sizes = []
    original_subtree_repeats = substrings._subtree_repeats

    def subtree_repeats_spy(suffixes_df, *args):
        group_sizes.extend(
            size for _, size in suffixes_df.groupBy("prefix").count().collect()
        )
        return original_subtree_repeats(suffixes_df, *args)

    monkeypatch.setattr(substrings, "_subtree_repeats", subtree_repeats_spy)
    cleaned_df = substrings.remove_repeated_passages(
        documents(spark, records), group_size=20
    )

    assert to_multiset(cleaned_df, "doc_id", "kept_text") == to_multiset(
        brute_force(records, 50)
    )
    assert max(group_sizes) <= 20


def test_spans_are_maximal_and_matches_shorter_than_window_are_ignored(spark):
    words = PASSAGE.split()
    partial_match = " ".join([*words[:49], "-", *words[21:]])
    records = [(1, PASSAGE), (2, f"x y {PASSAGE} z"), (3, partial_match)]
    cleaned_df = substrings.remove_repeated_passages(
        with_internal_name_columns(documents(spark, records))
    )

    spans = dict(rows(cleaned_df, "doc_id", "removed_spans"))
    assert spans == {1: [], 2: [{"start": 2, "end": 72}], 3: []}
    assert preserves_internal_name_columns(cleaned_df)
