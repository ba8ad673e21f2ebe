from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from daybook.analytics.networks import compute_audience_overlap
from daybook.operators.overlap import _count_shared_small_members, find_top_overlaps
from daybook.operators.skew import SALT, Salting
from tests.helpers import to_multiset, create_df, rows
from tests.workload import measured


def test_pairs_are_counted_without_being_shuffled(large, tmp_path):
    rng = Random(2)
    baskets = [rng.sample(range(500), 40) for _ in range(30)]
    item_counts = Counter(item for basket in baskets for item in basket)
    memberships = [
        (n, item, item_counts[item], 40)
        for n, basket in enumerate(baskets)
        for item in basket
    ]

    with measured(large, tmp_path) as metrics:
        actual = rows(
            _count_shared_small_members(
                create_df(
                    large, "member int, a long, size_a long, reach int", memberships
                )
            )
        )

    expected = Counter(
        frozenset(pair) for basket in baskets for pair in combinations(basket, 2)
    )
    assert len(actual) == len(expected)
    assert {
        frozenset((a, b)): shared_count for a, _, b, _, shared_count in actual
    } == expected
    assert all(
        (size_a, size_b) == (item_counts[a], item_counts[b])
        for a, size_a, b, size_b, _ in actual
    )
    assert metrics.shuffled_rows < 3 * len(memberships)


def test_pairs_are_scanned_only_for_thresholds_and_candidates(large, tmp_path):
    rng = Random(3)
    baskets = [rng.sample(range(600), 100) for _ in range(60)]
    pairs = {frozenset(pair) for basket in baskets for pair in combinations(basket, 2)}
    memberships = [
        (n, item) for n, basket in enumerate([*baskets, range(300)]) for item in basket
    ]

    with measured(large, tmp_path) as metrics:
        actual = rows(
            find_top_overlaps(create_df(large, "member int, item int", memberships))
        )

    assert len(actual) > 5000
    assert metrics.read_rows < 3.5 * len(pairs)


def test_hot_item_is_salted_on_both_sides_of_pair(large, monkeypatch):
    memberships = [(n, item) for n in range(1, 601) for item in (0, n)] + [
        (0, n) for n in range(601)
    ]
    max_group_sizes, original_join = {}, Salting.join

    def spy_join(salting, left_df, lookup_df, how="inner"):
        if how == "left":
            group_counts_df = salting.deal(left_df).groupBy(*salting.key, SALT).count()
            (max_group_sizes[salting.key],) = max(rows(group_counts_df, "count"))
        return original_join(salting, left_df, lookup_df, how)

    monkeypatch.setattr(Salting, "join", spy_join)

    assert (
        find_top_overlaps(create_df(large, "member int, item int", memberships)).count()
        == 610
    )
    assert max(max_group_sizes["a",], max_group_sizes["b",]) < 150


def test_audience_overlap_ignores_nulls_and_duplicates_with_heavy_listener(large):
    plays = [("large", str(n)) for n in range(300)] + [("large", "")]
    plays += [
        (user, content) for user in ("u1", None) for content in ("1", "", "rare", None)
    ] * 2
    plays += [("u2", "1"), ("u2", "rare")]

    assert to_multiset(
        compute_audience_overlap(
            create_df(large, "user_id string, content_id string", plays)
        )
    ) == to_multiset(
        [
            ("1", 1, "", 2, 2 / 3),
            ("1", 2, "rare", 2, 2 / 3),
            ("", 1, "1", 2, 2 / 3),
            ("rare", 1, "1", 2, 2 / 3),
        ]
    )
