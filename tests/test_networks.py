"""Test connected components, PageRank and Jaccard similarity against brute-force references."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit

from daybook.analytics.networks import group_accounts_by_shared_device
from daybook.operators import overlap
from daybook.operators.overlap import find_top_overlaps
from daybook.operators.page_rank import page_rank
from daybook.queries import listening
from tests.helpers import to_multiset, query_plays, create_df, rows


def reference_connected_components(user_devices) -> list[tuple]:
    components = {user: {user} for user, _ in user_devices}
    first_user_by_device = {}
    for user, device in user_devices:
        if device:
            merged = (
                components[user]
                | components[first_user_by_device.setdefault(device, user)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (user, min(component), len(component)) for user, component in components.items()
    ]


def reference_pagerank(nodes: list, weights: Counter) -> dict:
    transitions = np.array(
        [[weights[src, dst] for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
def test_linked_accounts(spark, archives, archive):
    plays = query_plays(archives[archive])
    expected = reference_connected_components(list(zip(plays.user_id, plays.device_id)))

    assert to_multiset(
        listening.linked_accounts(spark, archives[archive])
    ) == to_multiset(expected)


def test_links_accounts_through_long_chain_and_high_degree_device(spark):
    users = [f"user {i}" for i in range(900)]
    Random(4).shuffle(users)
    edges = [
        (user, f"phone {n + step}")
        for n, user in enumerate(users[:300])
        for step in (0, 1)
    ]
    edges += [(user, "kiosk") for user in users[300:800]]
    edges += [(user, device) for user in users for device in (None, "")]

    result_df = group_accounts_by_shared_device(
        create_df(spark, "user_id string, device_id string", edges)
    )
    assert to_multiset(result_df) == to_multiset(reference_connected_components(edges))


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_content_rank(spark, archives, archive):
    plays = query_plays(archives[archive]).dropna(subset=["content_id", "played_at"])
    sorted_plays = plays.sort_values(["user_id", "played_at", "play_id"])
    weights = Counter(
        (previous.content_id, current.content_id)
        for previous, current in pairwise(sorted_plays.itertuples())
        if previous.user_id == current.user_id
        and previous.content_id != current.content_id
        and current.played_at - previous.played_at <= timedelta(minutes=30)
    )
    content_ids = sorted(set(plays.content_id))
    actual = rows(listening.content_rank(spark, archives[archive]))

    scores = {content: score for content, score, _ in actual}
    assert scores == pytest.approx(reference_pagerank(content_ids, weights), rel=0.005)
    assert sum(scores.values()) == pytest.approx(1)
    assert to_multiset(
        (content, weight) for content, _, weight in actual
    ) == to_multiset(
        (content, sum(weights[src, content] for src in content_ids))
        for content in content_ids
    )


def test_page_rank_is_accurate_on_chain_with_cycle_dangling_and_isolated_nodes(spark):
    weights = Counter(
        {**dict.fromkeys(pairwise(range(20)), 1), (19, 18): 1, (5, 20): 3}
    )
    nodes_df = create_df(spark, "node int", [(node,) for node in range(22)])
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source int, target int, weight long", weighted_edges)

    expected = reference_pagerank(list(range(22)), weights)
    assert dict(rows(page_rank(nodes_df, edges_df))) == pytest.approx(
        expected, rel=0.005
    )


@pytest.mark.parametrize(
    ("small_reach", "min_shared"), [(0, 2), (6, 1), (12, 2), (25, 3), (999, 2)]
)
def test_overlaps_are_exact_for_any_member_degree_threshold(
    spark, small_reach, min_shared
):
    rng = Random(5)
    memberships = [
        (member, str(item)) for member in (-1, -2) for item in range(70 + member)
    ]
    for member in range(300):
        offset, num_items = rng.randrange(5) * 10, rng.choice([2, 4, 8, 8, 16, 60])
        memberships += [
            (member, str(offset + int(rng.expovariate(4 / num_items))))
            for _ in range(num_items)
        ]
    members_by_item = defaultdict(set)
    for member, item in memberships:
        members_by_item[item].add(member)

    expected = []
    for item, members in members_by_item.items():
        candidates = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                -len(members & other_members),
                other_item,
            )
            for other_item, other_members in members_by_item.items()
            if other_item != item and len(members & other_members) >= min_shared
        )
        for rank, (neg_similarity, neg_shared, other_item) in enumerate(
            candidates[:3], start=1
        ):
            expected.append((item, rank, other_item, -neg_shared, -neg_similarity))

    memberships_df = create_df(spark, "member int, item string", memberships)
    assert to_multiset(
        find_top_overlaps(memberships_df, 3, min_shared, small_reach)
    ) == to_multiset(expected)


def test_overlaps_count_member_with_all_items_without_pair_explosion(spark):
    items_df = spark.range(100_000).toDF("item")
    paired_items_df = items_df.withColumn("member", expr("item div 2"))
    result_df = find_top_overlaps(
        paired_items_df.unionByName(items_df.withColumn("member", lit(-1)))
    )

    assert to_multiset(result_df) == to_multiset(
        (item, 1, item ^ 1, 2, 1.0) for item in range(100_000)
    )


@pytest.mark.parametrize("count", [25_000, 100_000])
def test_candidate_pairs_scale_linearly_when_members_share_all_items(
    spark, monkeypatch, count
):
    pair_counts, original_meet = [], overlap._meet

    def record_pair_count(*args):
        pairs_df = original_meet(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "_meet", record_pair_count)
    memberships_df = (
        spark.range(count).toDF("item").withColumn("member", explode(lit([1, 2, 3])))
    )
    result_df = find_top_overlaps(memberships_df)

    in_id_order = (
        "neighbour = rank - if(rank > item, 0, 1) AND shared = 3 AND similarity = 1"
    )
    assert (
        result_df.count()
        == result_df.filter(in_id_order).distinct().count()
        == 10 * count
    )
    assert sum(pair_counts) <= 33 * count
