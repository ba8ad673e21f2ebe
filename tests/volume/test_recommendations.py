from __future__ import annotations

from random import Random

import pytest

from daybook.feeds import PLAYS_WITH_REQUIRED_ID
from daybook.models.recommendations import _recommend_from_neighbours
from daybook.operators.refine import build_distinct_events
from tests.helpers import to_multiset, make_raw_records, create_df, play
from tests.workload import measured


def test_low_scoring_neighbours_are_pruned_before_shuffle(large, tmp_path):
    rng = Random(1)
    content_ids = range(2000)
    depth = 32
    edges = {
        item: {n: rng.random() for n in rng.sample(content_ids, 40)}
        for item in range(60)
    }
    edges = {
        item: {n: 1 / (item + 1 + s) for n, s in neighbours.items()}
        for item, neighbours in edges.items()
    }
    items_by_user = {user: rng.sample(sorted(edges), 30) for user in range(100)}
    expected = []
    for user, played_items in items_by_user.items():
        candidates = sorted(
            (-s, n)
            for item in played_items
            for n, s in edges[item].items()
            if n not in played_items
        )
        recommendations = list(dict.fromkeys(neighbour for _, neighbour in candidates))[
            :10
        ]
        expected += [
            (user, rank, content_id)
            for rank, content_id in enumerate(recommendations, 1)
        ]
    edge_rows = [
        (item, *edge)
        for item, neighbours in edges.items()
        for edge in neighbours.items()
    ]
    play_rows = [
        (user, item)
        for user, played_items in items_by_user.items()
        for item in played_items
    ]

    with measured(large, tmp_path) as metrics:
        result_df = _recommend_from_neighbours(
            create_df(
                large, "content_id int, neighbour int, strength double", edge_rows
            ),
            create_df(large, "user_id int, content_id int", play_rows),
            10,
            depth,
        )

    assert to_multiset(result_df, "user_id", "pick_rank", "content_id") == to_multiset(
        expected
    )
    assert metrics.shuffled_rows < len(play_rows) * depth / 2


@pytest.mark.parametrize("through", ["content_id", "played_at"])
def test_pruning_trailing_columns_does_not_affect_deduplication(large, through):
    rng = Random(3)
    timestamps = [None, "2025-06-01T10:00:00", "2025-06-02T10:00:00"]
    choices = dict.fromkeys(
        ["user_id", "content_id", "device_id", "ms_played"], (None, "1", "2")
    )
    choices |= dict.fromkeys(["played_at", "created_at", "updated_at"], timestamps)
    play_rows = [
        play(
            str(n % 100),
            **{name: rng.choice(values) for name, values in choices.items()},
        )
        for n in range(2000)
    ]
    raw_df = create_df(
        large, PLAYS_WITH_REQUIRED_ID.raw_schema, make_raw_records(1, *play_rows)
    )
    pruned_df = build_distinct_events(PLAYS_WITH_REQUIRED_ID, raw_df, through)

    assert through in pruned_df.columns and "ms_played" not in pruned_df.columns
    assert to_multiset(pruned_df) == to_multiset(
        build_distinct_events(PLAYS_WITH_REQUIRED_ID, raw_df), *pruned_df.columns
    )
