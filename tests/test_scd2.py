"""Test the SCD2 operators against a Python reference. Each key is an independent random case."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.operators import scd2, timeline, versions
from daybook.sources.archive import read_archive
from daybook.sources.scratch import materialize
from tests.helpers import at, to_multiset, create_df, june, rows

HISTORY_SCHEMA = "id int, plan string, note string, valid_from timestamp, valid_to timestamp, is_current boolean"
SNAPSHOT_SCHEMA = (
    "snapshot_date date, id int, plan string, note string, changed timestamp"
)
SCD2_ARGS = (["id"], ["plan"], "changed")


def build_reference_history(snapshots: list[tuple]) -> list[tuple]:
    versions_by_key = defaultdict(list)
    for _, key, plan, note, changed in sorted(snapshots, key=lambda row: row[0]):
        if not versions_by_key[key] or (
            plan != versions_by_key[key][-1][0]
            and changed >= versions_by_key[key][-1][2]
        ):
            versions_by_key[key].append((plan, note, changed))
    return [
        (key, *version, end, end is None)
        for key, key_versions in versions_by_key.items()
        for version, end in zip(
            key_versions, [successor[2] for successor in key_versions[1:]] + [None]
        )
    ]


def test_apply_snapshot_matches_reference_and_is_idempotent(spark):
    rng = Random(1)
    snapshots = [
        (
            june(day),
            key,
            rng.choice([None, "", "plus"]),
            f"day {day}",
            at(rng.randrange(3)),
        )
        for day in range(1, 5)
        for key in range(400)
        if rng.random() < 0.8
    ]
    history_df = create_df(spark, HISTORY_SCHEMA, [])
    for day in (1, 2, 2, 3, 4, 4):
        snapshot_df = create_df(
            spark, SNAPSHOT_SCHEMA, [row for row in snapshots if row[0] == june(day)]
        )
        history_df = materialize(
            scd2.apply_snapshot(history_df, snapshot_df, *SCD2_ARGS)
        )

    assert to_multiset(history_df) == to_multiset(build_reference_history(snapshots))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    states=st.dictionaries(
        st.tuples(st.integers(1, 8), st.integers(0, 3)),
        st.tuples(st.sampled_from([None, "", "plus"]), st.integers(0, 3)),
        min_size=12,
    ),
    pause=st.integers(0, 8),
)
def test_replay_snapshots_matches_reference_from_any_resume_point(spark, states, pause):
    snapshots = [
        (june(day), key, plan, f"day {day}", at(minute))
        for (day, key), (plan, minute) in states.items()
    ]
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        build_reference_history([r for r in snapshots if r[0].day <= pause]),
    )
    remaining_df = create_df(
        spark, SNAPSHOT_SCHEMA, [row for row in snapshots if row[0].day > pause]
    )

    assert to_multiset(
        scd2.replay_snapshots(history_df, remaining_df, *SCD2_ARGS)
    ) == to_multiset(build_reference_history(snapshots))


@pytest.mark.parametrize("advance", [scd2.apply_snapshot, scd2.replay_snapshots])
def test_only_new_keys_create_versions_without_tracked_columns(spark, advance):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [(1, "basic", "a", at(0), None, True)]
    )
    snapshot_df = create_df(
        spark, SNAPSHOT_SCHEMA, [(june(1), 1, "plus", note, at(5)) for note in "ab"]
    )

    assert to_multiset(
        advance(history_df, snapshot_df, ["id", "note"], [], "changed")
    ) == to_multiset(
        [(1, "basic", "a", at(0), None, True), (1, "plus", "b", at(5), None, True)]
    )


def test_repair_history_passes_audit_and_is_idempotent(spark, archives):
    history_df = read_archive(spark, archives["odd"], "user_versions")
    repaired_df = materialize(
        versions.repair_history(history_df, ["user_id"]).drop("repaired")
    )

    assert repaired_df.count() == history_df.count()
    assert set(rows(versions.audit_history(repaired_df, ["user_id"]), "sound")) == {
        (True,)
    }
    assert set(rows(versions.repair_history(repaired_df, ["user_id"]), "repaired")) == {
        (False,)
    }


def test_repair_history_preserves_version_order_with_ties_and_hot_keys(spark):
    rng = Random(3)

    def make_version(key: int | None, minute: int) -> tuple:
        end = rng.choice([None, at(0), at(70)])
        is_current = rng.choice([None, False, True])
        return (
            key,
            rng.choice([None, "a", "b"]),
            str(rng.randrange(30)),
            at(minute),
            end,
            is_current,
        )

    def get_sort_key(row: tuple) -> list:
        return [(row[index] is None, row[index]) for index in (3, 4, 1, 2, 5)]

    keys = [None, *range(50)]
    history_rows = [
        make_version(rng.choice(keys), rng.choice([0, 1, 70])) for _ in range(300)
    ]
    history_rows += [
        make_version(key, minute)
        for key, minute in ((1, 1), (2, 70))
        for _ in range(400)
    ]
    expected = []
    for key in keys:
        key_versions = sorted(
            (row for row in history_rows if row[0] == key), key=get_sort_key
        )
        for row, end in zip(
            key_versions, [successor[3] for successor in key_versions[1:]] + [None]
        ):
            expected.append((*row[:4], end, end is None, row[4:] != (end, end is None)))

    assert to_multiset(
        versions.repair_history(create_df(spark, HISTORY_SCHEMA, history_rows), ["id"])
    ) == to_multiset(expected)


def test_compact_passes_audit_and_is_idempotent(spark, archives):
    history_df = read_archive(spark, archives["odd"], "user_versions")
    compacted_df = materialize(versions.compact(history_df, ["user_id"], ["plan_tier"]))

    assert set(rows(versions.audit_history(compacted_df, ["user_id"]), "sound")) == {
        (True,)
    }
    assert to_multiset(
        versions.compact(compacted_df, ["user_id"], ["plan_tier"])
    ) == to_multiset(compacted_df)


def test_as_of_join_selects_latest_valid_version_when_intervals_overlap(spark):
    rng = Random(2)
    base_times = [
        datetime(1, 1, 2),
        datetime(1970, 1, 1),
        at(0),
        at(20),
        at(60),
        datetime(9999, 1, 1),
    ]
    timestamps = [
        base_time + timedelta(microseconds=n)
        for base_time in base_times
        for n in range(-2, 3)
    ]
    end_times = [None, *timestamps]
    history_rows = [
        (
            key,
            rng.choice("abc"),
            None,
            rng.choice(timestamps),
            rng.choice(end_times),
            False,
        )
        for key in range(40)
        for _ in range(key)
    ]
    events = [
        (key, timestamp)
        for key in [None, *range(40)]
        for timestamp in [None, *timestamps]
    ]

    def get_version_as_of(key, timestamp) -> tuple:
        valid_versions = [
            (start, plan)
            for version_key, plan, _, start, end, _ in history_rows
            if version_key == key
            and timestamp
            and start <= timestamp < (end or datetime.max)
        ]
        return max(valid_versions, default=(None, None))

    intervals_df = timeline.resolve_overlapping_intervals(
        create_df(spark, HISTORY_SCHEMA, history_rows), ["id"], ["plan"]
    )
    joined_df = timeline.join_as_of(
        create_df(spark, "id int, at timestamp", events), intervals_df, ["id"], "at"
    )

    expected = [(*event, *get_version_as_of(*event)) for event in events]
    assert to_multiset(joined_df, "id", "at", "valid_from", "plan") == to_multiset(
        expected
    )
