from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size

from daybook.feeds import PLAYS_WITH_REQUIRED_ID, PLAYS
from daybook.plans.upserts import LatestEvents
from daybook.sources import files
from daybook.sources.index import KeyIndex
from daybook.sources.table import Table
from tests.helpers import (
    at,
    to_multiset,
    list_data_files,
    make_raw_records,
    create_df,
    june,
    play,
)


def crash(*arguments):
    raise InterruptedError("crash made up for the test")


@pytest.fixture
def index(spark, tmp_path) -> KeyIndex:
    """Return a two-bucket index with IDs 0-299 appended twice."""
    entries_df = spark.range(300).withColumn("note", lit("a"))
    key_index = KeyIndex(str(tmp_path), entries_df.schema, ("id",), buckets=2)
    key_index.add(entries_df)
    key_index.add(entries_df)
    return key_index


def entry_counts(spark, index: KeyIndex):
    return to_multiset(
        index.look_up(spark.range(302), "entries").select(size("entries"))
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, index
):
    old_files = list_data_files(tmp_path)
    index.compact(spark, buckets=5)

    assert len(index.read(spark).inputFiles()) == 5
    assert old_files < list_data_files(tmp_path)

    index.add(create_df(spark, "id long, note string", [(300, "b")]))
    assert entry_counts(spark, index) == {(2,): 300, (1,): 1, (0,): 1}


def test_interrupted_compaction_leaves_index_unchanged(spark, index, monkeypatch):
    active_files = sorted(index.read(spark).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", crash)
        index.compact(spark, buckets=5)

    assert sorted(index.read(spark).inputFiles()) == active_files
    assert entry_counts(spark, index) == {(2,): 300, (0,): 2}


def test_lookup_raises_when_generation_directory_is_missing(spark, tmp_path):
    Path(tmp_path, "_generations").mkdir()
    Path(tmp_path, "_generations", "1").write_text("expired 2")

    with pytest.raises(FileNotFoundError, match="expired"):
        KeyIndex(str(tmp_path), spark.range(1).schema, ("id",)).look_up(
            spark.range(1), "entries"
        )


def test_upserts_resume_from_index_rebuilt_after_crash(spark, tmp_path, monkeypatch):
    def create_batch(day: int, *records: dict):
        return create_df(spark, PLAYS.raw_schema, make_raw_records(day, *records))

    first_batch_df = create_batch(1, play("1"), play("2"))
    second_batch_df = create_batch(
        2, play("1", ms_played="5", created_at=at(999).isoformat()), play("3")
    )
    plays = LatestEvents(spark, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    plays.upsert(first_batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "apply", crash)
        plays.upsert(second_batch_df)
    plays.rebuild_index(buckets=3)
    plays.upsert(second_batch_df)
    plays.rebuild_index()
    files_before_replay = list_data_files(tmp_path)
    plays.upsert(first_batch_df)

    expected = [("1", 5, june(2)), ("2", 60_000, june(1)), ("3", 60_000, june(2))]
    assert to_multiset(
        plays.table.read(), "play_id", "ms_played", "last_delivered"
    ) == to_multiset(expected)
    assert to_multiset(plays.index.read(spark), "play_id") == to_multiset(
        [("1",), ("2",), ("3",)]
    )
    assert list_data_files(tmp_path) == files_before_replay
