from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from daybook import PLAYS, USERS, DeclarationError
from daybook.feeds import PLAYS_WITH_REQUIRED_ID
from daybook.plans import compaction, erasure
from daybook.plans.sampling import copy_user_sample, is_sampled
from daybook.plans.totals import ContentTotals
from daybook.plans.upserts import LatestEvents
from daybook.queries import inputs, maintenance
from daybook.sources.archive import read_archive
from daybook.sources.published import PublishedTable
from daybook.sources.table import Table
from tests.helpers import (
    to_multiset,
    list_data_files,
    make_raw_records,
    create_df,
    june,
    play,
    rows,
    run_sql,
    user,
)


def create_plays_df(spark, day: int, *records: dict):
    return create_df(spark, PLAYS.raw_schema, make_raw_records(day, *records))


def timestamp_on(day: int) -> str:
    return f"{june(day)}T10:00:00"


def test_upsert_moves_corrected_play_without_rewriting_other_partitions(
    spark, tmp_path
):
    events = LatestEvents(spark, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    initial_df = create_plays_df(
        spark, 1, play("1"), play("2", played_at=timestamp_on(2)), play(None)
    )
    events.merge(initial_df)
    unaffected_files = list_data_files(tmp_path / "events" / "event_date=2025-06-02")

    events.merge(
        create_plays_df(
            spark, 5, play("1", played_at="n/a", created_at=timestamp_on(5))
        )
    )
    assert unaffected_files < list_data_files(tmp_path)
    events.merge(initial_df)

    date_columns = ("event_date", "first_delivered", "last_delivered")
    assert to_multiset(events.table.read(), "play_id", *date_columns) == to_multiset(
        [("1", None, june(1), june(5)), ("2", june(2), june(1), june(1))]
    )
    assert rows(events.quarantine.read(), "failed_rules") == [("play_id",)]


def test_repeated_merge_writes_no_event_files(spark, archives, tmp_path):
    events = LatestEvents(spark, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    batches = inputs.split_by_latest_day(inputs.records(spark, archives["odd"], PLAYS))
    for batch_df in batches[:2]:
        events.merge(batch_df)
    files_before = list_data_files(tmp_path / "events")

    for batch_df in batches:
        events.merge(batch_df)
    assert list_data_files(tmp_path / "events") == files_before


def test_edition_remains_readable_after_interrupted_erasure(
    spark, tmp_path, monkeypatch
):
    users_df = create_df(spark, "user_id string", [("leaves",), ("stays",)])
    history = PublishedTable(spark, str(tmp_path), users_df.schema)
    history.publish(users_df)

    def truncate_partition_and_interrupt(table, *_):
        users_df.limit(0).write.mode("overwrite").parquet(table.folder("1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_replace", truncate_partition_and_interrupt)
        erasure.erase_users(history.storage, users_df.filter("user_id = 'leaves'"))
    assert rows(history.read()) == [("stays",)]


def test_upsert_requires_feed_that_rejects_null_keys(spark, tmp_path):
    with pytest.raises(DeclarationError):
        LatestEvents(spark, PLAYS, str(tmp_path))


def test_redelivered_drop_retracts_stale_totals_after_interruption(
    spark, tmp_path, monkeypatch
):
    totals = ContentTotals(spark, str(tmp_path))
    totals.refresh(
        create_plays_df(spark, 1, play("1"), play("2", played_at=timestamp_on(9)))
    )
    totals.refresh(
        create_plays_df(spark, 2, play("3"), play("4", played_at=timestamp_on(2)))
    )
    unaffected_files = list_data_files(tmp_path / "totals" / "event_date=2025-06-09")
    redelivered_df = create_plays_df(spark, 2, play("3", user_id=None))

    original_overwrite = Table.overwrite

    def overwrite_and_interrupt(table, *args):
        original_overwrite(table, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "overwrite", overwrite_and_interrupt)
        totals.refresh(redelivered_df)

    assert totals.refresh(redelivered_df) == ["2025-06-01", "2025-06-02"]
    assert to_multiset(totals.totals.read(), "event_date", "plays") == to_multiset(
        [(june(1), 1), (june(9), 1)]
    )
    assert unaffected_files < list_data_files(tmp_path)


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_compaction_writes_one_file_per_small_partition_and_keeps_rows(
    spark, archives, archive
):
    expected = run_sql(
        archives[archive],
        f"SELECT snapshot_date, count(*), count(DISTINCT ({', '.join(PLAYS.schema.names)})),"
        " count(DISTINCT source_file) FROM play_drops GROUP BY ALL",
    )
    actual = rows(maintenance.bronze_compaction(spark, archives[archive]))

    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    assert all(
        before >= sources and after == 1 for *_, sources, before, after in actual
    )


def test_compaction_splits_large_partition_and_skips_compacted_partition(
    spark, tmp_path
):
    def create_partition_df(day: int, num_rows: int):
        text_col = sha2(col("id").cast("string"), 256).alias("text")
        return spark.range(num_rows).select(
            text_col, lit(june(day)).alias("snapshot_date")
        )

    table = Table(spark, str(tmp_path), create_partition_df(1, 0).schema)
    table.append(create_partition_df(1, 10))
    create_partition_df(2, 4000).drop("snapshot_date").repartition(20).write.parquet(
        table.folder("2025-06-02")
    )
    rows_before = to_multiset(table.read())

    assert compaction.compact(table, target_bytes=100_000) == ["2025-06-02"]
    file_counts = dict(rows(compaction.file_counts(table), "snapshot_date", "files"))
    assert file_counts == {june(1): 1, june(2): 3}
    assert to_multiset(table.read()) == rows_before
    assert compaction.compact(table, target_bytes=100_000) == []


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    records = make_raw_records(
        1, user("gone"), user("gone"), user("invalid"), user(None)
    )
    records += make_raw_records(2, user("invalid", email=None)) + make_raw_records(
        3, user("new")
    )
    extracts_df = create_df(spark, USERS.raw_schema, records)
    table = Table(spark, str(tmp_path), USERS.raw_schema)
    table.overwrite(extracts_df)
    unaffected_files = list_data_files(tmp_path / "snapshot_date=2025-06-02")

    departed_df = erasure.find_departed_users(
        table.read(), create_df(spark, "user_id string", [("old",)]), 2
    )
    assert to_multiset(departed_df) == to_multiset([("gone",), ("old",)])
    assert (june(1), 4, 2, 1) in rows(erasure.erase_users(table, departed_df))

    files_after = list_data_files(tmp_path)
    assert unaffected_files < files_after
    assert set(rows(erasure.erase_users(table, departed_df), "users_erased")) == {(0,)}
    assert list_data_files(tmp_path) == files_after


def test_erasure_deletes_rows_from_superseded_editions(spark, tmp_path):
    users_df = create_df(spark, "user_id string", [("gone",), ("stays",)])
    table = PublishedTable(spark, str(tmp_path), users_df.schema)
    table.publish(users_df)
    table.publish(users_df)

    erasure.erase_users(table.storage, users_df.filter("user_id = 'gone'"))

    assert rows(table.read()) == [("stays",)]
    assert set(rows(spark.read.parquet(*map(str, list_data_files(tmp_path))))) == {
        ("stays",)
    }


def test_erasure_logs_orphaned_staging_directories(spark, tmp_path, caplog):
    extracts_df = create_df(spark, USERS.raw_schema, make_raw_records(1, user("gone")))
    table = Table(spark, str(tmp_path), USERS.raw_schema)
    table.overwrite(extracts_df)
    orphaned_dirs = [
        f"{tmp_path}/_rewrites/abandoned",
        f"{tmp_path}/.spark-staging-abandoned",
    ]
    for path in orphaned_dirs:
        extracts_df.write.parquet(path)

    erasure.erase_users(table, extracts_df)

    assert table.leftovers() == orphaned_dirs
    assert all(path in caplog.text for path in orphaned_dirs)


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
def test_user_sample_approximates_rate_and_keeps_all_rows_per_user(
    spark, archives, archive
):
    table_counts = [
        Counter(
            row[0]
            for row in rows(run_sql(archives[archive], f"SELECT user_id FROM {table}"))
        )
        for table in ("play_drops", "user_drops", "user_versions")
    ]
    user_ids = set().union(*table_counts) - {None}
    actual = rows(maintenance.dev_user_sample(spark, archives[archive]))

    assert abs(len(actual) - 0.1 * len(user_ids)) <= 1.2 * len(user_ids) ** 0.5 + 1
    assert set(actual) <= {
        (user_id, *(counts[user_id] for counts in table_counts)) for user_id in user_ids
    }


def test_higher_rate_extends_sample_and_different_salt_changes_it(spark):
    def sample_ids(rate: float, salt: str) -> set:
        return set(rows(spark.range(2000).filter(is_sampled(F.hex("id"), rate, salt))))

    assert not sample_ids(0, "a") and len(sample_ids(1, "a")) == 2000
    assert sample_ids(0.1, "a") < sample_ids(0.2, "a")
    assert sample_ids(0.1, "a") != sample_ids(0.1, "b")


def test_new_sample_overwrites_previous_sample(spark, archives, tmp_path):
    table_names = ("user_drops", "user_versions")
    tables = {name: read_archive(spark, archives["odd"], name) for name in table_names}
    full_sample = copy_user_sample(spark, tables, str(tmp_path), 1, "a")
    for name, sample_df in full_sample.items():
        assert to_multiset(sample_df) == to_multiset(
            tables[name].dropna(subset="user_id")
        )

    empty_sample = copy_user_sample(spark, tables, str(tmp_path), 0, "a")
    assert all(sample_df.isEmpty() for sample_df in empty_sample.values())
