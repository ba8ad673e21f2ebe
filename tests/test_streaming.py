"""Test each stream with its worst supported delivery order and a crash before a batch commits."""

from __future__ import annotations

import os
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from daybook import PLAYS, USERS
from daybook.feeds import PLAYS_WITH_REQUIRED_ID
from daybook.functions.totals import cast_sum_to_long
from daybook.queries import inputs
from daybook.queries.sql import expected_sql
from daybook.sources import files
from daybook.sources.index import KeyIndex
from daybook.sources.replay import replay_in_batches
from daybook.sources.table import Table
from daybook.streaming import ingest, totals
from daybook.streaming.consumer import stream_records
from daybook.streaming.devices import DeviceSessions
from daybook.streaming.monitor import QualityMonitor
from tests.helpers import (
    at,
    to_multiset,
    query_plays,
    list_data_files,
    make_raw_records,
    create_df,
    june,
    play,
    rows,
    run_sql,
    user,
    write_drop,
)

SHUFFLED_ROWS_BATCH_EXPR = "pmod(hash(monotonically_increasing_id()), 3)"
SHUFFLED_DAYS_BATCH_EXPR = "pmod(unix_date(snapshot_date), 3)"
ORDERED_DAYS_BATCH_EXPR = (
    "int(snapshot_date > '2025-09-26') + int(snapshot_date > '2025-10-05')"
)


def with_tables(stream, *table_names: str):
    return stream, [getattr(stream, name) for name in table_names]


CONSUMERS = {
    "silver": lambda spark, root: with_tables(
        ingest.SilverEvents(spark, PLAYS, root), "silver", "quarantine"
    ),
    "first arrivals": lambda spark, root: with_tables(
        ingest.FirstSeenEvents(spark, PLAYS_WITH_REQUIRED_ID, root), "output"
    ),
    "hourly": lambda spark, root: with_tables(
        totals.HourlyListeningTotals(spark, root), "totals"
    ),
    "sessions": lambda spark, root: with_tables(
        DeviceSessions(spark, root), "sessions"
    ),
    "closed days": lambda spark, root: with_tables(
        totals.FinalizedDailyTotals(spark, root), "closed"
    ),
}


@pytest.fixture
def feed_with_crash(spark, archives, tmp_path, monkeypatch):
    """Stream the "odd" archive in three batches. The second fails after writing and is retried."""

    def run(consumer, feed, batch_expr: str) -> None:
        input_path = str(tmp_path / "inbox")
        consume = consumer.consume

        def consume_and_crash(batch_df, label):
            consume(batch_df, label)
            raise RuntimeError("crash made up for the test")

        raw_df = inputs.records(spark, archives["odd"], feed)
        for batch_id in replay_in_batches(raw_df, expr(batch_expr), input_path):
            if batch_id == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(consumer, "consume", consume_and_crash)
                    with pytest.raises(
                        StreamingQueryException, match="made up for the test"
                    ):
                        consumer.catch_up(stream_records(spark, feed, input_path))
            consumer.catch_up(stream_records(spark, feed, input_path))

    return run


@pytest.fixture
def expected(archives):
    return lambda name: to_multiset(run_sql(archives["odd"], expected_sql(name)))


@pytest.fixture
def send(spark, tmp_path):
    """Write one batch of plays and run a consumer until it has processed all available input."""

    def run(consumer, day: int, *records: dict) -> None:
        raw_df = create_df(spark, PLAYS.raw_schema, make_raw_records(day, *records))
        raw_df.write.parquet(str(tmp_path / "inbox" / str(day)))
        consumer.catch_up(stream_records(spark, PLAYS, str(tmp_path / "inbox")))

    return run


def test_first_seen_events(spark, tmp_path, feed_with_crash, expected):
    stream = ingest.FirstSeenEvents(spark, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    feed_with_crash(stream, PLAYS, ORDERED_DAYS_BATCH_EXPR)

    assert to_multiset(stream.output.read()) == expected("stream_distinct_plays")


def test_first_seen_events_with_small_batches_and_large_history(
    spark, tmp_path, feed_with_crash, expected
):
    stream = ingest.FirstSeenEvents(spark, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    last_two_days_expr = (
        "int(snapshot_date > '2025-10-06') + int(snapshot_date > '2025-10-07')"
    )
    feed_with_crash(stream, PLAYS, last_two_days_expr)

    assert to_multiset(stream.output.read()) == expected("stream_distinct_plays")


def test_hourly_totals(spark, tmp_path, feed_with_crash, expected):
    stream = totals.HourlyListeningTotals(spark, str(tmp_path))
    feed_with_crash(stream, PLAYS, SHUFFLED_ROWS_BATCH_EXPR)

    assert to_multiset(stream.totals.read()) == expected("stream_hourly_listening")


def test_finalized_daily_totals_and_excluded_plays(
    spark, archives, tmp_path, feed_with_crash, expected
):
    stream = totals.FinalizedDailyTotals(spark, str(tmp_path))
    feed_with_crash(stream, PLAYS, ORDERED_DAYS_BATCH_EXPR)
    out_of_window_sql = (
        "silver WHERE (snapshot_date - event_date BETWEEN 0 AND 2) IS NOT TRUE"
    )
    excluded_plays = query_plays(archives["odd"], out_of_window_sql)

    assert to_multiset(stream.closed.read()) == expected("stream_closed_days")
    assert to_multiset(
        stream.set_aside.read(), "snapshot_date", "play_id"
    ) == to_multiset(zip(excluded_plays.snapshot_date, excluded_plays.play_id))


def test_totals_per_plan(spark, archives, tmp_path, feed_with_crash, expected):
    stream = totals.PlanListeningTotals(
        spark, str(tmp_path), inputs.user_history(spark, archives["odd"])
    )
    feed_with_crash(stream, PLAYS, SHUFFLED_DAYS_BATCH_EXPR)

    assert to_multiset(stream.totals.read()) == expected("stream_plan_listening")


def test_device_sessions(spark, tmp_path, feed_with_crash, expected):
    stream = DeviceSessions(spark, str(tmp_path))
    feed_with_crash(stream, PLAYS, SHUFFLED_ROWS_BATCH_EXPR)

    assert to_multiset(stream.read()) == expected("stream_device_sessions")


def test_quality_counts(spark, tmp_path, feed_with_crash, expected):
    stream = QualityMonitor(spark, PLAYS, str(tmp_path))
    feed_with_crash(stream, PLAYS, SHUFFLED_ROWS_BATCH_EXPR)

    assert to_multiset(stream.counts.read()) == expected("stream_quality_monitor")


def test_late_play_merges_two_sessions_across_midnight(spark, tmp_path, send):
    def make_play_at(minute: int) -> dict:
        return play("1", played_at=at(minute).isoformat())

    stream = DeviceSessions(spark, str(tmp_path))
    send(stream, 1, make_play_at(9000))
    unaffected_files = list_data_files(tmp_path / "sessions")
    send(stream, 2, make_play_at(-10), make_play_at(50))
    assert stream.read().count() == 3

    send(stream, 3, make_play_at(20))
    assert to_multiset(stream.read()) == to_multiset(
        [("d1", at(-10), at(50), 3), ("d1", at(9000), at(9000), 1)]
    )
    assert unaffected_files < list_data_files(tmp_path)


def test_finalized_day_is_never_rewritten(spark, tmp_path, send):
    stream = totals.FinalizedDailyTotals(spark, str(tmp_path))
    send(stream, 2, play("1"), play("2", played_at="2035-01-01T00:00:00"))
    assert stream.closed.read().isEmpty()

    send(stream, 3, play("3", user_id=None))
    published_files = list_data_files(tmp_path / "closed")
    send(stream, 4, play("4"))

    assert rows(stream.closed.read()) == [(june(1), 1, 60_000)]
    assert list_data_files(tmp_path / "closed") == published_files


@pytest.mark.parametrize("straggling_day", [2, 3])
@pytest.mark.parametrize("name", ["closed days", "first arrivals"])
def test_stream_requiring_complete_days_rejects_split_or_out_of_order_day(
    spark, tmp_path, send, straggling_day, name
):
    stream, _ = CONSUMERS[name](spark, str(tmp_path / "tables"))
    send(stream, 3, play("1"))
    existing_files = list_data_files(tmp_path / "tables")

    with pytest.raises(StreamingQueryException, match="processed as a whole"):
        send(stream, 4, play("2", snapshot_date=june(straggling_day)))
    assert list_data_files(tmp_path / "tables") == existing_files


def test_late_file_with_old_mtime_is_ingested_once_under_its_snapshot_date(
    spark, tmp_path
):
    source_dir = tmp_path / "users"
    stream = ingest.BronzeIngest(spark, USERS, str(source_dir), str(tmp_path))
    write_drop(source_dir, june(1), user("1"))
    write_drop(source_dir, june(2), user("1"), user("1"))
    stream.catch_up(files_per_batch=1)

    write_drop(source_dir, june(1), user("2"), name="late.json")
    os.utime(source_dir / "2025-06-01" / "late.json", (10**9, 10**9))
    stream.catch_up()
    stream.catch_up()

    with_metadata_df = stream.read().dropna(subset=["source_file", "ingested_at"])
    ingested_counts = to_multiset(with_metadata_df, "user_id", "snapshot_date")
    assert ingested_counts == {("1", june(1)): 1, ("1", june(2)): 2, ("2", june(1)): 1}


@pytest.mark.parametrize("name", ["silver", "first arrivals", "hourly", "sessions"])
def test_new_ids_on_new_devices_do_not_rewrite_existing_files(
    spark, tmp_path, send, name
):
    stream, _ = CONSUMERS[name](spark, str(tmp_path / "tables"))
    date_override = {} if name == "first arrivals" else {"snapshot_date": june(1)}
    send(stream, 1, play("1"), play("2", user_id=None))
    existing_files = list_data_files(tmp_path / "tables")
    send(
        stream,
        2,
        play("3", device_id="d2", **date_override),
        play("4", user_id=None, **date_override),
    )

    assert existing_files < list_data_files(tmp_path / "tables")


@pytest.mark.parametrize("name", ["silver", "first arrivals", "hourly", "sessions"])
def test_crash_between_consumer_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    updated_times = {
        "played_at": at(610).isoformat(),
        "created_at": at(999).isoformat(),
    }
    other_day_fields = {"played_at": at(5000).isoformat()}
    first_batch = make_raw_records(1, play("1"), play("2"), play("3", user_id=None))
    second_batch = make_raw_records(
        2 if name == "first arrivals" else 1, play("1", **updated_times), play(None)
    )
    second_batch += make_raw_records(
        3, play("4", **other_day_fields), play("5", user_id=None)
    )
    batches = [
        create_df(spark, PLAYS.raw_schema, records)
        for records in (first_batch, second_batch)
    ]
    (baseline_consumer, expected), (failing_consumer, tables) = (
        CONSUMERS[name](spark, f"{tmp_path}/{n}") for n in "ab"
    )
    for batch_id, batch_df in enumerate(batches):
        baseline_consumer.consume(batch_df, str(batch_id))
    failing_consumer.consume(batches[0], "0")

    def inject_crash(func, should_crash=lambda *args: True):
        def wrapper(*args):
            if should_crash(*args):
                raise InterruptedError("crash made up for the test")
            return func(*args)

        return wrapper

    crash_patches = [
        (KeyIndex, "add", inject_crash(KeyIndex.add)),
        (Table, "apply", inject_crash(Table.apply)),
        (
            files,
            "move",
            inject_crash(files.move, lambda _, source, __: source.endswith(".parquet")),
        ),
        (
            files,
            "move",
            inject_crash(files.move, lambda _, __, target: "/done/" in target),
        ),
    ]
    for crash_patch in crash_patches:
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(*crash_patch)
            failing_consumer.consume(batches[1], "1")
    failing_consumer.consume(batches[1], "1")

    assert [to_multiset(table.read()) for table in tables] == [
        to_multiset(table.read()) for table in expected
    ]


def test_overflowing_total_is_null_until_corrected(spark, tmp_path, send):
    stream = totals.HourlyListeningTotals(spark, str(tmp_path))
    send(stream, 1, play("1", ms_played=str(2**63 - 1)), play("2"))
    assert rows(cast_sum_to_long(stream.totals.read())) == [(at(600), 2, None)]

    send(stream, 2, play("1", ms_played="5", created_at=at(999).isoformat()))
    assert rows(cast_sum_to_long(stream.totals.read())) == [(at(600), 2, 60_005)]
