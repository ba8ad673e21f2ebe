"""Streaming queries that replay the archive in batches, restarting from a checkpoint after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, xxhash64

from daybook.columns import CORRUPTED, SNAPSHOT_DATE
from daybook.declaration import Feed
from daybook.feeds import PLAYS_WITH_REQUIRED_ID, PLAYS, USERS
from daybook.functions.totals import cast_sum_to_long
from daybook.queries import inputs
from daybook.sources.replay import replay_in_batches, replay_lines
from daybook.sources.scratch import scratch_folder
from daybook.sources.table import collect_partitions
from daybook.streaming import ingest, totals
from daybook.streaming.consumer import Consumer, stream_records
from daybook.streaming.devices import DeviceSessions
from daybook.streaming.monitor import QualityMonitor

_REPLAY_BATCHES = 3


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze users after ingesting two batches of files and restarting with no new input."""
    source = f"{scratch_folder(spark, 'landing')}/{USERS.name}"
    bronze = ingest.BronzeIngest(spark, USERS, source, scratch_folder(spark, "stream"))
    lines = inputs.lines(spark, sf_dir, USERS)
    in_first_batch = xxhash64("line") < 0
    for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
        replay_lines(batch, source)
        bronze.catch_up()
    bronze.catch_up()
    return bronze.read().select(*USERS.schema.names, CORRUPTED, SNAPSHOT_DATE)


def stream_plays_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update Silver plays from a stream with days split across micro-batches."""
    stream = ingest.SilverEvents(spark, PLAYS, scratch_folder(spark, "stream"))
    _replay(spark, sf_dir, PLAYS, stream, split_days=True)
    return inputs.cast_day_to_string(stream.silver.read())


def stream_users_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the existing user history from a stream of extracts."""
    stream = ingest.DimensionHistory(spark, USERS, scratch_folder(spark, "stream"))
    stream.seed(inputs.user_history(spark, sf_dir))
    _replay(spark, sf_dir, USERS, stream)
    return stream.history.read()


def stream_distinct_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate streamed plays, keeping the first record to arrive for each."""
    stream = ingest.FirstSeenEvents(
        spark, PLAYS_WITH_REQUIRED_ID, scratch_folder(spark, "stream")
    )
    _replay(spark, sf_dir, PLAYS, stream)
    return stream.output.read()


def stream_hourly_listening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly totals, adding late-arriving plays and retracting superseded ones."""
    stream = totals.HourlyListeningTotals(spark, scratch_folder(spark, "stream"))
    _replay(spark, sf_dir, PLAYS, stream, split_days=True)
    return cast_sum_to_long(stream.totals.read())


def stream_closed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the finalized daily totals, published two days after each event date."""
    stream = totals.FinalizedDailyTotals(spark, scratch_folder(spark, "stream"))
    _replay(spark, sf_dir, PLAYS, stream)
    return stream.closed.read()


def stream_device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize plays by device, merging sessions when a late play closes the gap between them."""
    stream = DeviceSessions(spark, scratch_folder(spark, "stream"))
    _replay(spark, sf_dir, PLAYS, stream, split_days=True)
    return stream.read()


def stream_plan_listening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate daily listening by the user's plan as of play time."""
    history = inputs.user_history(spark, sf_dir)
    stream = totals.PlanListeningTotals(spark, scratch_folder(spark, "stream"), history)
    _replay(spark, sf_dir, PLAYS, stream)
    return cast_sum_to_long(stream.totals.read())


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count validation failures per play file and flag files with over 10% invalid rows."""
    stream = QualityMonitor(spark, PLAYS, scratch_folder(spark, "stream"))
    _replay(spark, sf_dir, PLAYS, stream, split_days=True)
    return stream.counts.read().withColumnsRenamed(
        {"failed_user_id": "missing_user", "failed_ms_played": "bad_duration"}
    )


def _replay(
    spark: SparkSession,
    sf_dir: str,
    feed: Feed,
    consumer: Consumer,
    split_days: bool = False,
) -> None:
    """Stream all of a feed's records to ``consumer`` in snapshot date order.

    With ``split_days``, about half of each drop's records are delayed by one day, so the last day
    of a batch, and each of its source files, is split across two batches.
    """
    raw_df = inputs.records(spark, sf_dir, feed)
    arrival_date = col(SNAPSHOT_DATE)
    if split_days:
        arrival_date = date_add(
            SNAPSHOT_DATE, (xxhash64(*feed.schema.names) < 0).cast("int")
        )
    days = collect_partitions(raw_df)
    batch_start_days = {
        days[len(days) * i // _REPLAY_BATCHES]
        for i in range(1, _REPLAY_BATCHES)
        if days
    }
    batch_index = sum(
        ((arrival_date >= day).cast("int") for day in sorted(batch_start_days)), lit(0)
    )

    input_path = scratch_folder(spark, "inbox")
    for _ in replay_in_batches(raw_df, batch_index, input_path):
        consumer.catch_up(stream_records(spark, feed, input_path))
