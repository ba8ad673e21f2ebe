"""End-to-end load scenarios: daily loads, backfills, redeliveries and failure recovery."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StructType

from daybook import cli
from daybook.columns import SNAPSHOT_DATE, FAILED_RULES
from daybook.declaration import EventFeed, Feed, Rule, at_least, required
from daybook.feeds import FEEDS, PLAYS, USERS
from daybook.functions.totals import sum_as_long
from daybook.operators import refine
from daybook.plans import daily_run, drills, migration
from daybook.plans.gate import QualityGate
from daybook.plans.loads import EventLoad, FeedLoad, Locations, load_day, open_load
from daybook.queries import inputs
from daybook.sources.archive import read_archive
from daybook.sources.replay import replay_lines
from daybook.sources.scratch import materialize, scratch_folder
from daybook.sources.table import collect_partitions

# A retried play can have a new ID but keeps the same user, device, content and timestamp.
_PLAY_DEDUP_KEY = ("user_id", "device_id", "content_id", "played_at")
PLAYS_WITHOUT_RETRIES = EventFeed(
    name="plays_without_retries",
    schema=StructType(
        [
            PLAYS.schema[name]
            for name in (*_PLAY_DEDUP_KEY, "play_id", "created_at", "ms_played")
        ]
    ),
    key=_PLAY_DEDUP_KEY,
    rules=(
        *map(required, ("play_id", "user_id", "content_id", "played_at")),
        at_least("ms_played", 0),
    ),
    order=("created_at",),
    event_time="played_at",
)


def plays_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each JSON drop in a separate run and return Silver plays."""
    return inputs.cast_day_to_string(
        _load_day_by_day(spark, sf_dir, PLAYS).silver.read()
    )


def users_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each JSON extract in a separate run and return the user history."""
    return _load_day_by_day(spark, sf_dir, USERS).silver.read()


def daily_run_both_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both feeds for all dates and return the row count reconciliation."""
    root = scratch_folder(spark, "lake")
    feeds = list(FEEDS.values())
    days = [
        date.fromisoformat(day)
        for feed in feeds
        for day in replay_lines(
            inputs.lines(spark, sf_dir, feed), daily_run.get_landing_path(root, feed)
        )
    ]
    start_date = min(days, default=date.min)
    end_date = max(days, default=date.min)
    cli.main(
        ["load", f"--root={root}", f"--from={start_date}", f"--to={end_date}"], spark
    )
    return daily_run.reconcile_row_counts(spark, root, feeds, start_date, end_date)


def plays_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Silver and quarantine rows after the latest day's load fails twice, then succeeds."""
    source, days = inputs.create_landing_zone(spark, sf_dir, PLAYS)
    locations = Locations.under(scratch_folder(spark, "lake"), PLAYS)
    for day in days:
        if day == days[-1]:
            for failing_load_cls in (
                drills.FailAfterBronzeLoad,
                drills.FailAfterSilverLoad,
            ):
                drills.run_with_expected_failure(
                    failing_load_cls(spark, PLAYS, locations).run, source, day
                )
        EventLoad(spark, PLAYS, locations).run(source, day)
    return _union_silver_and_quarantine(EventLoad(spark, PLAYS, locations))


def users_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user history at the ``failed`` and ``restarted`` stages of the last day's load."""
    source, days = inputs.create_landing_zone(spark, sf_dir, USERS)
    locations = Locations.under(scratch_folder(spark, "lake"), USERS)
    load = open_load(spark, USERS, locations)
    for day in days[:-1]:
        load.run(source, day)
    for day in days[-1:]:
        drills.run_with_expected_failure(
            drills.FailDuringHistoryWriteLoad(spark, USERS, locations).run, source, day
        )
    after_failure_df = _staged("failed", load.silver.read())
    for day in days[-1:]:
        load.run(source, day)
    return after_failure_df.unionByName(_staged("restarted", load.silver.read()))


def plays_redrop_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Silver and quarantine rows after redeliveries overwrite the original partitions."""
    return _union_silver_and_quarantine(
        _load_deliveries(spark, sf_dir, PLAYS, "play_drops", "play_redrops")
    )


def users_redrop_restate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the restated user history after redelivered extracts replace the faulty ones."""
    return _load_deliveries(
        spark, sf_dir, USERS, "user_drops", "user_redrops"
    ).silver.read()


def plays_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all dates in a single run and return Silver plays."""
    load = inputs.create_empty_load(spark, PLAYS)
    load.backfill(raw=inputs.records(spark, sf_dir, PLAYS))
    return inputs.cast_day_to_string(load.silver.read())


def users_history_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the user history from all extracts in a single run."""
    load = inputs.create_empty_load(spark, USERS)
    load.backfill(raw=inputs.records(spark, sf_dir, USERS))
    return load.silver.read()


def declared_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build Silver with a custom feed that also deduplicates plays retried under a new ID."""
    load = inputs.create_empty_load(spark, PLAYS_WITHOUT_RETRIES)
    load.backfill(raw=inputs.records(spark, sf_dir, PLAYS))
    return inputs.cast_day_to_string(load.silver.read())


def silver_partition_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Silver plays after multi-day batches overwrite only the partitions they contain."""
    silver = inputs.create_empty_load(spark, PLAYS).silver
    for archive_table in ("play_drops", "play_redrops", "play_redrops"):
        silver.overwrite(
            refine.build_daily_events(PLAYS, read_archive(spark, sf_dir, archive_table))
        )
    return inputs.cast_day_to_string(silver.read())


def plays_append_only_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build Silver and quarantine from append-only Bronze, keeping originals and redeliveries."""
    root = scratch_folder(spark, "lake")
    load = EventLoad(
        spark,
        PLAYS,
        Locations.under(root, PLAYS, _generate_namespace(), append_only=True),
    )
    for archive_table in ("play_drops", "play_redrops"):
        load.deliver(read_archive(spark, sf_dir, archive_table))
    source, days = inputs.create_landing_zone(spark, sf_dir, PLAYS)
    for day in [*days, *days[-1:]]:
        load.run(source, day)
    return _union_silver_and_quarantine(load)


def plays_rule_change_backfill(
    spark: SparkSession,
    sf_dir: str,
    rules: tuple[Rule, ...] = (required("user_id"), at_least("ms_played", 30_000)),
    start_date: date = date(2025, 9, 22),
    end_date: date = date(2025, 10, 5),
) -> DataFrame:
    """Backfill a date range with stricter rules and return Silver and quarantine rows."""
    locations = Locations.under(scratch_folder(spark, "lake"), PLAYS)
    EventLoad(spark, PLAYS, locations).deliver(inputs.records(spark, sf_dir, PLAYS))
    strict_load = EventLoad(spark, replace(PLAYS, rules=rules), locations)
    strict_load.backfill(start_date, end_date)
    return _union_silver_and_quarantine(strict_load, FAILED_RULES)


def plays_quality_gate(
    spark: SparkSession, sf_dir: str, max_invalid_ratio: float = 0.1
) -> DataFrame:
    """Report the quality gate decision and resulting Silver totals for each date and delivery."""
    load = inputs.create_empty_load(spark, PLAYS)
    gate = QualityGate(load, scratch_folder(spark, "gate"), max_invalid_ratio)
    metrics = []
    for delivery, archive_table in enumerate(("play_drops", "play_redrops"), start=1):
        days = gate.offer(read_archive(spark, sf_dir, archive_table), delivery)
        silver_by_day = load.silver.read(days).groupBy(SNAPSHOT_DATE)
        agg_exprs = count("*").alias("silver_rows"), sum_as_long("ms_played").alias(
            "silver_ms"
        )
        metrics.append(
            materialize(
                silver_by_day.agg(*agg_exprs).withColumn("delivery", lit(delivery))
            )
        )
    report = gate.decisions.read().join(
        metrics[0].union(metrics[1]), [SNAPSHOT_DATE, "delivery"], "left"
    )
    silver_ms = when(isnull("silver_rows"), 0).otherwise(col("silver_ms"))
    return report.withColumn("silver_ms", silver_ms).fillna({"silver_rows": 0})


def plays_schema_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a ``bitrate`` column just before loading the latest day and return Silver plays."""
    source, days = inputs.create_landing_zone(spark, sf_dir, PLAYS)
    locations = Locations.under(scratch_folder(spark, "lake"), PLAYS)
    for day in days[:-1]:
        open_load(spark, PLAYS, locations).run(source, day)
    migrated_feed = migration.add_fields(
        spark, PLAYS, locations, StructType.fromDDL("bitrate long")
    )
    load = open_load(spark, migrated_feed, locations)
    for day in days[-1:]:
        load.run(source, day)
    return inputs.cast_day_to_string(load.silver.as_recorded().read())


def users_late_extract(
    spark: SparkSession, sf_dir: str, late_day: date = date(2025, 10, 7)
) -> DataFrame:
    """Return the user history ``before`` and ``after`` loading an out-of-order extract."""
    raw_df = inputs.records(spark, sf_dir, USERS)
    load = inputs.create_empty_load(spark, USERS)
    for on_time_filter in (
        col(SNAPSHOT_DATE) < late_day,
        col(SNAPSHOT_DATE) > late_day,
    ):
        load.deliver(raw_df.filter(on_time_filter))
    before_df = _staged("before", load.silver.read())
    load.deliver(raw_df.filter(col(SNAPSHOT_DATE) == late_day))
    return before_df.unionByName(_staged("after", load.silver.read()))


def users_catalog_publish(
    spark: SparkSession,
    sf_dir: str,
    namespace: str | None = None,
    name: str = "user_history",
) -> DataFrame:
    """Query the history's catalog view after a ``failed`` write and after it is ``published``."""
    qualified_name = f"{namespace or _generate_namespace()}.{name}"
    root = scratch_folder(spark, "lake")
    locations = replace(Locations.under(root, USERS), history_name=qualified_name)
    raw_df = inputs.records(spark, sf_dir, USERS)
    load = open_load(spark, USERS, locations)
    load.silver.publish(inputs.user_history(spark, sf_dir))
    if days := collect_partitions(raw_df):
        drills.run_with_expected_failure(
            drills.FailDuringHistoryWriteLoad(spark, USERS, locations).deliver, raw_df
        )
    after_failure_df = _staged("failed", spark.sql(f"SELECT * FROM {qualified_name}"))
    if days:
        load.deliver(raw_df)
    else:
        load.silver.publish(load.history())
    return after_failure_df.unionByName(
        _staged("published", spark.sql(f"SELECT * FROM {qualified_name}"))
    )


def _generate_namespace() -> str:
    return f"daybook_{uuid.uuid4().hex}"


def _staged(stage: str, history: DataFrame) -> DataFrame:
    return history.select(lit(stage).alias("stage"), "*")


def _load_day_by_day(spark: SparkSession, sf_dir: str, feed: Feed) -> FeedLoad:
    source, days = inputs.create_landing_zone(spark, sf_dir, feed)
    locations = Locations.under(scratch_folder(spark, "lake"), feed)
    for day in days:
        load_day(
            spark,
            feed,
            source,
            day,
            locations.bronze,
            locations.silver,
            locations.quarantine,
        )
    return open_load(spark, feed, locations)


def _load_deliveries(
    spark: SparkSession, sf_dir: str, feed: Feed, *archive_tables: str
) -> FeedLoad:
    load = inputs.create_empty_load(spark, feed)
    for archive_table in archive_tables:
        load.deliver(read_archive(spark, sf_dir, archive_table))
    return load


def _union_silver_and_quarantine(load: EventLoad, *extra_columns: str) -> DataFrame:
    silver_df, quarantine_df = (
        table.read().withColumn("layer", lit(layer))
        for layer, table in (("silver", load.silver), ("quarantine", load.quarantine))
    )
    combined_df = silver_df.unionByName(quarantine_df, allowMissingColumns=True)
    return inputs.cast_day_to_string(
        combined_df.select(
            "layer", *load.feed.schema.names, SNAPSHOT_DATE, *extra_columns
        )
    )
