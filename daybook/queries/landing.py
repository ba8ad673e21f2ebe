"""Queries that read and write JSON drops and load Bronze by partition overwrite or append."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import IntegerType

from daybook.columns import CORRUPTED, SNAPSHOT_DATE, INGESTED_AT, SOURCE_FILE
from daybook.declaration import Feed, extend_schema
from daybook.feeds import PLAYS, USERS
from daybook.operators import refine
from daybook.plans import merges
from daybook.quality.profile import count_malformed_lines
from daybook.queries import inputs
from daybook.sources import landing
from daybook.sources.archive import read_archive
from daybook.sources.catalog import CatalogBronze
from daybook.sources.scratch import scratch_folder
from daybook.sources.table import Table


def json_drop_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze after ingesting each plays drop as received and re-ingesting the latest."""
    landing_path, snapshot_dates = inputs.create_landing_zone(spark, sf_dir, PLAYS)
    load = inputs.create_empty_load(spark, PLAYS)
    for snapshot_date in snapshot_dates + snapshot_dates[-1:]:
        load.land(landing_path, snapshot_date)
    return inputs.cast_day_to_string(load.bronze.read()).select(
        *PLAYS.schema.names,
        SNAPSHOT_DATE,
        landing.source_folder().alias("source_folder"),
    )


def corrupt_line_capture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the malformed JSON lines in both feeds so that the source can resend them."""
    return inputs.union_feed_reports(
        lambda feed: count_malformed_lines(_load_bronze(spark, sf_dir, feed).read())
    )


def provenance_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze user rows with their snapshot date, source folder and ``has_load_time``."""
    return inputs.cast_day_to_string(_load_bronze(spark, sf_dir, USERS).read()).select(
        *USERS.schema.names,
        SNAPSHOT_DATE,
        landing.source_folder().alias("source_folder"),
        isnotnull(INGESTED_AT).alias("has_load_time"),
    )


def bronze_snapshot_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bronze users after redelivered extracts overwrite only their own partitions."""
    bronze = inputs.create_empty_load(spark, USERS).bronze
    for source_table in ("user_drops", "user_redrops"):
        bronze.overwrite(
            landing.with_provenance(read_archive(spark, sf_dir, source_table))
        )
    return inputs.cast_day_to_string(bronze.read()).select(*USERS.raw_schema.names)


def snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all plays into Bronze and read the latest partition without scanning the others."""
    bronze = inputs.create_empty_load(spark, PLAYS).bronze
    bronze.overwrite(landing.with_provenance(inputs.records(spark, sf_dir, PLAYS)))
    latest_df = bronze.read(bronze.partitions()[-1:])
    return inputs.cast_day_to_string(latest_df).select(*PLAYS.raw_schema.names)


def json_drop_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the typed plays as daily JSON drops twice and read the values back as strings."""
    output_path = f"{scratch_folder(spark, 'landing')}/{PLAYS.name}"
    typed_df = refine.cast_raw_rows(PLAYS, inputs.records(spark, sf_dir, PLAYS))
    landing.write_drops(typed_df, output_path)
    snapshot_dates = landing.write_drops(typed_df, output_path)
    exported_df = landing.read_drops(spark, PLAYS, output_path, snapshot_dates)
    return inputs.cast_day_to_string(exported_df).select(
        *PLAYS.schema.names, SNAPSHOT_DATE
    )


def merge_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plays table after merging redelivered rows twice on play ID and snapshot date."""
    table = Table(spark, f"{scratch_folder(spark, 'lake')}/plays", PLAYS.raw_schema)
    table.append(inputs.records(spark, sf_dir, PLAYS))
    redelivered_df = read_archive(spark, sf_dir, "play_redrops")
    for _ in range(2):
        merges.insert_unmatched(table, redelivered_df, ["play_id", SNAPSHOT_DATE])
    return table.read()


def bronze_merge_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge three batches into append-only Bronze; ``load_no`` records which added each row."""
    schema = extend_schema(PLAYS.bronze_schema, {"load_no": IntegerType()})
    bronze = Table(spark, f"{scratch_folder(spark, 'lake')}/plays", schema)
    for load_no, source_table in enumerate(
        ("play_drops", "play_redrops", "play_redrops"), start=1
    ):
        batch_df = read_archive(spark, sf_dir, source_table).withColumn(
            "load_no", lit(load_no)
        )
        merges.merge_into_bronze(bronze, PLAYS, batch_df)
    return bronze.read().select(*PLAYS.schema.names, SNAPSHOT_DATE, "load_no")


def bronze_catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each plays drop into a catalog table; rerunning the setup or a drop is idempotent."""
    landing_path, snapshot_dates = inputs.create_landing_zone(spark, sf_dir, PLAYS)
    bronze = _create_catalog_table(spark, PLAYS)
    for run_dates in (snapshot_dates, snapshot_dates[-1:]):
        bronze.create()
        for snapshot_date in run_dates:
            merges.merge_drop(bronze, PLAYS, landing_path, snapshot_date)
    return spark.table(bronze.name).select(
        *PLAYS.schema.names, CORRUPTED, SNAPSHOT_DATE
    )


def bronze_catalog_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a catalog table for the users feed and load the distinct records per snapshot date."""
    bronze = _create_catalog_table(spark, USERS)
    bronze.create()
    merges.merge_into_bronze(bronze, USERS, inputs.records(spark, sf_dir, USERS))
    return spark.table(bronze.name).select(
        *USERS.schema.names, SNAPSHOT_DATE, SOURCE_FILE
    )


def _load_bronze(spark: SparkSession, sf_dir: str, feed: Feed) -> Table:
    landing_path, snapshot_dates = inputs.create_landing_zone(spark, sf_dir, feed)
    load = inputs.create_empty_load(spark, feed)
    load.land(landing_path, *snapshot_dates)
    return load.bronze


def _create_catalog_table(spark: SparkSession, feed: Feed) -> CatalogBronze:
    namespace = f"scratch_{uuid.uuid4().hex}"
    return CatalogBronze(spark, feed, namespace, scratch_folder(spark, "catalog"))
