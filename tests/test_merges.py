from __future__ import annotations

import uuid
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, size, when

from daybook import PLAYS
from daybook.plans import merges
from daybook.sources import landing
from daybook.sources.catalog import CatalogBronze
from daybook.sources.index import KeyIndex
from daybook.sources.table import Table
from tests.helpers import (
    to_multiset,
    list_data_files,
    make_raw_records,
    create_df,
    june,
    play,
    write_drop,
)


@pytest.fixture
def bronze(spark, tmp_path):
    table = CatalogBronze(
        spark, PLAYS, f"test_{uuid.uuid4().hex}", str(tmp_path / "owner's")
    )
    table.create()
    return table


def test_merge_drop_inserts_only_records_missing_from_partition(bronze, tmp_path):
    source = tmp_path / "landing"

    def merge_and_count_rows(day: int, *lines, name: str = "a.json") -> int:
        write_drop(source, june(day), *lines, name=name)
        files_before = list_data_files(tmp_path)
        merges.merge_drop(bronze, PLAYS, str(source), str(june(day)))
        assert files_before <= list_data_files(tmp_path)
        return bronze.read().count()

    # The corrupt lines are synthetic test data.
    lines = [play("1"), play("1"), play("1", ms_played="5"), "{}", "junk", "other junk"]
    assert merge_and_count_rows(1, *lines) == 5
    assert merge_and_count_rows(1, *lines) == 5
    assert merge_and_count_rows(1, *lines, play(None), name="b.json") == 6
    assert merge_and_count_rows(2, play("1")) == 7


@pytest.mark.parametrize("in_catalog", [True, False])
def test_merge_rerun_ignores_task_output_from_uncommitted_job(
    spark, bronze, tmp_path, in_catalog
):
    table_dir = tmp_path / "owner's" / "plays"
    table = bronze if in_catalog else Table(spark, str(table_dir), PLAYS.bronze_schema)
    batch_df = landing.with_provenance(
        create_df(spark, PLAYS.raw_schema, make_raw_records(1, play("1")))
    )
    # Simulate files left by the output committer when the application crashes before job commit.
    orphaned_task_dir = (
        table_dir / "_temporary" / "0" / "task_202506010000_0001_m_000000"
    )
    batch_df.write.partitionBy("snapshot_date").parquet(str(orphaned_task_dir))

    merges.merge_into_bronze(table, PLAYS, batch_df)

    assert table.read().count() == 1


def test_catalog_table_has_comments_and_is_partitioned_by_snapshot_date(spark, bronze):
    merges.merge_into_bronze(
        bronze,
        PLAYS,
        create_df(spark, PLAYS.raw_schema, make_raw_records(1, play("1"))),
    )
    bronze.create()
    columns = spark.catalog.listColumns(bronze.name)

    assert spark.table(bronze.name).count() == 1
    assert spark.catalog.getTable(bronze.name).description
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == [
        "snapshot_date"
    ]


def test_new_catalog_table_recovers_existing_partitions(spark, bronze):
    batch_df = create_df(spark, PLAYS.raw_schema, make_raw_records(1, play("1")))
    merges.merge_into_bronze(bronze, PLAYS, batch_df)

    new_table = replace(bronze, namespace=f"{bronze.namespace}_again")
    new_table.create()
    merges.merge_into_bronze(new_table, PLAYS, batch_df)

    assert new_table.read().count() == 1


@pytest.mark.parametrize("column", ["snapshot_date", "source_file", "ingested_at"])
def test_merge_rejects_entire_batch_with_null_provenance(spark, bronze, column):
    raw_df = create_df(
        spark, PLAYS.raw_schema, make_raw_records(1, play("1"), play("2"))
    )
    batch_df = landing.with_provenance(raw_df)
    invalid_df = batch_df.withColumn(column, when(col("play_id") == "1", col(column)))

    with pytest.raises(PySparkException, match=f"{column} is null"):
        merges.merge_into_bronze(bronze, PLAYS, invalid_df)
    assert bronze.read().isEmpty()


def test_namespace_rejects_sql_injection(spark):
    with pytest.raises(ValueError):
        CatalogBronze(spark, PLAYS, "dev; SELECT 1")


def test_insert_only_merge_never_matches_null_keys(spark, tmp_path):
    schema = create_df(spark, "id string, n int, snapshot_date date", []).schema
    table = Table(spark, str(tmp_path / "table"), schema)
    batch = [("1", 2, june(1)), ("", 2, june(1)), ("", 2, june(1)), (None, 2, june(1))]
    for records in ([("1", 1, june(1))], batch, batch):
        merges.insert_unmatched(
            table, create_df(spark, schema, records), ["id", "snapshot_date"]
        )

    assert to_multiset(table.read(), "id", "n") == {
        ("1", 1): 1,
        ("", 2): 2,
        (None, 2): 2,
    }


@pytest.mark.parametrize("batch_size", [10, 50_000])
def test_index_lookup_shuffles_only_batch_regardless_of_size(
    spark, tmp_path, batch_size
):
    entries_df = spark.range(5, 10_000).withColumn("note", lit("a"))
    KeyIndex(str(tmp_path), entries_df.schema, ("id",), buckets=3).add(entries_df)
    reopened_index = KeyIndex(str(tmp_path), entries_df.schema, ("id",))
    reopened_index.add(entries_df.filter("id = 7"))
    result_df = reopened_index.look_up(spark.range(batch_size), "entries")
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()

    num_matched = min(batch_size, 10_000) - 5
    match_counts = to_multiset(result_df.select(size("entries")))
    assert match_counts == {
        (0,): batch_size - num_matched,
        (1,): num_matched - 1,
        (2,): 1,
    }
    assert all("Range" in child for node, child in pairwise(plan) if "Exchange" in node)
    assert not any("Sort" in node or "Broadcast" in node for node in plan)
