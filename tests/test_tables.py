from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col, lit, rand
from pyspark.sql.types import DateType, LongType, StructType

from daybook.session import run_concurrently
from daybook.sources import files
from daybook.sources.published import PublishedTable
from daybook.sources.scratch import materialize, scratch_folder, scratch_scope
from daybook.sources.table import Table
from tests.helpers import to_multiset, list_data_files, create_df, june, rows

SCHEMA = StructType().add("n", LongType()).add("snapshot_date", DateType())
STORED_ROWS = [(1, june(1)), (2, june(2)), (2, june(2)), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    populated_table = Table(spark, (tmp_path / "table").as_uri(), SCHEMA)
    populated_table.overwrite(create_df(spark, SCHEMA, STORED_ROWS))
    return populated_table


@pytest.fixture
def whole(spark, tmp_path):
    return PublishedTable(spark, (tmp_path / "whole").as_uri(), SCHEMA)


def multiply_by_ten(df):
    return df.withColumn("n", col("n") * 10)


def inject_task_failure(df):
    return df.repartition(4).filter(assert_true(col("n") + rand() < 3).isNull())


def test_overwrite_replaces_only_partitions_in_input(spark, table, tmp_path):
    unaffected_files = list_data_files(tmp_path / "table" / "snapshot_date=2025-06-01")
    for _ in range(2):
        table.overwrite(create_df(spark, SCHEMA, [(9, june(2))]))

    assert to_multiset(table.read()) == to_multiset(
        [(1, june(1)), (9, june(2)), (3, None)]
    )
    assert unaffected_files < list_data_files(tmp_path)


def test_overwrite_clears_listed_partitions_with_no_input_rows(spark, table):
    table.overwrite(create_df(spark, SCHEMA, []), ["2025-06-02", None])

    assert rows(table.read()) == [(1, june(1))]


def test_read_scans_only_requested_partitions(table):
    partition_df = table.read(["2025-06-02", "2025-06-30"])

    assert rows(partition_df) == [(2, june(2))] * 2
    assert all("=2025-06-02/" in file for file in partition_df.inputFiles())


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path, whole):
    for missing_table in (Table(spark, str(tmp_path / "none"), SCHEMA), whole):
        assert missing_table.read().schema == SCHEMA
        assert missing_table.read().isEmpty()


def test_overwrite_rejects_path_traversal_in_partition_name(spark, table):
    with pytest.raises(ValueError):
        table.overwrite(create_df(spark, SCHEMA, []), ["x/../.."])
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_rewrite_is_idempotent_per_label_and_leaves_plain_parquet(
    spark, table, tmp_path
):
    for _ in range(2):
        partitions = table.rewrite(
            multiply_by_ten(table.read([None])), [None, "2025-06-01"], label="batch-0"
        )
        assert partitions == [None, "2025-06-01"]

    assert to_multiset(spark.read.parquet(table.path)) == to_multiset(
        [(2, june(2)), (2, june(2)), (30, None)]
    )
    assert not list_data_files(tmp_path / "table" / "_rewrites")


def test_rewrite_rejects_unlisted_partition(table):
    moved_df = table.read([None]).withColumn("snapshot_date", lit(june(1)))
    with pytest.raises(ValueError, match="unlisted"):
        table.rewrite(moved_df, [None])
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(inject_task_failure(table.read()), table.partitions())
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_rewrite_interrupted_between_partition_swaps_loses_no_data(
    spark, table, monkeypatch
):
    def clear_partition_and_crash(self, *_):
        create_df(spark, "n long", []).write.mode("overwrite").parquet(
            self.folder("2025-06-02")
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_replace", clear_partition_and_crash)
        table.rewrite(
            multiply_by_ten(table.read(["2025-06-02", None])), ["2025-06-02", None]
        )

    expected = [(1, june(1)), (20, june(2)), (20, june(2)), (30, None)]
    assert to_multiset(table.read()) == to_multiset(expected)
    assert rows(table.read([None])) == [(30, None)]

    table.append(create_df(spark, SCHEMA, [(4, june(2))]))
    assert to_multiset(spark.read.parquet(table.path)) == to_multiset(
        [*expected, (4, june(2))]
    )


def test_published_table_can_be_replaced_by_query_that_reads_it(spark, whole):
    whole.publish(create_df(spark, SCHEMA, STORED_ROWS))
    previous_version_df = whole.read()
    whole.publish(multiply_by_ten(whole.read()))

    assert to_multiset(whole.read(), "n") == to_multiset([(10,), (20,), (20,), (30,)])
    assert to_multiset(previous_version_df) == to_multiset(STORED_ROWS)


def test_failed_publish_is_not_visible_to_readers(spark, whole):
    whole.publish(create_df(spark, SCHEMA, STORED_ROWS))
    with pytest.raises(PySparkException):
        whole.publish(inject_task_failure(whole.read()))
    assert to_multiset(whole.read()) == to_multiset(STORED_ROWS)

    whole.publish(whole.read().filter("n = 1"))
    assert rows(whole.read()) == [(1, june(1))]


def test_published_table_read_fails_on_missing_version_or_unpublished_data(
    spark, whole, tmp_path
):
    whole.publish(create_df(spark, SCHEMA, STORED_ROWS))
    (tmp_path / "whole" / "edition=1").rename(tmp_path / "plain")

    with pytest.raises(AnalysisException):
        whole.read()
    with pytest.raises(ValueError, match="no published edition"):
        PublishedTable(spark, str(tmp_path / "plain"), SCHEMA).read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(create_df(spark, SCHEMA, STORED_ROWS))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert to_multiset(materialized_df) == to_multiset(STORED_ROWS)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    def create_scratch_dir() -> str:
        return scratch_folder(spark, "test")

    existing_dir = create_scratch_dir()
    with scratch_scope(spark):
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, [create_scratch_dir]),
        ]

    assert [files.exists(spark, path) for path in (existing_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]
