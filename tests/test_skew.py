"""Test that skew-resistant operators match their standard equivalents and distribute hot keys."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    expr,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from daybook.operators import timeline
from daybook.operators.numbering import pair_consecutive_rows, add_row_numbers
from daybook.operators.sessions import merge_intervals
from daybook.operators.skew import repeat_rows, salted_join
from daybook.operators.sliced import with_next, with_previous, with_running_totals
from daybook.session import get_shuffle_partitions
from daybook.sources.table import Table
from tests.helpers import at, to_multiset, list_data_files, create_df, june, rows


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="module")
def skewed(large):
    """Return three weeks of events, half of which have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return (
        large.range(30_000)
        .select(key, timestamp_seconds(col("id") * 60))
        .toDF("key", "at")
    )


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(3)
    records = [
        (
            rng.choice([None, 0, 0, 1]),
            rng.choice("ab"),
            at(20 * rng.randrange(90)),
            number - 150,
        )
        for number in range(300)
    ]
    return create_df(spark, "key int, part string, at timestamp, n long", records)


def largest_task_share(df) -> float:
    partition_sizes = to_multiset(
        df.withColumn("task", spark_partition_id()), "task"
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup_df = create_df(
        spark, "key int, label string", [(0, "x"), (0, "y"), (None, "z"), (5, "w")]
    )

    assert to_multiset(salted_join(events, lookup_df, ["key"], how)) == to_multiset(
        events.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows(large, skewed):
    lookup_df = large.range(30_000).toDF("key")

    assert largest_task_share(skewed.select("key").join(lookup_df, "key")) > 0.5
    assert (
        largest_task_share(salted_join(skewed.select("key"), lookup_df, ["key"])) < 0.3
    )


@pytest.mark.parametrize(
    ("operator", "shift"), [(with_next, lead), (with_previous, lag)]
)
def test_next_and_previous_match_lead_and_lag_across_slices(events, operator, shift):
    window_expr = shift("n").over(Window.partitionBy("key").orderBy("at", "n"))
    result_df = operator(events, ["key"], ["at", "n"], "other").withColumn(
        "other", col("other.n")
    )

    assert to_multiset(result_df) == to_multiset(
        events.withColumn("other", window_expr)
    )


def test_running_totals_accumulate_across_slices(events):
    keys = {"overall": [], "of_key": ["key"], "of_part": ["key", "part"]}
    window_exprs = {
        name: F.sum("n").over(Window.partitionBy(*keys[name]).orderBy("at"))
        for name in keys
    }

    assert to_multiset(with_running_totals(events, "at", "n", keys)) == to_multiset(
        events.withColumns(window_exprs)
    )


def test_window_operators_and_as_of_join_distribute_hot_key(skewed):
    totals_df = with_running_totals(
        skewed.withColumn("n", lit(1)), "at", "n", {"sum": ["key"]}
    )
    intervals_df = skewed.select(
        "key", col("at").alias("since"), expr("at + INTERVAL 1 MINUTE until")
    )
    joined_df = timeline.join_as_of(
        skewed, intervals_df.withColumn("value", col("since")), ["key"], "at"
    )

    for result_df in (with_next(skewed, ["key"], ["at"], "next"), totals_df, joined_df):
        assert largest_task_share(result_df) < 0.1


def test_repeat_rows_handles_counts_above_array_size_limit(spark):
    counts_df = create_df(spark, "n long", [(-1,), (0,), (1,), (10_000,), (25_001,)])

    assert to_multiset(repeat_rows(counts_df, col("n"), "copy")) == to_multiset(
        (n, copy_index) for n in (1, 10_000, 25_001) for copy_index in range(n)
    )


def test_row_numbers_are_consecutive_across_partitions(large):
    result_df = add_row_numbers(large.range(1000), [desc("id")], "place")

    assert to_multiset(result_df) == to_multiset(
        (999 - row_number, row_number) for row_number in range(1000)
    )


def test_consecutive_rows_are_paired_across_partitions_and_blocks_but_not_keys(large):
    source_df = large.range(10_000).withColumn("key", when(col("id") >= 10, "hot"))
    pairs_df = pair_consecutive_rows(source_df, ["key"], ["id"], ["id"]).select(
        "id", expr("next.id later")
    )

    assert to_multiset(pairs_df) == to_multiset(
        (number, number + 1) for number in range(9_999) if number != 9
    )


def test_aqe_splits_as_of_join_skewed_on_single_hour(large):
    session = large.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    ids_df = session.range(50_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("id div 50000 key", "timestamp_micros(id) at")
    intervals_df = session.range(5).selectExpr(
        "id key", "timestamp(0) since", "timestamp(9) until", "id"
    )

    assert (
        largest_task_share(timeline.join_as_of(skewed_df, intervals_df, ["key"], "at"))
        < 0.3
    )


def test_write_splits_only_skewed_shuffle_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    offset = (col("id") % 100).cast("int")
    day = when(offset < 5, date_add(lit(june(1)), offset)).otherwise(june(2))
    source_df = session.range(100_000, numPartitions=8).withColumn("snapshot_date", day)
    table = Table(session, str(tmp_path), source_df.schema)

    table.overwrite(source_df)

    partition_expr = pmod(
        F.hash("snapshot_date"), lit(get_shuffle_partitions(session))
    ).alias("target")
    partition_by_date = dict(
        rows(source_df.select("snapshot_date", partition_expr).distinct())
    )
    for snapshot_date, partition in partition_by_date.items():
        file_count = len(list_data_files(table.folder(str(snapshot_date))))
        assert (
            file_count >= 4
            if partition == partition_by_date[june(2)]
            else file_count == 1
        )


def test_merge_intervals_handles_exact_gap_limit_and_nested_intervals(spark):
    intervals = [
        (0, 5),
        (35, 36),
        (66.001, 300),
        (100, 101),
        (329, 329),
        (400, 400),
        (400, 401),
    ]
    records = [(1, at(start), at(end), 1) for start, end in intervals]
    source_df = create_df(spark, "key int, a timestamp, b timestamp, n int", records)

    assert to_multiset(
        merge_intervals(source_df, ["key"], "a", "b", 1800, ["n"])
    ) == to_multiset(
        [(1, at(0), at(36), 2), (1, at(66.001), at(329), 3), (1, at(400), at(401), 2)]
    )
