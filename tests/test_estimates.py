"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybook.analytics.estimates import estimate_play_quantiles
from daybook.quality.profile import find_frequent_values
from daybook.queries import listening
from tests.helpers import at, to_multiset, query_plays, june, rows

ARCHIVES = ["sf0.01", "odd"]


def assert_quantiles(sorted_values: list[int], count: int, *estimates: int) -> None:
    assert count == len(sorted_values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.002 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.parametrize("archive", ARCHIVES)
def test_listener_counts_are_within_tolerance_and_record_counts_are_exact(
    spark, archives, archive
):
    records = (
        query_plays(archives[archive], "records")
        .query("is_valid")
        .dropna(subset="played_at")
    )
    user_ids_by_period = defaultdict(list)
    for day, user_id in zip(records.event_date, records.user_id):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            user_ids_by_period[period].append(user_id)
    actual = rows(listening.approx_listener_counts(spark, archives[archive]))

    assert to_multiset(row[:2] for row in actual) == to_multiset(user_ids_by_period)
    for grain, start, listener_count, record_count in actual:
        assert record_count == len(user_ids_by_period[grain, start])
        assert listener_count == pytest.approx(
            len(set(user_ids_by_period[grain, start])), rel=0.02
        )


@pytest.mark.parametrize("archive", ARCHIVES)
def test_quantiles_are_input_values_within_rank_tolerance(spark, archives, archive):
    silver_df = query_plays(archives[archive], "silver")
    delays = (silver_df.created_at - silver_df.played_at).dropna() // timedelta(
        milliseconds=1
    )
    values_by_group = {
        (day, measure): sorted(group)
        for measure, column in (("duration", silver_df.ms_played), ("delay", delays))
        for day, group in column.groupby(silver_df.snapshot_date)
    }
    actual = rows(listening.approx_play_quantiles(spark, archives[archive]))

    assert to_multiset(row[:2] for row in actual) == to_multiset(values_by_group)
    for day, measure, *stats in actual:
        assert_quantiles(values_by_group[day, measure], *stats)


def test_quantiles_stay_accurate_beyond_sketch_capacity_and_float_precision(spark):
    values = range(2**60, 2**60 + 900_000, 3)
    timestamp_columns = dict.fromkeys(("played_at", "created_at"), lit(at(0)))
    silver_df = spark.range(values.start, values.stop, values.step).toDF("ms_played")
    quantiles_df = estimate_play_quantiles(
        silver_df.withColumns({**timestamp_columns, "snapshot_date": lit(june(1))})
    )

    [(_, _, *stats)] = rows(quantiles_df.filter("measure = 'duration'"))
    assert_quantiles(values, *stats)


def test_finds_frequent_values_followed_by_long_tail(spark):
    row_id = col("id")
    key = (
        when(row_id < 1000, None).when(row_id < 2000, "").when(row_id < 2999, "nearly")
    )
    raw_df = spark.range(100_000, numPartitions=3).select(
        key.otherwise(F.hex(row_id)).alias("key")
    )

    expected = [("key", value, 1000, 100_000) for value in (None, "")]
    assert to_multiset(find_frequent_values(raw_df, ["key"])) == to_multiset(expected)
