"""Find batch rows that are not yet in a target table, and diff two deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when, xxhash64

from daybook.columns import CHANGE_TYPE, SNAPSHOT_DATE
from daybook.operators.skew import salted_join, preaggregate_hot_keys
from daybook.sources.table import in_partitions, collect_partitions


def compute_signed_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two sets, with ``_change`` -1 if removed, 1 if added."""
    return (
        old_df.withColumn(CHANGE_TYPE, lit(-1))
        .unionByName(new_df.withColumn(CHANGE_TYPE, lit(1)))
        .groupBy(*old_df.columns)
        .agg(F.sum(CHANGE_TYPE).alias(CHANGE_TYPE))
        .filter(col(CHANGE_TYPE) != 0)
    )


def find_unmatched_rows(
    batch_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, like SQL's ``WHEN NOT MATCHED``.

    A null in the key never matches, and rows that share a new key are not deduplicated.
    """
    return salted_join(batch_df, target_df.select(*key).distinct(), key, "left_anti")


def find_new_distinct_rows(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Return one batch row per key that is not in the target, using null-safe equality.

    A single shuffle deduplicates the batch and matches it against the target. With ``in_ranges``,
    the result is range-partitioned by key, so each task holds few values of the first key column.
    """
    payload = struct(*(name for name in batch_df.columns if name not in key))
    combined_df = batch_df.select(*key, payload.alias("_others")).unionByName(
        target_df.select(*key, lit(True).alias("_stored")), allowMissingColumns=True
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        group_columns = key if in_ranges else [xxhash64(*key), *key]
        return df.groupBy(*group_columns).agg(
            F.min("_others").alias("_others"), F.max("_stored").alias("_stored")
        )

    if in_ranges:
        combined_df = preaggregate_hot_keys(
            combined_df, key, deduplicate
        ).repartitionByRange(*key)
    return deduplicate(combined_df).filter(isnull("_stored")).select(*key, "_others.*")


def find_row_count_differences(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows whose counts differ between two deliveries, for the dates in ``after_df``."""
    group_columns = [SNAPSHOT_DATE, *columns]
    baseline_df = before_df.filter(in_partitions(collect_partitions(after_df)))
    combined_df = baseline_df.select(
        *group_columns, lit(False).alias("_after")
    ).unionByName(after_df.select(*group_columns, lit(True).alias("_after")))
    old_count = col("copies_before")
    new_count = col("copies_after")
    difference = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        combined_df.groupBy(*group_columns)
        .agg(
            count_if(~col("_after")).alias("copies_before"),
            count_if("_after").alias("copies_after"),
        )
        .filter(old_count != new_count)
        .withColumn("difference", difference)
    )
