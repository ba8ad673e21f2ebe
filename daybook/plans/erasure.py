"""Erase the data of users who no longer appear in the source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from daybook.operators.skew import salted_join
from daybook.sources.scratch import materialize
from daybook.sources.table import Table, in_partitions, collect_partitions

_log = logging.getLogger(__name__)


def find_departed_users(
    extracts_df: DataFrame, history_df: DataFrame, recent_days: int = 3
) -> DataFrame:
    """Return known users with no row, valid or invalid, in the latest extracts.

    The result is materialized because erasure deletes the rows it is derived from.
    """
    if recent_days < 1:
        raise ValueError("at least one recent extract must be consulted")
    is_recent = in_partitions(collect_partitions(extracts_df)[-recent_days:])
    occurrences_df = extracts_df.select(
        "user_id", is_recent.alias("recent")
    ).unionByName(history_df.select("user_id", lit(False).alias("recent")))
    return materialize(
        occurrences_df.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max("recent").alias("recent"))
        .filter(~col("recent"))
        .select("user_id")
    )


def erase_users(table: Table, users_df: DataFrame) -> DataFrame:
    """Delete the given users' rows by rewriting the affected partitions.

    Returns ``rows_before``, ``rows_after`` and ``users_erased`` per partition. For a published
    table, pass its ``storage`` so that the rows are also erased from superseded table versions.
    """
    users_df = users_df.select("user_id").distinct()
    counts_before_df = materialize(
        table.read()
        .groupBy(table.partition, "user_id")
        .count()
        .join(users_df.withColumn("erased", lit(True)), "user_id", "left")
        .groupBy(table.partition)
        .agg(F.sum("count").alias("rows_before"), count("erased").alias("users_erased"))
    )
    affected_partitions = collect_partitions(
        counts_before_df.filter(col("users_erased") > 0), table.partition
    )
    if affected_partitions:
        table.rewrite(
            salted_join(
                table.read(affected_partitions), users_df, ["user_id"], "left_anti"
            ),
            affected_partitions,
        )
    for orphaned_dir in table.leftovers():
        _log.warning(
            "%s was left by a killed write and may still hold erased rows", orphaned_dir
        )
    counts_after_df = (
        table.read().groupBy(table.partition).agg(count("*").alias("rows_after"))
    )
    return (
        counts_before_df.join(counts_after_df, table.partition, "left")
        .fillna({"rows_after": 0})
        .select(table.partition, "rows_before", "rows_after", "users_erased")
    )
