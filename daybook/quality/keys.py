"""Key-level checks across drops: duplicates, quarantine recovery and orphaned user IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    max_by,
    size,
    struct,
    when,
)

from daybook.columns import SNAPSHOT_DATE
from daybook.declaration import EventFeed, Feed
from daybook.feeds import USERS
from daybook.functions.totals import sum_as_long
from daybook.operators import refine
from daybook.operators.skew import salted_join
from daybook.sources.scratch import materialize


def find_duplicate_keys(feed: EventFeed, raw_df: DataFrame) -> DataFrame:
    """Find keys delivered more than once and classify each by ``kind``.

    Duplicates are ``identical`` if they match after casting, ``corrected`` if the feed's ordering
    selects a single latest variant, and ``tied`` otherwise. Only rows with duplicate keys are cast
    and compared.
    """
    key_cols = list(feed.key)
    duplicate_keys_df = materialize(
        raw_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("copies"),
            count_distinct(SNAPSHOT_DATE).alias("drop_days"),
            F.min(SNAPSHOT_DATE).alias("first_day"),
            F.max(SNAPSHOT_DATE).alias("last_day"),
        )
        .filter(col("copies") > 1)
    )
    variants_df = (
        refine.cast_raw_rows(
            feed,
            salted_join(
                raw_df, duplicate_keys_df.select(*key_cols), key_cols, "left_semi"
            ),
        )
        .drop(SNAPSHOT_DATE)
        .distinct()
        .groupBy(*key_cols, *feed.order)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("variants"),
            max_by("count", struct(*feed.order)).alias("latest_variants"),
        )
    )
    kind = (
        when(col("variants") == 1, "identical")
        .when(col("latest_variants") == 1, "corrected")
        .otherwise("tied")
    )
    return duplicate_keys_df.join(variants_df, key_cols).select(
        *key_cols,
        "copies",
        "variants",
        "drop_days",
        "first_day",
        "last_day",
        kind.alias("kind"),
    )


def recovery(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Report keys with rejected rows and whether a valid row has arrived since the last rejection.

    ``status`` is ``recovered``, ``earlier_only`` or ``never_valid``. The per-key ``collect_set``
    holds dates rather than rows, so its size is bounded by the number of snapshot dates.
    """
    key_cols = list(feed.key)
    typed_df = (
        refine.cast_raw_rows(feed, raw_df)
        .dropna(subset=key_cols)
        .withColumn("_valid", feed.is_valid())
    )
    rejected_on = when(~col("_valid"), col(SNAPSHOT_DATE))
    recovery_dates = F.filter("valid_days", lambda day: day >= col("last_rejected"))
    status = (
        when(isnotnull("recovered_on"), "recovered")
        .when(size("valid_days") > 0, "earlier_only")
        .otherwise("never_valid")
    )
    return (
        typed_df.groupBy(*key_cols)
        .agg(
            count(rejected_on).alias("rejected_rows"),
            F.min(rejected_on).alias("first_rejected"),
            F.max(rejected_on).alias("last_rejected"),
            collect_set(when(col("_valid"), col(SNAPSHOT_DATE))).alias("valid_days"),
        )
        .filter(col("rejected_rows") > 0)
        .withColumn("recovered_on", array_min(recovery_dates))
        .withColumn("status", status)
        .drop("valid_days")
    )


def find_unknown_listeners(
    plays_df: DataFrame, history_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Find listeners missing from the user history, with their play statistics and a ``cause``.

    The cause is ``pending`` if the extracts contain a valid row for the user, ``quarantined`` if
    they contain only invalid rows, and ``unknown`` otherwise. Each input is reduced to one row per
    user before the joins.
    """
    listeners_df = plays_df.groupBy("user_id").agg(
        count("*").alias("plays"),
        sum_as_long("ms_played").alias("total_ms"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )
    user_validity_df = (
        refine.cast_raw_rows(USERS, extracts_df)
        .groupBy("user_id")
        .agg(F.max(USERS.is_valid()).alias("valid"))
    )
    cause = when(col("valid"), "pending").when(~col("valid"), "quarantined")
    return (
        listeners_df.join(
            history_df.select("user_id").distinct(), "user_id", "left_anti"
        )
        .join(user_validity_df, "user_id", "left")
        .select(
            "user_id",
            cause.otherwise("unknown").alias("cause"),
            *listeners_df.columns[1:],
        )
    )
