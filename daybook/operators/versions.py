"""Audit, repair and compact a stored SCD Type 2 history.

The history is not assumed to be consistent. Each key's versions are ordered by ``valid_from``,
``valid_to`` and then the remaining columns, all ascending with nulls last.

Among versions with the same ``valid_from``, only the last is followed by a later start. Large
groups of ties are therefore reduced first, and the remaining rows are sorted within time slices.
This keeps both heavily duplicated versions and very long histories from landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    row_number,
    struct,
    when,
)

from daybook.columns import IS_CURRENT, VALID_FROM, VALID_TO
from daybook.operators.scd2 import differs
from daybook.operators.skew import SALT, Salting
from daybook.operators.sliced import with_next, with_previous
from daybook.sources.scratch import materialize

REPAIRED = "repaired"


def repair_history(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Close each version at the start of the next, and mark only the last one as current.

    No rows are added or removed. ``repaired`` flags the rows that changed. Full rows are shuffled
    once. A ``(key, valid_from)`` group too large for one task is salted first, and only the last
    row of each salt bucket is sorted with the remaining rows.
    """
    tie_breakers = [VALID_TO, *_other_columns(history_df, key)]
    salting = Salting.of(history_df, [*key, VALID_FROM])
    descending_window = Window.partitionBy(*key, VALID_FROM, SALT).orderBy(
        *map(desc_nulls_first, tie_breakers)
    )
    next_start = when(row_number().over(descending_window) > 1, col(VALID_FROM)).alias(
        "_next"
    )
    salted_df = salting.deal(history_df.filter(salting.is_hot))
    ranked_df = materialize(salted_df.select(*history_df.columns, next_start))

    last_per_salt_df = ranked_df.filter("_next IS NULL")
    superseded_df = ranked_df.filter("_next IS NOT NULL")
    remaining_df = history_df.filter(~salting.is_hot).unionByName(
        last_per_salt_df.drop("_next")
    )
    with_next_df = _with_next_valid_from(
        remaining_df, key, *map(asc_nulls_last, tie_breakers)
    ).unionByName(superseded_df)

    is_open = isnull("_next")
    is_unchanged = col(VALID_TO).eqNullSafe(col("_next")) & col(IS_CURRENT).eqNullSafe(
        is_open
    )
    repaired_df = with_next_df.withColumns(
        {VALID_TO: col("_next"), IS_CURRENT: is_open, REPAIRED: ~is_unchanged}
    )
    return repaired_df.drop("_next")


def audit_history(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count versions and integrity violations per key, and flag consistent keys as ``sound``.

    Gaps and overlaps are first counted as if every version's successor had the same start. The
    counts for the last version of each start are then corrected using its actual successor.
    """
    start, end = col(VALID_FROM), col(VALID_TO)

    def count_gaps_and_overlaps(next_start: Column) -> dict[str, Column]:
        overlaps_next = next_start.isNotNull() & (end.isNull() | (end > next_start))
        return {
            "gaps": count_if(end < next_start),
            "overlapping": count_if(overlaps_next),
        }

    provisional_counts = count_gaps_and_overlaps(start)
    metrics = {
        "versions": count("*"),
        "current_rows": count_if(IS_CURRENT),
        **provisional_counts,
        "backward": count_if(end < start),
        "empty_intervals": count_if(end == start),
        "wrong_flags": count_if(~col(IS_CURRENT).eqNullSafe(end.isNull())),
    }
    totals = {name: F.sum(name) for name in metrics}
    for name, actual_count in count_gaps_and_overlaps(col("_next")).items():
        totals[name] += actual_count - provisional_counts[name]

    validity_df = history_df.select(*key, VALID_FROM, VALID_TO, IS_CURRENT)
    deduplicated_df = _deduplicate_by_valid_from(
        validity_df, key, *(metric.alias(name) for name, metric in metrics.items())
    )
    violation_count = (
        col("gaps") + col("overlapping") + col("backward") + col("wrong_flags")
    )
    return (
        _with_next_valid_from(deduplicated_df, key)
        .groupBy(*key)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("sound", (col("current_rows") == 1) & (violation_count == 0))
    )


def get_changed_versions(
    history_df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every version that changes a tracked column.

    Among versions with the same start, only the last ever took effect, so the others are ignored.
    """
    previous = col("_before")
    return (
        with_previous(
            _deduplicate_by_valid_from(history_df, key),
            key,
            [VALID_FROM, *tracked_cols],
            "_before",
        )
        .filter(
            previous.isNull() | differs(previous, struct(*tracked_cols), tracked_cols)
        )
        .drop("_before")
    )


def compact(
    history_df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Drop versions that never took effect, and merge adjacent ones with equal tracked values."""
    validity_updates = {VALID_TO: col("_next"), IS_CURRENT: isnull("_next")}
    return (
        _with_next_valid_from(get_changed_versions(history_df, key, tracked_cols), key)
        .withColumns(validity_updates)
        .drop("_next")
    )


def _other_columns(history_df: DataFrame, key: Sequence[str]) -> list[str]:
    return [
        name for name in history_df.columns if name not in (*key, VALID_FROM, VALID_TO)
    ]


def _deduplicate_by_valid_from(
    history_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    other_cols = _other_columns(history_df, key)
    nulls_last_fields = [
        field for name in (VALID_TO, *other_cols) for field in (isnull(name), col(name))
    ]
    grouped_df = history_df.groupBy(*key, VALID_FROM).agg(
        F.max(struct(*nulls_last_fields)).alias("_last"), *aggregates
    )
    aggregate_cols = [
        name
        for name in grouped_df.columns
        if name not in (*history_df.columns, "_last")
    ]
    return grouped_df.select("*", "_last.*").select(
        *history_df.columns, *aggregate_cols
    )


def _with_next_valid_from(
    df: DataFrame, key: Sequence[str], *tie_breakers: Column
) -> DataFrame:
    with_next_df = with_next(df, key, [VALID_FROM], "_next", *tie_breakers)
    return with_next_df.withColumn("_next", col("_next")[VALID_FROM])
