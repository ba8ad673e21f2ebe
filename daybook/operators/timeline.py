"""Point-in-time lookups and as-of joins on an SCD Type 2 history.

A version is valid over ``[valid_from, valid_to)``. Stored histories can have gaps and overlaps;
when several versions of a key are valid at once, the effective version is the greatest by
``valid_from`` and then by the requested attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from daybook.columns import VALID_FROM, VALID_TO
from daybook.functions import utc
from daybook.operators.skew import salted_join
from daybook.operators.sliced import SLICE, with_next
from daybook.sources.scratch import materialize

SINCE = "since"
UNTIL = "until"

# Block sizes range from 2**0 to 2**59 microseconds. The largest covers 1970 to beyond year 20,000.
_LEVELS = 60


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version is valid at a timestamp. Empty and inverted intervals never are."""
    return (col(VALID_FROM) <= timestamp) & (
        isnull(VALID_TO) | (col(VALID_TO) > timestamp)
    )


def versions_as_of(
    history_df: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    timestamps: Sequence[Column],
) -> DataFrame:
    """Return each key's effective version at each of a few timestamps, output as ``as_of``."""
    return (
        history_df.withColumn("as_of", explode(array(*timestamps)))
        .filter(is_valid_at(col("as_of")))
        .groupBy("as_of", *key)
        .agg(F.max(struct(VALID_FROM, *attributes)).alias("version"))
        .select("as_of", *key, "version.*")
    )


def resolve_overlapping_intervals(
    history_df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Materialize non-overlapping ``[since, until)`` intervals, each with its effective version.

    The effective version changes only where a version starts or ends. At a start, the starting
    version takes effect. Only ends with no matching start need a lookup, and a consistent history
    has none.
    """
    versions_df = history_df.filter(is_valid_at(col(VALID_FROM))).select(
        *key, VALID_FROM, VALID_TO, struct(VALID_FROM, *attributes).alias("version")
    )
    boundaries_df = (
        versions_df.withColumn(SINCE, explode(array(VALID_FROM, VALID_TO)))
        .filter(isnotnull(SINCE))
        .groupBy(*key, SINCE)
        .agg(
            F.max(when(col(SINCE) == col(VALID_FROM), col("version"))).alias("version")
        )
    )
    unmatched_ends_df = boundaries_df.filter(isnull("version")).drop("version")
    change_points_df = boundaries_df.filter(isnotnull("version")).unionByName(
        _latest_valid_version_at(unmatched_ends_df, versions_df, key)
    )
    intervals_df = with_next(change_points_df, key, [SINCE], "_next").filter(
        isnotnull("version")
    )
    value_cols = [
        col("version")[name].alias(name) for name in (*attributes, VALID_FROM)
    ]
    return materialize(
        intervals_df.select(*key, SINCE, col("_next")[SINCE].alias(UNTIL), *value_cols)
    )


def to_validity_intervals(
    history_df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Convert a history without overlaps to intervals, dropping empty and inverted ones."""
    bounds = col(VALID_FROM).alias(SINCE), col(VALID_TO).alias(UNTIL)
    return history_df.filter(is_valid_at(col(VALID_FROM))).select(
        *key, *bounds, *attributes, VALID_FROM
    )


def join_as_of(
    events_df: DataFrame, intervals_df: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each event to the values in effect for its key and timestamp.

    Intervals must not overlap; see :func:`resolve_overlapping_intervals`. The join key includes an
    hourly bucket, which spreads a hot key over many tasks and avoids comparing its events with its
    entire history. Each hour with events gets the intervals that start in it and the last one that
    started earlier. Events with a null timestamp match nothing, and are salted to avoid skew.
    """
    value_cols = [
        name for name in intervals_df.columns if name not in (*key, SINCE, UNTIL)
    ]
    sliced_events_df = events_df.withColumn(
        SLICE, utc.time_bucket(time_col, utc.SECONDS_PER_HOUR)
    )
    sliced_intervals_df = intervals_df.select(
        *key,
        utc.time_bucket(SINCE, utc.SECONDS_PER_HOUR).alias(SLICE),
        struct(SINCE, UNTIL, *value_cols).alias("span"),
    )
    last_per_slice_df = sliced_intervals_df.groupBy(*key, SLICE).agg(
        F.max("span").alias("last")
    )
    fill_window = Window.partitionBy(*key).orderBy(SLICE, isnotnull("last"))
    forward_filled_df = (
        sliced_events_df.select(*key, SLICE)
        .distinct()
        .unionByName(last_per_slice_df, allowMissingColumns=True)
        .withColumn("span", last("last", ignorenulls=True).over(fill_window))
        .filter(isnull("last"))
        .drop("last")
    )
    salted_slice = coalesce(SLICE, xxhash64(*events_df.columns, spark_partition_id()))
    left_df = sliced_events_df.withColumn(SLICE, salted_slice).alias("event")
    right_df = sliced_intervals_df.unionByName(forward_filled_df).alias("piece")
    event_time = col(f"event.{time_col}")
    interval = col("piece.span")
    join_conditions = [
        col(f"event.{name}") == col(f"piece.{name}") for name in (*key, SLICE)
    ]
    join_conditions += [
        interval[SINCE] <= event_time,
        interval[UNTIL].isNull() | (event_time < interval[UNTIL]),
    ]
    return left_df.join(right_df, join_conditions, "left").select(
        *(f"event.{name}" for name in events_df.columns),
        *(interval[name].alias(name) for name in value_cols),
    )


def _latest_valid_version_at(
    timestamps_df: DataFrame, versions_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the greatest version valid at each timestamp, without a range join.

    Uses dyadic decomposition: an interval is the union of at most two aligned blocks of each
    power-of-two length, and a timestamp falls in one block of each length. The greatest version is
    computed per block, and each timestamp is equi-joined to the blocks that contain it.
    """
    level = explode(sequence(lit(0), lit(_LEVELS - 1)))

    def get_block_index(micros: Column) -> Column:
        return call_function("shiftright", micros, col("level"))

    end_micros = coalesce(unix_micros(VALID_TO), lit(2 ** (_LEVELS - 1)))
    first_block = get_block_index(unix_micros(VALID_FROM) - 1) + 1
    last_block = get_block_index(end_micros) - 1
    # Keep a block unless it merges with its sibling into a full block at the next level.
    unpaired_blocks = array(
        when(first_block.bitwiseAND(1) == 1, first_block),
        when(last_block.bitwiseAND(1) == 0, last_block),
    )
    latest_per_block_df = (
        salted_join(
            versions_df, timestamps_df.select(*key).distinct(), key, "left_semi"
        )
        .withColumn("level", level)
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(isnotnull("block"))
        .groupBy(*key, "level", "block")
        .agg(F.max("version").alias("version"))
    )
    return (
        timestamps_df.withColumn("level", level)
        .withColumn("block", get_block_index(unix_micros(SINCE)))
        .join(latest_per_block_df, [*key, "level", "block"], "left")
        .groupBy(*key, SINCE)
        .agg(F.max("version").alias("version"))
    )
