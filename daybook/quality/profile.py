"""Profile raw columns and JSON lines, including values that casting would silently set to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from daybook.columns import CORRUPTED, SNAPSHOT_DATE
from daybook.declaration import Feed
from daybook.functions.json_fields import field_types
from daybook.functions.text import parse_text
from daybook.operators.skew import find_hot_key_hashes, preaggregate_hot_keys
from daybook.session import estimate_shuffle_partitions


def profile_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Compute null, empty, unparseable and distinct counts and max length per drop and column.

    Values are aggregated first so that each distinct string is parsed once. They are repartitioned
    before aggregation, with a partition count that scales with the input, to limit per-task memory.
    """
    group_cols = [SNAPSHOT_DATE, "column_name", "text"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(F.sum("count").alias("count"))

    unpivoted_df = raw_df.unpivot(
        SNAPSHOT_DATE, feed.schema.names, "column_name", "text"
    )
    preaggregated_df = preaggregate_hot_keys(
        unpivoted_df.withColumn("count", lit(1)), group_cols, sum_counts
    )
    num_partitions = estimate_shuffle_partitions(
        raw_df.sparkSession, raw_df.count() * len(feed.schema)
    )
    text = col("text")
    is_unparseable = lit(False)
    for field in feed.schema:
        if not isinstance(field.dataType, StringType):
            parse_failed = text.isNotNull() & parse_text(text, field.dataType).isNull()
            is_unparseable |= (col("column_name") == field.name) & parse_failed
    conditions = {
        "null_values": text.isNull(),
        "empty_values": text == "",
        "unreadable_values": is_unparseable,
    }
    return (
        sum_counts(preaggregated_df.repartition(num_partitions, *group_cols))
        .groupBy(SNAPSHOT_DATE, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
        )
    )


def detect_schema_drift(feed: Feed, lines_df: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types in ``line`` per drop, with first-seen dates."""
    return (
        lines_df.select(SNAPSHOT_DATE, inline(field_types(col("line"))))
        .groupBy(SNAPSHOT_DATE, "field_name", "json_type")
        .agg(count("*").alias("line_count"))
        .withColumn("declared", col("field_name").isin(feed.schema.names))
        .withColumn(
            "first_seen",
            F.min(SNAPSHOT_DATE).over(Window.partitionBy("field_name", "json_type")),
        )
    )


def count_malformed_lines(bronze_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct malformed JSON line per drop."""
    return (
        bronze_df.filter(isnotnull(CORRUPTED))
        .groupBy(SNAPSHOT_DATE, col(CORRUPTED).alias("corrupted"))
        .agg(count("*").alias("copies"))
    )


def find_frequent_values(
    raw_df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values, including null, with a frequency of at least ``min_support``.

    ``min_support`` is a fraction of all rows. A frequent-items sketch selects a bounded number of
    candidates per column, and a second scan counts only those. This gives exact counts without
    shuffling the long tail.
    """
    candidate_hashes = find_hot_key_hashes(
        raw_df, [[name] for name in columns], min_support / 2
    )
    total_rows = raw_df.count()
    candidate_structs = [
        when(
            xxhash64(name).isin(hot_hashes),
            struct(lit(name).alias("column_name"), col(name).alias("key_value")),
        )
        for name, hot_hashes in zip(columns, candidate_hashes)
    ]
    return (
        raw_df.select(inline(array(*candidate_structs)))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(total_rows).cast("long"))
        .filter(col("estimated_rows") / col("total_rows") >= min_support)
    )
