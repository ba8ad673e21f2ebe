"""Compact the small files created by appends."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    spark_partition_id,
)

from daybook.sources.table import Partition, Table

TARGET_BYTES = 128 * 2**20


def file_counts(table: Table) -> DataFrame:
    """Count the data ``files`` and total ``bytes`` per partition, without opening any file."""
    if not table.partitions():
        files_df = table.read().withColumn("length", lit(0))
    else:
        files_df = table.spark.read.format("binaryFile").load(table.path)
    partition_col = col(table.partition).cast(table.schema[table.partition].dataType)
    return files_df.groupBy(partition_col.alias(table.partition)).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> list[Partition]:
    """Rewrite and return the partitions whose average file size is under half the target.

    All of them are rewritten in one job, with one task per output file. Rows are unchanged, and an
    interruption neither loses nor duplicates any.
    """
    table.finish_rewrite()
    fragmented_df = file_counts(table).filter(
        (col("files") > 1) & (col("bytes") * 2 < col("files") * target_bytes)
    )
    partition_value = col(table.partition).cast("string")
    target_file_counts = {
        partition: max(1, math.ceil(size_bytes / target_bytes))
        for partition, size_bytes in fragmented_df.select(
            partition_value, "bytes"
        ).collect()
    }
    if not target_file_counts:
        return []

    def lookup_by_partition(values: Iterable[int]) -> Column:
        entries = (
            lit(item)
            for key, value in zip(target_file_counts, values)
            for item in (key or "", value)
        )
        return create_map(*entries)[coalesce(partition_value, lit(""))]

    df = table.read(target_file_counts)
    hash_bucket = pmod(
        F.hash(*df.columns, spark_partition_id()),
        lookup_by_partition(target_file_counts.values()),
    )
    file_id = (
        lookup_by_partition(accumulate(target_file_counts.values(), initial=0))
        + hash_bucket
    )
    repartitioned_df = df.withColumn("_file", file_id).repartitionById(
        sum(target_file_counts.values()), "_file"
    )
    return table.rewrite(repartitioned_df, target_file_counts, balance=False)
