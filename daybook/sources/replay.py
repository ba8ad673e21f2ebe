"""Replay archived deliveries in their original file layout, without modifying any rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5

from daybook.columns import SNAPSHOT_DATE, SOURCE_FILE
from daybook.sources import files
from daybook.sources.scratch import scratch_folder
from daybook.sources.table import Table


def replay_lines(lines_df: DataFrame, source: str) -> list[str]:
    """Append lines as text files to a landing zone's daily folders and return the days written."""
    spark = lines_df.sparkSession
    staging = f"{scratch_folder(spark, 'lines')}/files"
    lines_df.select("line", SNAPSHOT_DATE).write.partitionBy(SNAPSHOT_DATE).text(
        staging
    )
    folder_by_day = dict(_list_partition_folders(spark, staging))
    for day, folder in folder_by_day.items():
        _move_files(spark, folder, f"{source}/{day}")
    return list(folder_by_day)


def replay_in_batches(df: DataFrame, batch_number: Column, inbox: str) -> Iterator[int]:
    """Deliver rows to ``inbox`` in ``batch_number`` order, one complete folder per iteration."""
    spark = df.sparkSession
    staging = f"{scratch_folder(spark, 'waves')}/files"
    writer = df.withColumn("wave", batch_number).write.partitionBy("wave")
    writer.parquet(staging, compression=files.PARQUET_CODEC)
    folders = {
        int(number): folder
        for number, folder in _list_partition_folders(spark, staging)
    }
    for number in sorted(folders):
        files.move(spark, folders[number], f"{inbox}/wave-{number}")
        yield number


def replay_appends(bronze_df: DataFrame, table: Table) -> None:
    """Write separate data files for each source file, simulating one append per file."""
    staging = f"{scratch_folder(table.spark, 'appends')}/files"
    hashed_df = bronze_df.withColumn("origin", md5(SOURCE_FILE))
    hashed_df.write.partitionBy(SNAPSHOT_DATE, "origin").parquet(staging)
    for day, day_folder in _list_partition_folders(table.spark, staging):
        for source_hash, folder in _list_partition_folders(table.spark, day_folder):
            _move_files(
                table.spark, folder, table.folder(day), prefix=f"{source_hash}-"
            )


def _list_partition_folders(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    names = [name for name in files.list_names(spark, folder) if "=" in name]
    return [(name.partition("=")[2], f"{folder}/{name}") for name in names]


def _move_files(
    spark: SparkSession, folder: str, target: str, prefix: str = ""
) -> None:
    for name in files.list_names(spark, folder):
        files.move(spark, f"{folder}/{name}", f"{target}/{prefix}{name}")
