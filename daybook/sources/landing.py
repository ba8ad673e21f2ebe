"""Read and write the landing zone: JSON Lines per feed and day in ``<source>/<yyyy-MM-dd>/``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from daybook.columns import CORRUPTED, SNAPSHOT_DATE, INGESTED_AT, SOURCE_FILE
from daybook.declaration import Feed, extend_schema
from daybook.functions.json_fields import STRICT_JSON_OPTIONS
from daybook.functions.text import format_as_text
from daybook.session import run_concurrently
from daybook.sources import files
from daybook.sources.table import create_empty_df

_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPTED,
    "lineSep": "\n",
    **STRICT_JSON_OPTIONS,
}
# With these options, an empty overwrite clears a folder without writing a _SUCCESS marker.
_CLEAR_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class MissingDrop(FileNotFoundError):
    """Raised when the source has no landing folder for a requested day."""


def day_name(day: date | str) -> str:
    """Format a day as ``yyyy-MM-dd``, rejecting invalid dates before they are used in a path."""
    return date.fromisoformat(str(day)).isoformat()


def find_missing_days(
    spark: SparkSession, source: str, days: Sequence[date | str]
) -> list:
    """Return the days that have no landing folder. An empty folder counts as delivered."""
    folders = set(files.list_names(spark, source))
    return [day for day in days if day_name(day) not in folders]


def read_drops(
    spark: SparkSession, feed: Feed, source: str, days: Sequence[date | str]
) -> DataFrame:
    """Read daily drops as Bronze rows: declared fields as strings, corrupt records, provenance."""
    if missing := find_missing_days(spark, source, days):
        raise MissingDrop(f"{source} has no folder for {', '.join(map(str, missing))}")
    return _read_bronze_rows(
        spark.read, feed, [f"{source}/{day_name(day)}" for day in days]
    )


def stream_drops(
    spark: SparkSession, feed: Feed, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all drops as Bronze rows, including late-arriving files for earlier days."""
    return _read_bronze_rows(
        create_file_stream_reader(spark, files_per_batch), feed, f"{source}/????-??-??"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age. Spark's default skips those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def with_provenance(df: DataFrame, day: date | str | None = None) -> DataFrame:
    """Add any missing Bronze metadata columns, and set the snapshot date if ``day`` is given.

    The source file defaults to the row's input file, or an empty string if it has none.
    """
    defaults = {
        CORRUPTED: lit(None).cast("string"),
        SOURCE_FILE: input_file_name(),
        INGESTED_AT: current_timestamp(),
    }
    metadata_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    if day is not None:
        metadata_cols[SNAPSHOT_DATE] = lit(day_name(day)).cast("date")
    return df.withColumns(metadata_cols)


def source_folder() -> Column:
    """Return the parent folder name of each row's source file."""
    return substring_index(substring_index(SOURCE_FILE, "/", -2), "/", 1)


def write_drops(df: DataFrame, target: str) -> list[str]:
    """Export typed rows as all-string drops, overwriting each day's folder, and return the days.

    Spark cannot name partition folders by a bare date, so all days are written in one pass to a
    hidden staging folder unique to this export, and their files are then moved into place.
    """
    spark = df.sparkSession
    fields = [field for field in df.schema if field.name != SNAPSHOT_DATE]
    string_cols = [
        format_as_text(col(field.name), field.dataType).alias(field.name)
        for field in fields
    ]
    export_df = df.sortWithinPartitions(SNAPSHOT_DATE).select(
        *string_cols, SNAPSHOT_DATE
    )
    staging = f"{target}/_export-{uuid.uuid4().hex}"
    prefix = f"{SNAPSHOT_DATE}="

    def commit_day(day: str) -> None:
        staged_folder = f"{staging}/{prefix}{day}"
        folder = f"{target}/{day}"
        empty_writer = create_empty_df(spark, export_df.schema).write.partitionBy(
            SNAPSHOT_DATE
        )
        empty_writer.mode("overwrite").options(**_CLEAR_OPTIONS).json(folder)
        for name in files.list_names(spark, staged_folder):
            files.move(spark, f"{staged_folder}/{name}", f"{folder}/{name}")
        files.write_note(spark, f"{folder}/_SUCCESS", "")

    try:
        export_df.write.partitionBy(SNAPSHOT_DATE).json(staging)
        folders = [
            name for name in files.list_names(spark, staging) if name.startswith(prefix)
        ]
        days = [day_name(name.removeprefix(prefix)) for name in folders]
        run_concurrently(spark, (partial(commit_day, day) for day in days))
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging)
        fs.delete(hadoop_path, True)
    return days


def _read_bronze_rows(
    reader: DataFrameReader | DataStreamReader, feed: Feed, path: str | list[str]
) -> DataFrame:
    """Read one row per non-blank line, taking the snapshot date from the file's parent folder.

    The parser can partially populate a malformed record, so its fields are set to null here.
    """
    schema = extend_schema(feed.text_schema, {CORRUPTED: StringType()})
    parsed_df = reader.schema(schema).options(**_READ_OPTIONS).json(path)
    is_well_formed = isnull(CORRUPTED)
    # Spark rejects queries that reference only the corrupt record column, so include a data field.
    has_text = is_well_formed | isnotnull(schema.names[0]) | col(CORRUPTED).rlike(r"\S")
    df = parsed_df.filter(has_text).select(
        *(when(is_well_formed, col(name)).alias(name) for name in feed.schema.names),
        CORRUPTED,
        col("_metadata.file_path").alias(SOURCE_FILE),
    )
    return with_provenance(df).withColumn(
        SNAPSHOT_DATE, source_folder().try_cast("date")
    )
