"""Read archived deliveries from a folder containing one Parquet table per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructType

from daybook.columns import SNAPSHOT_DATE
from daybook.feeds import PLAYS, USERS

_LINES_SCHEMA = StructType().add("line", StringType()).add(SNAPSHOT_DATE, DateType())

SCHEMAS = {
    # Parsed records with string-typed fields, from original deliveries and redeliveries.
    "play_drops": PLAYS.raw_schema,
    "play_redrops": PLAYS.raw_schema,
    "user_drops": USERS.raw_schema,
    "user_redrops": USERS.raw_schema,
    # Unparsed lines from JSON drops.
    "play_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    # User history produced by earlier loads.
    "user_versions": USERS.silver_schema,
}


def read_archive(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from the archive in ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
