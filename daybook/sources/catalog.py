"""Spark catalog objects: append-only Bronze tables with column comments, and views."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from daybook.columns import CORRUPTED, SNAPSHOT_DATE, INGESTED_AT, SOURCE_FILE
from daybook.declaration import Feed
from daybook.sources import files
from daybook.sources.table import Partition, append_options, in_partitions

# Non-nullable provenance columns, mapped to their catalog comments.
_PROVENANCE_COMMENTS = {
    SOURCE_FILE: "Landing file that held the row",
    INGESTED_AT: "Time of the load that stored the row",
    SNAPSHOT_DATE: "Day of the drop",
}


@dataclass(frozen=True)
class CatalogBronze:
    """An append-only Bronze table registered as ``<namespace>_bronze.<feed>``.

    ``namespace`` identifies the environment and may include a catalog prefix, e.g. ``lake.prod``.
    With a ``location``, the table is external and its files in ``<location>/<feed>`` remain if it
    is dropped. Otherwise, it is a managed table in the warehouse.
    """

    spark: SparkSession
    feed: Feed
    namespace: str
    location: str | None = None

    def __post_init__(self) -> None:
        validate_table_name(self.name)

    @property
    def name(self) -> str:
        """The qualified table name."""
        return f"{self.namespace}_bronze.{self.feed.name}"

    def create(self) -> None:
        """Create the schema and table if they do not exist, and recover existing partitions."""
        schema_location_clause = table_location_clause = ""
        if self.location:
            folder = files.make_folder(self.spark, f"{self.location}/{self.feed.name}")
            schema_location_clause = (
                f"LOCATION {to_sql_literal(folder.rpartition('/')[0])}"
            )
            table_location_clause = f"LOCATION {to_sql_literal(folder)}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace}_bronze "
            f"COMMENT 'Delivered text and where it came from' {schema_location_clause}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_column_definitions(self.feed)}) "
            f"USING parquet PARTITIONED BY ({SNAPSHOT_DATE}) {table_location_clause} "
            f"COMMENT 'Each distinct row of each {self.feed.name} drop. Rows are only ever added.'"
        )
        self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(in_partitions(partitions))

    def append(self, df: DataFrame, *, balance: bool = True) -> None:
        """Append rows, failing on null provenance values since Parquet does not enforce NOT NULL.

        Use ``balance=False`` to avoid a shuffle when the input already yields well-sized files.
        """
        not_null_checks = {
            column: coalesce(column, raise_error(lit(f"{self.name}.{column} is null")))
            for column in _PROVENANCE_COMMENTS
        }
        checked_df = df.withColumns(not_null_checks).select(
            *self.feed.bronze_schema.names
        )
        insert_into(
            self.name,
            checked_df.hint("rebalance", SNAPSHOT_DATE) if balance else checked_df,
        )

    def partitions(self) -> list[Partition]:
        """Return the sorted partition dates, including empty partitions."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(spec.partition("=")[2] for (spec,) in partition_rows)

    def add_partitions(self, days: Iterable[str]) -> None:
        """Register a partition for each day, even if it has no rows."""
        if specs := " ".join(
            f"PARTITION ({SNAPSHOT_DATE} = {to_sql_literal(day)})" for day in days
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def add_columns(self) -> None:
        """Add feed columns that are missing from the table. They are null for existing rows."""
        existing_columns = self.spark.table(self.name).columns
        if missing_columns := [
            name for name in self.feed.schema.names if name not in existing_columns
        ]:
            definitions = _column_definitions(self.feed, missing_columns)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({definitions})")


def insert_into(name: str, df: DataFrame) -> None:
    """Append to a catalog table using SQL, the only form of insert that accepts write options."""
    options = append_options() | {"compression": files.PARQUET_CODEC}
    options_sql = ", ".join(
        f"'{option}' = '{value}'" for option, value in options.items()
    )
    statement = (
        f"INSERT INTO {name} WITH ({options_sql}) BY NAME SELECT * FROM {{rows}}"
    )
    df.sparkSession.sql(statement, rows=df)


def create_or_replace_view(
    spark: SparkSession, name: str, root: str, folders: list[str]
) -> None:
    """Create or atomically update a view over the given Parquet folders under ``root``."""
    pattern = files.make_folder(spark, root) + "/{" + ",".join(folders) + "}"
    query = f"SELECT * FROM parquet.`{pattern.replace('`', '``')}`"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def validate_table_name(name: str) -> None:
    """Require an unquoted ``[catalog.]schema.table`` identifier to prevent SQL injection."""
    if not re.fullmatch(r"\w+(\.\w+){1,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")


def _column_definitions(feed: Feed, columns: list[str] | None = None) -> str:
    comments = {field.name: field.metadata.get("comment", "") for field in feed.schema}
    comments |= {
        CORRUPTED: "Whole text of a line that is not valid JSON",
        **_PROVENANCE_COMMENTS,
    }
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        f"{' NOT NULL' if field.name in _PROVENANCE_COMMENTS else ''}"
        f" COMMENT {to_sql_literal(comments[field.name])}"
        for field in feed.bronze_schema
        if columns is None or field.name in columns
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
