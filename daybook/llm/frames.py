"""DataFrame helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, xxhash64

from daybook.sources.scratch import materialize

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def doc_sort_key() -> Column:
    """Return ``doc``, the sort key used to keep the smallest ``doc_id``. Null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc")


def row_key() -> Column:
    """Return ``row``, a hash that distinguishes rows with the same id but different text."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("row")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(rows, "results")
    with_struct = rows.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_results: Callable[[Column], Column]
) -> DataFrame:
    """Left-join each document to its ``findings`` and add the columns derived from them.

    ``findings`` has ``doc``, ``row`` and ``finding``. ``build_results`` takes the array of a
    document's distinct findings, or null if it has none, and returns a struct of new columns.
    """
    temp_col = unique_column_name(docs, "findings")
    grouped = findings.groupBy("doc", "row").agg(collect_set("finding").alias("all"))
    doc_findings = col(temp_col)
    joined = docs.join(
        grouped.select(F.struct("*").alias(temp_col)),
        (doc_sort_key() == doc_findings["doc"]) & (row_key() == doc_findings["row"]),
        "left",
    )
    return with_struct_fields(joined, build_results(doc_findings["all"])).drop(temp_col)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and drop the shuffle files it no longer needs."""
    with shuffles_freed(rows.sparkSession):
        return materialize(rows)
