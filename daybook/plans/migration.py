"""Additive schema evolution: add new source fields without rewriting existing partitions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daybook.declaration import DeclarationError, Feed
from daybook.plans.loads import Locations, open_load
from daybook.sources.catalog import CatalogBronze
from daybook.sources.published import PublishedTable


def add_fields(
    spark: SparkSession, feed: Feed, locations: Locations, fields: StructType
) -> Feed:
    """Add nullable fields to the Bronze, Silver and quarantine tables and return the updated feed.

    This is a metadata-only change: existing partitions read the new fields as null. Re-adding a
    field is a no-op, and adding it with a different type raises ``DeclarationError``.
    """
    declared_types = {field.name: field.dataType for field in feed.schema}
    if any(
        declared_types.get(field.name, field.dataType) != field.dataType
        for field in fields
    ):
        raise DeclarationError(
            f"feed {feed.name!r} has one of {fields.names} with another type"
        )
    new_fields = [field for field in fields if field.name not in declared_types]
    updated_feed = replace(feed, schema=StructType([*feed.schema, *new_fields]))

    load = open_load(spark, updated_feed, locations)
    for table in (load.silver, load.quarantine, load.bronze):
        match table:
            case CatalogBronze():
                table.add_columns()
            case PublishedTable():
                table.storage.record_schema()
            case _:
                table.record_schema()
    return updated_feed
