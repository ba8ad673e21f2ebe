"""Attribute plays to the country and plan in effect, and restate them when the history changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, stack, struct
from pyspark.sql.types import DateType, StringType, StructType

from daybook.analytics.listening import PLAN_AND_COUNTRY, with_user_version
from daybook.columns import CHANGE_TYPE, EVENT_DATE
from daybook.declaration import extend_schema
from daybook.feeds import PLAYS
from daybook.operators.screening import prefilter_by_keys
from daybook.sources.files import PARQUET_CODEC
from daybook.sources.scratch import materialize, scratch_scope
from daybook.sources.table import Partition, Table

_PLAY_COLUMNS = ("play_id", "user_id", "content_id", "played_at", "ms_played")
_AS_OF_JOIN_COLUMNS = ("user_id", "played_at")
_ORIGINAL_COLUMN_MAP = {f"original_{name}": name for name in PLAN_AND_COUNTRY}


class AttributedPlays:
    """A table of plays partitioned by event date. Each play also keeps its original attribution."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        attribute_types = dict.fromkeys(
            [*PLAN_AND_COUNTRY, *_ORIGINAL_COLUMN_MAP], StringType()
        )
        play_schema = StructType([PLAYS.schema[name] for name in _PLAY_COLUMNS])
        schema = extend_schema(play_schema, {EVENT_DATE: DateType(), **attribute_types})
        self.table = Table(spark, path, schema, EVENT_DATE, PARQUET_CODEC)

    def store(self, plays_df: DataFrame, intervals_df: DataFrame) -> None:
        """Attribute plays using user history intervals, overwriting whole event date partitions."""
        with scratch_scope(self.spark):
            attributed_df = with_user_version(
                plays_df.select(*_PLAY_COLUMNS, EVENT_DATE), intervals_df
            )
            original_cols = {
                original: col(name) for original, name in _ORIGINAL_COLUMN_MAP.items()
            }
            self.table.overwrite(attributed_df.withColumns(original_cols))

    def restate(self, intervals_df: DataFrame) -> list[Partition]:
        """Recompute attribution for stored plays, then rewrite and return the changed partitions.

        Only the user, timestamp and attributes of each play are joined to the history. Full rows
        are fetched only for plays whose attribution is stale.
        """
        self.table.finish_rewrite()
        columns = self.table.schema.names
        existing_df = self.table.read()
        attributes = struct(*PLAN_AND_COUNTRY)
        join_key = struct(*_AS_OF_JOIN_COLUMNS, "_old").alias("_claim")
        updated_cols = (
            col("_new")[name] if name in PLAN_AND_COUNTRY else name for name in columns
        )
        delete_and_insert = stack(lit(2), *columns, lit(-1), *updated_cols, lit(1))
        with scratch_scope(self.spark):
            stale_df = materialize(
                with_user_version(
                    existing_df.select(*_AS_OF_JOIN_COLUMNS, attributes.alias("_old")),
                    intervals_df,
                )
                .filter(col("_old") != attributes)
                .select(*_AS_OF_JOIN_COLUMNS, "_old", attributes.alias("_new"))
                .distinct()
            )
            candidates_df, _ = prefilter_by_keys(
                existing_df.withColumn("_old", attributes),
                stale_df,
                _AS_OF_JOIN_COLUMNS,
            )
            changes_df = (
                candidates_df.select(*columns, join_key)
                .join(stale_df.select(join_key, "_new"), "_claim")
                .select(delete_and_insert.alias(*columns, CHANGE_TYPE))
            )
            return self.table.apply(materialize(changes_df))

    def read(self) -> DataFrame:
        """Return all plays, flagged as ``restated`` where attribution differs from the original."""
        df = self.table.read()
        return df.withColumn(
            "restated", array(*PLAN_AND_COUNTRY) != array(*_ORIGINAL_COLUMN_MAP)
        )
