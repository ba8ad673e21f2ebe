"""A narrow, append-only key index that supports batch lookups without shuffling the index."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, struct
from pyspark.sql.types import ArrayType, StructType

from daybook.session import get_shuffle_partitions
from daybook.sources import files
from daybook.sources.catalog import insert_into, to_sql_literal

_FIRST = "first"


@dataclass(frozen=True)
class KeyIndex:
    """An index with the given ``schema``, stored at ``path`` as a Spark table bucketed by ``key``.

    The bucket count is set on first use to ``buckets``, defaulting to the session's shuffle
    partition count, and can be changed with :meth:`compact`. A batch's keys for any one bucket
    must fit in task memory. The highest-numbered marker in ``_generations`` points to the active
    folder. Concurrent writers are not supported.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    buckets: int | None = None

    def add(self, entries: DataFrame) -> None:
        """Append entries, writing one file per bucket."""
        self._insert(entries, *self._current(entries.sparkSession))

    def look_up(self, batch: DataFrame, output_column: str) -> DataFrame:
        """Add an array column of matching index entries to a batch, whose keys must be unique.

        The batch is repartitioned to match the buckets and its keys form the build side of a hash
        join, so the index is neither shuffled nor sorted, regardless of the size of either side.
        """
        join_keys = list(self.key)
        entry_schema = StructType(
            [field for field in self.schema if field.name not in join_keys]
        ).toNullable()
        folder, buckets = self._current(batch.sparkSession)
        with self._registered(batch.sparkSession, folder, buckets) as table_name:
            index_df = batch.sparkSession.table(table_name)
            partitioned_batch = batch.repartition(buckets, *join_keys)
        matches = (
            index_df.join(
                partitioned_batch.select(*join_keys).hint("shuffle_hash"),
                join_keys,
                "left_semi",
            )
            .groupBy(*join_keys)
            .agg(collect_list(struct(*entry_schema.names)).alias(output_column))
        )
        entries_or_empty = coalesce(
            output_column, array().cast(ArrayType(entry_schema))
        )
        return partitioned_batch.join(
            matches.hint("shuffle_hash"), join_keys, "left"
        ).withColumn(output_column, entries_or_empty)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all index entries."""
        folder, _ = self._current(spark)
        return spark.read.schema(self.schema).parquet(folder)

    def compact(self, spark: SparkSession, buckets: int | None = None) -> None:
        """Compact the small files created by appends, optionally changing the bucket count."""
        self.replace(self.read(spark), buckets)

    def replace(self, entries: DataFrame, buckets: int | None = None) -> None:
        """Replace all entries. If the write fails, the previous generation remains active.

        Entries are written to a new folder. The old one is left to the storage retention policy.
        """
        spark = entries.sparkSession
        folder_name = uuid.uuid4().hex
        buckets = buckets or self._current(spark)[1]
        self._insert(
            entries, files.make_folder(spark, f"{self.path}/{folder_name}"), buckets
        )
        self._switch_to(spark, folder_name, buckets)

    def _insert(self, entries: DataFrame, folder: str, buckets: int) -> None:
        with self._registered(entries.sparkSession, folder, buckets) as table_name:
            insert_into(
                table_name,
                entries.select(*self.schema.names).repartition(buckets, *self.key),
            )

    def _current(self, spark: SparkSession) -> tuple[str, int]:
        """Return the active folder and its bucket count, initializing the index on first use.

        A missing folder raises an error so that it is not mistaken for an empty index.
        """
        if not self._generation(spark):
            files.make_folder(spark, f"{self.path}/{_FIRST}")
            self._switch_to(
                spark, _FIRST, self.buckets or get_shuffle_partitions(spark)
            )
        folder_name, buckets = files.read_text(
            spark, f"{self._markers}/{self._generation(spark)}"
        ).split()
        fs, hadoop_path = files.resolve_hadoop_path(spark, f"{self.path}/{folder_name}")
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(
                f"the index {self.path} has lost its folder {folder_name}"
            )
        return fs.makeQualified(hadoop_path).toString(), int(buckets)

    def _switch_to(self, spark: SparkSession, folder_name: str, buckets: int) -> None:
        marker_path = f"{self._markers}/{self._generation(spark) + 1}"
        files.write_note(spark, marker_path, f"{folder_name} {buckets}")

    def _generation(self, spark: SparkSession) -> int:
        return max(
            map(int, filter(str.isdigit, files.list_names(spark, self._markers))),
            default=0,
        )

    @property
    def _markers(self) -> str:
        return f"{self.path}/_generations"

    @contextmanager
    def _registered(
        self, spark: SparkSession, folder: str, buckets: int
    ) -> Iterator[str]:
        """Temporarily register the folder as a table, since bucketing requires catalog metadata."""
        table_name = f"daybook_index_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(f"`{k}`" for k in self.key)
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) INTO {int(buckets)} BUCKETS LOCATION {to_sql_literal(folder)}"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
