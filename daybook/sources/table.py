"""A plain Parquet table with one folder per partition and support for idempotent writes.

Only one writer at a time is supported. Partitions are identified by their value as a string, such
as ``2025-10-01``, or by None for the null partition.
"""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.types import DataType, StructType

from daybook.columns import CHANGE_TYPE, SNAPSHOT_DATE
from daybook.declaration import extend_schema
from daybook.operators.screening import prefilter_by_keys
from daybook.session import run_concurrently
from daybook.sources import files

Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PLAIN_NAME_PATTERN = re.compile(r"[\w+-]+")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def collect_partitions(df: DataFrame, column: str = SNAPSHOT_DATE) -> list[Partition]:
    """Collect the sorted, distinct partition values. Intended for low-cardinality date columns."""
    rows = df.select(column).distinct().select(col(column).cast("string")).collect()
    return _sort_partitions(value for (value,) in rows)


def in_partitions(
    partitions: Iterable[Partition],
    column: str = SNAPSHOT_DATE,
    dtype: DataType | str = "date",
) -> Column:
    """Build a predicate that matches ``column`` against the partition values, cast to ``dtype``."""
    values = set(partitions)
    is_listed = col(column).isin(
        [lit(value).cast(dtype) for value in sorted(values - {None})]
    )
    return (
        is_listed | isnull(column) if None in values else is_listed & isnotnull(column)
    )


def append_options() -> dict[str, str]:
    """Return write options that stop an append from committing another job's output.

    By default all appends to a folder share one working directory, so a commit also picks up the
    completed tasks left by a killed application. A unique attempt ID prevents that.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, partitioned by the ``partition`` column of its ``schema``.

    Files are compressed with ``codec``, which defaults to the session's setting.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = SNAPSHOT_DATE
    codec: str | None = None

    def folder(self, partition: Partition) -> str:
        """Return the path of a partition's folder."""
        name = _NULL_PARTITION if partition is None else partition
        if not _PLAIN_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a partition of {self.path}")
        return f"{self.path}/{self.partition}={name}"

    def partitions(self) -> list[Partition]:
        """The table's partitions in order, those that were written empty included."""
        pending = self._note("pending")
        return _sort_partitions(
            self._installed()
            | set(_get_affected_partitions(pending) if pending else ())
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        pending = self._note("pending")
        staged = set(pending["partitions"]) if pending else set()
        appended = set(pending["growing"]) if pending else set()
        existing = self._installed()
        requested = (
            existing | staged | appended if partitions is None else set(partitions)
        )
        folders = sorted(map(self.folder, requested & (existing - staged)))
        df = self._scan(
            [self.path] if folders and len(folders) == len(existing) else folders
        )
        if requested & staged:
            df = df.unionByName(
                self._staged(pending["rows"]).filter(self._is_in(requested))
            )
        if requested & appended:
            df = df.unionByName(self._additions(pending["rows"]).read(requested))
        return df

    def append(self, df: DataFrame, *, balance: bool = True) -> None:
        """Append rows without modifying existing files. See :meth:`overwrite` for ``balance``."""
        self.finish_rewrite()
        output_df = self._balanced(df) if balance else df.select(*self.schema.names)
        writer = output_df.write.mode("append").options(**append_options())
        writer.partitionBy(self.partition).parquet(self.path, compression=self.codec)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        *,
        balance: bool = True,
    ) -> None:
        """Overwrite the partitions in ``df``, and the listed ones even if they receive no rows.

        ``df`` must not be derived from this table, so that an interrupted write can be retried.
        ``balance=False`` avoids a shuffle when ``df`` already produces well-sized files.
        """
        self.finish_rewrite()
        self._replace(self._balanced(df) if balance else df, partitions)

    def apply(self, changes_df: DataFrame, label: str | None = None) -> list[Partition]:
        """Atomically delete rows with a negative ``_change`` and insert those with a positive one.

        Only partitions with deletes are rewritten; the others keep their files. Rows that cannot
        match a delete are copied without a shuffle. ``changes_df`` is read several times, so it
        should be materialized. Returns the partitions that changed.
        """
        deletes_df, inserts_df = (
            changes_df.filter(f"{CHANGE_TYPE} {op} 0") for op in "<>"
        )
        rewrite_partitions = collect_partitions(deletes_df, self.partition)
        df = self.read(rewrite_partitions)
        if rewrite_partitions:
            candidates_df, unchanged_df = prefilter_by_keys(
                df, deletes_df, self.schema.names
            )
            row_struct = struct(*self.schema.names).alias("_row")
            retained_df = candidates_df.select(row_struct).join(
                deletes_df.select(row_struct), "_row", "left_anti"
            )
            rewrite_inserts_df = inserts_df.filter(
                self._is_in(rewrite_partitions)
            ).drop(CHANGE_TYPE)
            df = unchanged_df.union(
                self._balanced(
                    retained_df.select("_row.*").unionByName(rewrite_inserts_df)
                )
            )
        append_df = inserts_df.filter(~self._is_in(rewrite_partitions))
        return self.rewrite(
            df, rewrite_partitions, added=append_df, label=label, balance=False
        )

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows atomically, unless a write with this label has already been committed."""
        self.rewrite(
            create_empty_df(self.spark, self.schema), (), added=df, label=label
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        *,
        added: DataFrame | None = None,
        label: str | None = None,
        balance: bool = True,
    ) -> list[Partition]:
        """Replace partitions with rows derived from them, and return the partitions written.

        Spark overwrites partitions one by one, so a failure midway would lose the input that a
        retry needs. The new rows are therefore fully staged and journaled as pending first. From
        then on :meth:`read` returns them, and the next write completes an interrupted commit. The
        ``added`` rows must belong to other partitions; they are also staged, then moved in
        alongside the existing files.

        A rewrite whose ``label`` has already been used is skipped, which makes micro-batch replays
        idempotent. ``balance=False`` preserves the caller's distribution of rows across files.
        """
        self.finish_rewrite()
        if label and (committed_plan := self._note(f"done/{label}")):
            return _get_affected_partitions(committed_plan)

        rewrite_id = uuid.uuid4().hex
        staging = f"{self._journal}/{rewrite_id}"
        output_df = self._balanced(df) if balance else df
        writer = output_df.select(*self.schema.names).write
        writer.parquet(f"{staging}/rows", compression=files.PARQUET_CODEC)
        requested = set(partitions)
        staged = set(collect_partitions(self._staged(rewrite_id), self.partition))
        if unlisted := (staged - requested) & self._installed():
            raise ValueError(
                f"rows would replace unlisted partitions of {self.path}: {unlisted}"
            )

        staged_appends = self._additions(rewrite_id)
        if added is not None:
            staged_appends.append(added)
        if conflicts := (requested | staged) & set(staged_appends.partitions()):
            raise ValueError(
                f"cannot add to replaced partitions of {self.path}: {conflicts}"
            )

        plan = {
            "label": label or rewrite_id,
            "rows": rewrite_id,
            "partitions": _sort_partitions(requested | staged),
            "growing": staged_appends.partitions(),
        }
        files.write_note(self.spark, f"{self._journal}/pending", json.dumps(plan))
        self.finish_rewrite()
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging)
        fs.delete(hadoop_path, True)
        return _get_affected_partitions(plan)

    def finish_rewrite(self) -> None:
        """Commit the staged rows of a pending rewrite, if any. Every write calls this first."""
        if plan := self._note("pending"):
            if plan["partitions"]:
                self._replace(self._staged(plan["rows"]), plan["partitions"])
            for partition in plan["growing"]:
                staging = self._additions(plan["rows"]).folder(partition)
                for name in files.list_names(self.spark, staging):
                    files.move(
                        self.spark,
                        f"{staging}/{name}",
                        f"{self.folder(partition)}/{name}",
                    )
            done_path = f"{self._journal}/done/{plan['label']}"
            files.move(self.spark, f"{self._journal}/pending", done_path)

    def is_pending(self, *partitions: Partition) -> bool:
        """Return whether a pending rewrite makes any of the partitions unsafe to read directly."""
        plan = self._note("pending")
        return plan is not None and not set(partitions).isdisjoint(
            _get_affected_partitions(plan)
        )

    def record_schema(self) -> None:
        """Persist the schema alongside the data. Only additive schema evolution is supported."""
        version_count = self._schema_versions()
        recorded, declared = (
            {field.name: field.dataType for field in schema}
            for schema in (self.as_recorded().schema, self.schema)
        )
        if type_conflicts := [
            name
            for name in declared
            if recorded.get(name, declared[name]) != declared[name]
        ]:
            raise ValueError(
                f"{self.path} already has {type_conflicts} with another type"
            )
        if not version_count or declared.keys() - recorded.keys():
            merged = extend_schema(
                self.schema, {n: recorded[n] for n in recorded if n not in declared}
            )
            files.write_note(
                self.spark, f"{self.path}/_schemas/{version_count + 1}", merged.json()
            )

    def as_recorded(self) -> Table:
        """Return the table with its latest recorded schema, if any, instead of the declared one."""
        text = files.read_text(
            self.spark, f"{self.path}/_schemas/{self._schema_versions()}"
        )
        return (
            replace(self, schema=StructType.fromJson(json.loads(text)))
            if text
            else self
        )

    def leftovers(self) -> list[str]:
        """List staging folders orphaned by killed writes. They are never read or cleaned up."""
        in_use = ("done", "pending", (self._note("pending") or {}).get("rows"))
        orphaned = [
            name
            for name in files.list_names(self.spark, self._journal)
            if name not in in_use
        ]
        return [f"{self._journal}/{name}" for name in orphaned] + [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name.startswith(("_temporary", ".spark-staging"))
        ]

    @property
    def _journal(self) -> str:
        return f"{self.path}/_rewrites"

    def _note(self, name: str) -> dict | None:
        text = files.read_text(self.spark, f"{self._journal}/{name}")
        return None if text is None else json.loads(text)

    def _schema_versions(self) -> int:
        return sum(
            map(str.isdigit, files.list_names(self.spark, f"{self.path}/_schemas"))
        )

    def _installed(self) -> set[Partition]:
        prefix = f"{self.partition}="
        names = files.list_names(self.spark, self.path)
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return {None if value == _NULL_PARTITION else value for value in values}

    def _staged(self, rewrite_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self._journal}/{rewrite_id}/rows"
        )

    def _additions(self, rewrite_id: str) -> Table:
        return replace(self, path=f"{self._journal}/{rewrite_id}/added")

    def _is_in(self, partitions: Iterable[Partition]) -> Column:
        return in_partitions(
            partitions, self.partition, self.schema[self.partition].dataType
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files; Spark splits large ones across tasks."""
        return df.select(*self.schema.names).hint("rebalance", self.partition)

    def _replace(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite the partitions in ``df``, then truncate listed ones that received no rows.

        Dynamic overwrite skips partitions with no new rows, so a surviving old file identifies one.
        """
        folders = map(self.folder, partitions)
        old_files = {
            folder: files.find_any_entry(self.spark, folder) for folder in folders
        }
        writer = df.select(*self.schema.names).write.partitionBy(self.partition)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, compression=self.codec)

        def received_no_rows(folder: str) -> bool:
            if old_files[folder] is None:
                return files.find_any_entry(self.spark, folder) is None
            return files.exists(self.spark, old_files[folder])

        def write_empty_partition(folder: str) -> None:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition)
            empty_df.write.mode("overwrite").parquet(folder)

        skipped = filter(received_no_rows, old_files)
        run_concurrently(
            self.spark, (partial(write_empty_partition, folder) for folder in skipped)
        )


def _get_affected_partitions(plan: dict) -> list[Partition]:
    return _sort_partitions({*plan["partitions"], *plan["growing"]})


def _sort_partitions(partitions: Iterable[Partition]) -> list[Partition]:
    return sorted(partitions, key=lambda partition: partition or "")
