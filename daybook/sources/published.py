"""A versioned table that is replaced atomically once each new version is fully written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from daybook.declaration import extend_schema
from daybook.session import run_concurrently
from daybook.sources import catalog, files
from daybook.sources.table import Table, create_empty_df

TABLE_VERSION = "edition"

_SETTLED_PREFIX = "settled-"


@dataclass(frozen=True)
class PublishedTable:
    """A table whose versions are written to ``edition=N`` folders and committed by a marker file.

    A failed write leaves no marker, so neither readers nor the next writer see its files. Nothing
    is overwritten: a running reader keeps its version, and cleanup of superseded versions is left
    to the store's retention policy. Only one writer at a time is supported.

    Immutable rows can be moved to an ``edition=settled-N`` folder, which later versions reference
    instead of copying. The retention policy must exclude those folders.

    If ``name`` is set, a catalog view of that name points to the latest version for SQL readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    name: str | None = None

    def __post_init__(self) -> None:
        if self.name is not None:
            catalog.validate_table_name(self.name)

    @property
    def storage(self) -> Table:
        """The underlying table of all versions, for jobs that also need superseded ones."""
        schema = extend_schema(self.schema, {TABLE_VERSION: StringType()})
        return Table(self.spark, self.path, schema, TABLE_VERSION)

    def editions(self) -> list[int]:
        """Return the published version numbers, latest first.

        Raises ValueError if the path holds other data but no published version, so that it is
        never mistaken for an empty table.
        """
        versions = sorted(self._numbers_in("_published"), reverse=True)
        if not versions:
            for name in files.list_names(self.spark, self.path):
                if not name.startswith((f"{TABLE_VERSION}=", "_", ".")):
                    raise ValueError(
                        f"{self.path} holds {name} but no published edition"
                    )
        return versions

    def newest(self) -> int | None:
        """Return the latest version number, or None if nothing has been published."""
        return next(iter(self.editions()), None)

    def label(self, version: int) -> str:
        """Return the label that a version was published with."""
        return files.read_text(self.spark, self._marker(version))

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing has been published."""
        latest = self.newest()
        return (
            self.read_edition(latest)
            if latest
            else create_empty_df(self.spark, self.schema)
        )

    def read_edition(self, version: int) -> DataFrame:
        """Read one version. Missing or unreadable files raise instead of reading as empty."""
        return self._read(str(version), *self._shared(version))

    def publish(self, df: DataFrame, label: str = "") -> None:
        """Publish ``df`` as a new version. It may be derived from the current version."""
        version = self._begin()
        self._write(df, str(version))
        self._finish(version, label)

    def advance(
        self,
        base_version: int | None,
        is_immutable: Column,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Publish the base version's immutable rows plus the result of ``transform`` on the rest.

        ``is_immutable`` must never be null and must be the same on every call. Rows it matched in
        an earlier call are not read or written again. Without a ``base_version``, ``transform``
        receives an empty DataFrame.
        """
        if base_version is None:
            self.publish(transform(create_empty_df(self.spark, self.schema)), label)
            return
        version = self._begin()
        base_df = self._read(str(base_version))
        immutable_partition = f"{_SETTLED_PREFIX}{version}"
        writes = [
            partial(
                self._write, transform(base_df.filter(~is_immutable)), str(version)
            ),
            partial(self._write, base_df.filter(is_immutable), immutable_partition),
        ]
        run_concurrently(self.spark, writes)
        manifest = " ".join([*self._shared(base_version), immutable_partition])
        files.write_note(self.spark, f"{self.path}/_shared/{version}", manifest)
        self._finish(version, label)

    def publish_once(self, df: DataFrame, label: str) -> None:
        """Publish unless the latest version has this label, e.g. when a micro-batch is replayed."""
        if self.ends_with(label):
            self._announce(self.newest())
        else:
            self.publish(df, label)

    def ends_with(self, label: str) -> bool:
        """Return whether the latest version has this label."""
        latest = self.newest()
        return latest is not None and self.label(latest) == label

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write the data files of an uncommitted version."""
        df.write.parquet(folder)

    def _begin(self) -> int:
        """Finish any pending rewrite and return a version number that no attempt has used."""
        self.storage.finish_rewrite()
        written = (
            int(name.removeprefix(_SETTLED_PREFIX))
            for name in self.storage.partitions()
        )
        return (
            max([*self.editions(), *self._numbers_in("_shared"), *written], default=0)
            + 1
        )

    def _write(self, df: DataFrame, partition: str) -> None:
        self.write_files(df.select(*self.schema.names), self.storage.folder(partition))

    def _finish(self, version: int, label: str) -> None:
        files.write_note(self.spark, self._marker(version), label)
        self._announce(version)

    def _read(self, *partitions: str) -> DataFrame:
        if self.storage.is_pending(*partitions):
            return self.storage.read(partitions).drop(TABLE_VERSION)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.storage.folder, partitions)
        )

    def _shared(self, version: int) -> list[str]:
        return (
            files.read_text(self.spark, f"{self.path}/_shared/{version}") or ""
        ).split()

    def _numbers_in(self, metadata_folder: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/{metadata_folder}")
        return [int(name) for name in names if name.isdigit()]

    def _announce(self, version: int) -> None:
        if self.name:
            folders = [
                f"{TABLE_VERSION}={value}"
                for value in (version, *self._shared(version))
            ]
            catalog.create_or_replace_view(self.spark, self.name, self.path, folders)

    def _marker(self, version: int) -> str:
        return f"{self.path}/_published/{version}"
