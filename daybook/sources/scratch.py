"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``.

Every folder here is newly made under a random name, and only such folders are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access. It is deleted when the application exits."""
    folder = files.make_folder(
        spark, f"{_shared_root(spark)}/daybook-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Long-running streams require this."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_scratch_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a cache, the copy survives executor loss, and its known size and columnar layout help
    Spark plan downstream steps.
    """
    folder = scratch_folder(df.sparkSession, "step")
    df.write.parquet(f"{folder}/rows", compression=files.PARQUET_CODEC)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files of DataFrames no longer needed. Accepts only ``materialize`` results."""
    for df in materialized_dfs:
        _delete_scratch_folder(df.sparkSession, _folder_by_df.pop(df))


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
