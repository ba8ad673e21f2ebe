"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Zstandard compresses IDs and timestamps much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists. Unreachable storage raises rather than returning False."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    return sorted(_iter_names(spark, folder))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any entry in a folder, or None if the folder is empty or missing."""
    return next((f"{folder}/{name}" for name in _iter_names(spark, folder)), None)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (status.getPath().getName() for status in statuses)
