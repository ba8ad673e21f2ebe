"""Helpers for running vectorised Arrow kernels on text in Spark tasks, in size-bounded slices."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources import files
from daybook.sources.scratch import scratch_folder

SLICE_BYTES = 2**20
SLICE_ROWS = 2**12

# Takes one Arrow array per input column and returns one array or list per output column.
Kernel = Callable[..., Sequence]

_supplied: WeakSet[SparkContext] = WeakSet()


def map_rows(
    spark: SparkSession,
    kernel: Kernel,
    schema: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct column computed by ``kernel``, slicing batches by the first column's size."""
    ship_package(spark)
    arrow_schema = parse_arrow_schema(schema)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                yield to_record_batch(kernel(*arrays), arrow_schema).to_struct_array()

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()(*columns)


def flat_map(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to all columns. Unlike in ``map_rows``, it may return any number of rows."""
    ship_package(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def apply(batches):
        for batch in batches:
            for arrays in iter_slices(batch.columns):
                yield to_record_batch(kernel(*arrays), arrow_schema)

    return rows.mapInArrow(apply, schema)


def iter_slices(
    arrays: Sequence[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices whose first column has at most ``limit`` bytes or list elements.

    A row that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(arrays[0].type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(arrays[0]).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = int(
            np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield [array[start:end] for array in arrays]
        start = end


def parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given as Arrow arrays, NumPy arrays or lists."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def ship_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, so executors do not need it installed."""
    context = spark.sparkContext
    if context in _supplied:
        return
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        # Replacement executors fetch the archive later, so it must outlive any scratch scope.
        folder = Context().run(scratch_folder, spark, "code")
        path = f"{folder}/{package.name}-{uuid.uuid4().hex}.zip"
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(path)
    _supplied.add(context)
