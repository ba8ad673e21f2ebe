"""Type casting, validation and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import DataType, StringType, StructType

from daybook.functions.text import parse_text


def cast_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in order, followed by the ``keep`` columns unchanged.

    Values that cannot be cast become null. Missing columns raise ``AnalysisException``.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    missing = [name for name in (*schema.names, *keep) if name not in dtypes]
    if missing:
        raise AnalysisException(
            f"the input lacks the declared columns {missing}: {list(dtypes)}"
        )
    context = df.sparkSession.sparkContext
    casts = (
        _build_cast(context, field.name, dtypes[field.name], field.dataType)
        for field in schema
    )
    return df.select(*casts, *keep)


@lru_cache(maxsize=1024)
def _build_cast(
    context: SparkContext, name: str, source: DataType, target: DataType
) -> Column:
    """Build a cast expression, cached per SparkContext because it takes many JVM calls."""
    value = col(f"`{name}`")
    if isinstance(source, StringType):
        return parse_text(value, target).alias(name)
    return value.try_cast(target).alias(name)


def split_valid_invalid(df: DataFrame, is_valid: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. A null condition counts as invalid."""
    condition = is_valid.eqNullSafe(True)
    return df.filter(condition), df.filter(~condition)


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    cluster_by_key: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest row by ``order_by``, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on row order. Null keys are
    grouped like any other. Columns in ``combine`` are excluded from ranking and aggregated per key.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    Grouping by a hash of the key first avoids most string comparisons in the sort.
    ``cluster_by_key`` omits the hash, so a downstream join or window on the key needs no shuffle.
    """
    combine = combine or {}
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key
    ]
    latest = F.max(struct(*(name for name in sort_cols if name not in combine)))
    group_cols = key if cluster_by_key else [xxhash64(*key), *key]
    aggregated = df.groupBy(*group_cols).agg(
        latest.alias("_winner"),
        *(agg_fn(name).alias(name) for name, agg_fn in combine.items()),
    )
    return aggregated.select(*key, "_winner.*", *combine).select(*df.columns)
