"""Joins and row expansion that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from daybook.session import get_shuffle_partitions

SALT = "_salt"

# Upper limit on the number of hot keys, and on the number of salt buckets per hot key.
_MAX_SALT_BUCKETS = 1000
_BLOCK_ROWS = 10_000


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[Sequence[str]], share: float
) -> list[list[int]]:
    """For each key, return the ``xxhash64`` of every value found in over ``share`` of the rows.

    Uses a single-pass frequent-items sketch, which may include false positives but returns at most
    ``1 / share`` values. The scan is coalesced to limit the number of sketches to merge.
    """
    spark = rows.sparkSession
    hashes_df = rows.select(
        *(xxhash64(*key).alias(f"key_{n}") for n, key in enumerate(keys))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return list(
        hashes_df.coalesce(num_partitions)
        .freqItems(hashes_df.columns, support=share)
        .first()
    )


@dataclass(frozen=True)
class Salting:
    """Salting plan for ``key``: the hashes of its hot values and the number of salt buckets."""

    key: tuple[str, ...]
    hot: tuple[int, ...]
    ways: int

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> Salting:
        """Build a plan that salts every key with more rows than the average shuffle partition."""
        num_buckets = max(
            2, min(get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS)
        )
        (hot_hashes,) = find_hot_key_hashes(rows, [key], share=1 / num_buckets)
        return cls(tuple(key), tuple(hot_hashes), num_buckets)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows to a lookup table that has few rows per key but may be of any size.

        A hot key's rows are spread over ``ways`` salts, and its lookup rows are replicated to each.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat rows of the lookup")
        salted_df = rows if SALT in rows.columns else self.deal(rows)
        replicated_df = lookup_df.withColumn(SALT, self._each_salt)
        return salted_df.join(replicated_df, [*self.key, SALT], how).drop(SALT)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the salt column. Use this to pre-salt rows that are stored and joined repeatedly.

        The salt includes the partition id so that identical rows are spread as well.
        """
        row_hash = F.hash(*rows.columns, spark_partition_id())
        return rows.withColumn(SALT, pmod(row_hash, self._salts))

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key window aggregates in one shuffle. Hot keys are aggregated per salt bucket."""
        salted_window = Window.partitionBy(*self.key, SALT)
        window_columns = {
            name: aggregate.over(salted_window)
            for name, aggregate in aggregates.items()
        }
        return self.deal(rows).withColumns(window_columns).drop(SALT)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return xxhash64(*self.key).isin(list(self.hot))

    @cached_property
    def _salts(self) -> Column:
        return when(self.is_hot, self.ways).otherwise(1)

    @cached_property
    def _each_salt(self) -> Column:
        return explode(sequence(lit(0), self._salts - 1))


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt the hot keys of ``rows`` and join. ``rows`` is read twice, so materialize it first."""
    return Salting.of(rows, key).join(rows, lookup_df, how)


def preaggregate_hot_keys(
    rows: DataFrame, key: Sequence[str], reduce_by_key: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate hot keys before a repartition that would send each key's rows to one task.

    ``reduce_by_key`` must return one row per key, preserve the columns and accept its own output.
    """
    is_hot = Salting.of(rows, key).is_hot
    return rows.filter(~is_hot).unionByName(reduce_by_key(rows.filter(is_hot)))


def repeat_rows(rows: DataFrame, num_copies: Column, index_column: str) -> DataFrame:
    """Repeat each row, numbering its copies from 0. Large counts are split across tasks."""
    with_count_df = rows.withColumn("_times", num_copies.cast("long")).filter(
        col("_times") > 0
    )
    last_index = col("_times") - 1
    blocks_df = with_count_df.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(_BLOCK_ROWS)))
    ).repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_first")
    copy_indices = sequence(
        "_first", least(col("_first") + _BLOCK_ROWS - 1, last_index)
    )
    return blocks_df.withColumn(index_column, explode(copy_indices)).drop(
        "_times", "_first"
    )
