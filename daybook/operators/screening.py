"""Prefilter rows before a join to separate out those that cannot match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the bitmap at about a million 64-bit words, regardless of the number of keys.
_BITMAP_BITS = 2**26


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a key in ``lookup_df`` and those that definitely do not.

    The keys are broadcast as a bounded bitmap (a single-hash Bloom filter), so the rows are not
    shuffled. More keys only raise the false positive rate. Key matching is null-safe.
    """
    bit_index = pmod(xxhash64(*key), lit(_BITMAP_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    keys_df = lookup_df.select(
        *(col(name).cast(df.schema[name].dataType) for name in key)
    )
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )
