"""Copy a deterministic sample of users, with all their rows, to another environment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from daybook.columns import SNAPSHOT_DATE
from daybook.session import run_concurrently
from daybook.sources.published import PublishedTable
from daybook.sources.table import Table

_HASH_BUCKETS = 2**53


def is_sampled(user_id: Column | str, rate: float, salt: str) -> Column:
    """Return whether a user ID is in the sample, based on a salted hash of the ID.

    For a given salt, the sample at a higher rate is a superset of the sample at a lower rate.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    bucket = pmod(xxhash64(lit(salt), user_id), lit(_HASH_BUCKETS))
    return isnotnull(user_id) & (bucket < int(rate * _HASH_BUCKETS))


def copy_user_sample(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    rate: float,
    salt: str,
) -> dict[str, DataFrame]:
    """Write the sampled users' rows from each table to ``<root>/<name>`` and return the copies.

    Applying the same filter to every table preserves referential integrity without a join.
    """

    def copy_table(name: str, df: DataFrame) -> DataFrame:
        sampled_df = df.filter(is_sampled("user_id", rate, salt))
        if SNAPSHOT_DATE in df.columns:
            partitioned_table = Table(spark, f"{root}/{name}", df.schema)
            partitioned_table.overwrite(sampled_df, partitioned_table.partitions())
            return partitioned_table.read()
        published_table = PublishedTable(spark, f"{root}/{name}", df.schema)
        published_table.publish(sampled_df)
        return published_table.read()

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, (partial(copy_table, *item) for item in tables.items())
            ),
        )
    )
