"""Load multiple feeds over a date range and reconcile their row counts.

An environment is a root directory containing ``landing``, ``bronze``, ``silver`` and
``quarantine``. A run never reads or writes outside its root. ``location_options`` are passed to
:meth:`Locations.under` to select catalog names and the Bronze table type.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from daybook.columns import CORRUPTED, SNAPSHOT_DATE
from daybook.declaration import Feed
from daybook.plans.loads import Locations, days_between, open_load
from daybook.quality.health import row_counts
from daybook.session import run_concurrently
from daybook.sources.landing import find_missing_days


def get_landing_path(root: str, feed: Feed) -> str:
    """Return the path where the source delivers a feed's daily directories."""
    return f"{root}/landing/{feed.name}"


def run_days(
    spark: SparkSession,
    root: str,
    feeds: Sequence[Feed],
    first: date,
    last: date,
    **location_options,
) -> list[tuple[str, date]]:
    """Load a date range for each feed, running the feeds concurrently.

    Returns the feed name and date of each missing delivery. A missing day changes no table and
    does not block later days.
    """
    if last < first:
        raise ValueError(f"the range ends on {last}, before it begins on {first}")
    days = [first + timedelta(offset) for offset in range((last - first).days + 1)]

    def run_feed(feed: Feed) -> list[tuple[str, date]]:
        landing_path = get_landing_path(root, feed)
        missing_days = find_missing_days(spark, landing_path, days)
        if delivered_days := set(days) - set(missing_days):
            open_load(spark, feed, Locations.under(root, feed, **location_options)).run(
                landing_path, *delivered_days
            )
        return [(feed.name, day) for day in missing_days]

    results = run_concurrently(spark, (partial(run_feed, feed) for feed in feeds))
    return [
        delivery for missing_deliveries in results for delivery in missing_deliveries
    ]


def reconcile_row_counts(
    spark: SparkSession,
    root: str,
    feeds: Sequence[Feed],
    first: date,
    last: date,
    **location_options,
) -> DataFrame:
    """Return row counts by outcome for each loaded feed and day, computed from the stored tables.

    After a complete run, ``bronze_rows = rejected_rows + superseded_rows + kept_rows``.
    """

    def reconcile_feed(feed: Feed) -> DataFrame:
        load = open_load(spark, feed, Locations.under(root, feed, **location_options))
        days = days_between(load.bronze.partitions(), first, last)
        bronze_df = load.bronze.read(days)
        loaded_days_df = spark.range(1).select(
            explode(lit(days).cast("array<date>")).alias(SNAPSHOT_DATE)
        )
        count_dfs = [
            row_counts(feed, bronze_df).drop("rejected_rows"),
            bronze_df.groupBy(SNAPSHOT_DATE).agg(
                count(CORRUPTED).alias("corrupt_rows")
            ),
            load.quarantine.read(days)
            .groupBy(SNAPSHOT_DATE)
            .agg(count("*").alias("rejected_rows")),
        ]
        joined_df = reduce(
            lambda left, right: left.join(right, SNAPSHOT_DATE, "left"),
            count_dfs,
            loaded_days_df,
        )
        return joined_df.fillna(0).select(
            lit(feed.name).alias("feed"),
            SNAPSHOT_DATE,
            col("delivered_rows").alias("bronze_rows"),
            "corrupt_rows",
            "rejected_rows",
            "superseded_rows",
            "kept_rows",
        )

    return reduce(DataFrame.unionByName, map(reconcile_feed, feeds))
