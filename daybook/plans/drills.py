"""Fault-injection loads for testing recovery against real storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error

from daybook.columns import IS_CURRENT
from daybook.declaration import DimensionFeed
from daybook.plans.loads import DimensionLoad, EventLoad, Locations, BronzeSource
from daybook.sources.published import PublishedTable


class InjectedFailure(RuntimeError):
    """Raised when an injected fault aborts a run."""


def run_with_expected_failure(load_fn: Callable[..., object], *args: object) -> None:
    """Call a method of a fault-injection load and check that it raises :class:`InjectedFailure`."""
    try:
        load_fn(*args)
    except InjectedFailure:
        return
    raise RuntimeError("the drill ran to its end")


class FailAfterBronzeLoad(EventLoad):
    """Writes Bronze, then fails before writing Silver or quarantine."""

    def write_silver(self, source: BronzeSource, days: Sequence[str]) -> None:
        raise InjectedFailure("stopped before writing Silver")


class FailAfterSilverLoad(EventLoad):
    """Writes Bronze and Silver, then fails before writing quarantine."""

    def write_quarantine(self, raw: DataFrame, days: Iterable[str]) -> None:
        raise InjectedFailure("stopped before writing the quarantine")


class FailDuringHistoryWriteLoad(DimensionLoad):
    """Writes the current rows of the new history, then fails while writing the rest."""

    def __init__(
        self, spark: SparkSession, feed: DimensionFeed, locations: Locations
    ) -> None:
        super().__init__(spark, feed, locations)
        self.silver = _PartialWriteTable(
            spark, locations.silver, feed.silver_schema, self.silver.name
        )


class _PartialWriteTable(PublishedTable):
    def write_files(self, df: DataFrame, path: str) -> None:
        super().write_files(df.filter(IS_CURRENT), path)
        failing_df = self.spark.range(1).select(
            raise_error("recovery drill").alias(IS_CURRENT)
        )
        remaining_df = df.filter(~col(IS_CURRENT)).unionByName(
            failing_df, allowMissingColumns=True
        )
        try:
            remaining_df.write.mode("append").parquet(path)
        except PySparkException as error:
            raise InjectedFailure(f"stopped while writing {path}") from error
