"""Load a feed's daily deliveries into Bronze, Silver and quarantine.

Bronze stores the data as delivered, and the other two tables are always derived from stored Bronze.
The three writes commit sequentially. Each overwrites its partitions or appends only missing rows,
so a run interrupted at any point is recovered by rerunning the same day.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import EFFECTIVE_AT
from daybook.declaration import DimensionFeed, EventFeed, Feed
from daybook.operators import refine, scd2, timeline, versions
from daybook.plans.merges import merge_into_bronze
from daybook.session import run_concurrently
from daybook.sources import files, landing
from daybook.sources.catalog import CatalogBronze
from daybook.sources.published import PublishedTable
from daybook.sources.table import (
    Table,
    create_empty_df,
    in_partitions,
    collect_partitions,
)

_log = logging.getLogger(__name__)


class CannotRestate(RuntimeError):
    """Raised when restating a history would lose row versions. The history is left unchanged."""


@dataclass(frozen=True)
class Locations:
    """Storage locations of a feed's three tables.

    If ``bronze_namespace`` is set, Bronze is an append-only catalog table under the ``bronze``
    directory, and a redelivered day is appended to its first delivery instead of overwriting it.
    If ``history_name`` is set, a dimension's latest history can be queried by that name in SQL.
    """

    bronze: str
    silver: str
    quarantine: str
    bronze_namespace: str | None = None
    history_name: str | None = None

    @classmethod
    def under(
        cls,
        root: str,
        feed: Feed,
        namespace: str | None = None,
        append_only: bool = False,
    ) -> Locations:
        """Build the standard layout.

        Tables are stored at ``<root>/<layer>/<feed>`` and named ``<namespace>_<layer>.<feed>``.
        """
        if append_only and not namespace:
            raise ValueError(
                "append-only Bronze is a catalog table, and needs a namespace"
            )
        return cls(
            f"{root}/catalog" if append_only else f"{root}/bronze/{feed.name}",
            f"{root}/silver/{feed.name}",
            f"{root}/quarantine/{feed.name}",
            namespace if append_only else None,
            f"{namespace}_silver.{feed.name}" if namespace else None,
        )


@dataclass(frozen=True)
class _DataFrameBronze:
    """Adapts a DataFrame of externally stored raw records to the Bronze read interface."""

    rows: DataFrame
    days: list[str]

    def partitions(self) -> list[str]:
        return self.days

    def read(self, days: Iterable[str]) -> DataFrame:
        return self.rows.filter(in_partitions(days))


BronzeSource = Table | CatalogBronze | _DataFrameBronze


class FeedLoad(ABC):
    """Base class for loading a feed's Bronze, Silver and quarantine tables."""

    def __init__(self, spark: SparkSession, feed: Feed, locations: Locations) -> None:
        self.spark = spark
        self.feed = feed
        self.bronze: Table | CatalogBronze = Table(
            spark, locations.bronze, feed.bronze_schema
        )
        if locations.bronze_namespace:
            self.bronze = CatalogBronze(
                spark, feed, locations.bronze_namespace, locations.bronze
            )
            self.bronze.create()
        self.quarantine = Table(spark, locations.quarantine, feed.quarantine_schema)

    def run(self, landing_path: str, *days: date | str) -> None:
        """Load the files in ``<landing_path>/<day>``. If that path is missing, no table changes.

        Multiple days are loaded in one pass, with the same result as loading each in order.
        """
        if ingested_days := self.land(landing_path, *days):
            self.write_silver(self.bronze, ingested_days)
            self.write_quarantine(self.bronze.read(ingested_days), ingested_days)
            _log.info("%s: loaded %s", self.feed.name, ", ".join(ingested_days))

    def land(self, landing_path: str, *days: date | str) -> list[str]:
        """Ingest the given days into Bronze and return their partition values."""
        partitions = sorted(set(map(landing.day_name, days)))
        df = landing.read_drops(self.spark, self.feed, landing_path, partitions)
        self._store(df, partitions, balance=False)
        return partitions

    def deliver(self, raw: DataFrame) -> None:
        """Load parsed records for any number of complete days, as :meth:`run` does for files."""
        days = collect_partitions(raw)
        self._store(landing.with_provenance(raw), days, balance=True)
        self._rebuild(self.bronze, days)

    def backfill(
        self,
        first: date | str = date.min,
        last: date | str = date.max,
        raw: DataFrame | None = None,
    ) -> list[str]:
        """Rebuild Silver and quarantine for the stored days in a range, and return those days.

        Records are read from Bronze, or from ``raw`` if they are stored externally.
        """
        source = (
            self.bronze
            if raw is None
            else _DataFrameBronze(raw, collect_partitions(raw))
        )
        days = days_between(source.partitions(), first, last)
        self._rebuild(source, days)
        return days

    def write_quarantine(self, raw: DataFrame, days: Iterable[str]) -> None:
        """Overwrite the days' quarantine partitions with the invalid rows in ``raw``.

        Partitions are overwritten even if there are no invalid rows.
        """
        self.quarantine.overwrite(refine.rejected_rows(self.feed, raw), days)

    @abstractmethod
    def write_silver(self, source: BronzeSource, days: Sequence[str]) -> None:
        """Update Silver to reflect the source's current data for the given days."""

    def _store(self, df: DataFrame, days: list[str], balance: bool) -> None:
        if isinstance(self.bronze, CatalogBronze):
            merge_into_bronze(self.bronze, self.feed, df, days)
            self.bronze.add_partitions(days)
        else:
            self.bronze.overwrite(df, days, balance=balance)

    def _rebuild(self, source: BronzeSource, days: Sequence[str]) -> None:
        if days:
            writes = [
                partial(self.write_silver, source, days),
                partial(self.write_quarantine, source.read(days), days),
            ]
            run_concurrently(self.spark, writes)


class EventLoad(FeedLoad):
    """Loads an event feed into Silver, with one row per key and daily delivery.

    Rows are partitioned by arrival date, however late they arrive.
    """

    def __init__(
        self, spark: SparkSession, feed: EventFeed, locations: Locations
    ) -> None:
        super().__init__(spark, feed, locations)
        self.silver = Table(
            spark, locations.silver, feed.silver_schema, codec=files.PARQUET_CODEC
        )

    def write_silver(self, source: BronzeSource, days: Sequence[str]) -> None:
        events_df = refine.build_daily_events(
            self.feed, source.read(days), in_ranges=len(days) > 1
        )
        self.silver.overwrite(events_df, days, balance=False)


@dataclass(frozen=True)
class _VersionLineage:
    """Lineage stored in a table version's label.

    ``days`` were applied to version ``parent``, bringing the history up to day ``through``.
    """

    parent: int | None
    days: list[str]
    through: str

    @property
    def label(self) -> str:
        return f"load {json.dumps(asdict(self))}"


class DimensionLoad(FeedLoad):
    """Loads a dimension feed into Silver as an SCD Type 2 history.

    Each load publishes a table version (edition) that records its parent and the days applied.
    Table versions share closed rows. A redelivered or out-of-order day is not applied on top of
    later days: the load rolls back to the last table version before that day and replays from
    there. This removes rows created by a bad extract, so the history always equals the result of
    loading each day's latest delivery in order.

    Raises :class:`CannotRestate` instead of publishing if a day to replay is no longer stored, or
    if the rollback would cross a table version that was imported or edited manually.
    """

    def __init__(
        self, spark: SparkSession, feed: DimensionFeed, locations: Locations
    ) -> None:
        super().__init__(spark, feed, locations)
        table_name = locations.history_name
        self.silver = PublishedTable(
            spark, locations.silver, feed.silver_schema, table_name
        )

    def write_silver(self, source: BronzeSource, days: Sequence[str]) -> None:
        base_version, required_days = self._way_back(set(days))
        last_applied_day = self._through(base_version)
        available_days = set(source.partitions())
        # Catch up on days that were ingested but never applied. An import has no known last day.
        watermark = last_applied_day or (
            "" if base_version is None else min(required_days)
        )
        pending_days = sorted(
            required_days | {day for day in available_days if day > watermark}
        )

        raw_df = source.read(available_days.intersection(pending_days))
        if fallback_days := required_days - available_days:
            if missing_days := sorted(fallback_days - set(self.bronze.partitions())):
                raise CannotRestate(
                    f"{self.feed.name}: the applied days {missing_days} are not stored"
                )
            raw_df = raw_df.unionByName(
                self.bronze.read(fallback_days), allowMissingColumns=True
            )

        def apply_pending_snapshots(history_df: DataFrame) -> DataFrame:
            scd2_args = (self.feed.key, self.feed.tracked, EFFECTIVE_AT)
            if len(pending_days) == 1:
                return scd2.apply_snapshot(
                    history_df, refine.build_snapshot(self.feed, raw_df), *scd2_args
                )
            return scd2.replay_snapshots(
                history_df, refine.build_daily_snapshots(self.feed, raw_df), *scd2_args
            )

        label = _VersionLineage(base_version, pending_days, pending_days[-1]).label
        if base_version is None or self._step(base_version):
            self.silver.advance(
                base_version, scd2.is_closed(), apply_pending_snapshots, label
            )
        else:
            self.silver.publish(
                apply_pending_snapshots(self._sound(base_version)), label
            )
        _log.info(
            "%s: history updated for %s to %s",
            self.feed.name,
            pending_days[0],
            pending_days[-1],
        )

    def history(self) -> DataFrame:
        """Return the latest history as the next load sees it: repaired, unless a load wrote it."""
        return self._sound(self.silver.newest())

    def spans(self) -> DataFrame:
        """Return the validity intervals of :meth:`history`, for ``timeline.join_as_of``.

        Loads never publish overlapping intervals, so their output is read as is, without a shuffle.
        """
        return timeline.to_validity_intervals(
            self.history(), self.feed.key, self.feed.tracked
        )

    def compact_history(self) -> None:
        """Publish the history without rows that never took effect. Days can still be restated."""
        for table_version in self.silver.editions()[:1]:
            compacted_df = versions.compact(
                self.silver.read(), self.feed.key, self.feed.tracked
            )
            self.silver.publish(
                compacted_df,
                _VersionLineage(table_version, [], self._through(table_version)).label,
            )

    def _way_back(self, days: set[str]) -> tuple[int | None, set[str]]:
        """Return the latest table version built only from earlier days, and all days to replay."""
        table_version = self.silver.newest()
        earliest_day = min(days)
        while self._through(table_version) >= earliest_day:
            if (lineage := self._step(table_version)) is None:
                raise CannotRestate(
                    f"{earliest_day} lies behind edition {table_version}, which no load made"
                )
            table_version = lineage.parent
            days = days | set(lineage.days)
        return table_version, days

    def _through(self, table_version: int | None) -> str:
        """Return the last day applied to a table version.

        A version that was not written by a load inherits the value from its predecessor.
        """
        lineages = (
            self._step(version)
            for version in self.silver.editions()
            if table_version and version <= table_version
        )
        return next((lineage.through for lineage in lineages if lineage), "")

    def _sound(self, table_version: int | None) -> DataFrame:
        if table_version is None:
            return create_empty_df(self.spark, self.feed.silver_schema)
        history_df = self.silver.read_edition(table_version)
        if self._step(table_version):
            return history_df
        return versions.repair_history(history_df, self.feed.key).drop(
            versions.REPAIRED
        )

    def _step(self, table_version: int) -> _VersionLineage | None:
        label_type, _, payload = self.silver.label(table_version).partition(" ")
        return _VersionLineage(**json.loads(payload)) if label_type == "load" else None


def open_load(spark: SparkSession, feed: Feed, locations: Locations) -> FeedLoad:
    """Create the appropriate :class:`FeedLoad` for the feed type."""
    load_cls = DimensionLoad if isinstance(feed, DimensionFeed) else EventLoad
    return load_cls(spark, feed, locations)


def load_day(
    spark: SparkSession,
    feed: Feed,
    landing_path: str,
    day: date | str,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
) -> None:
    """Load the files in ``<landing_path>/<day>`` into Bronze, Silver and quarantine."""
    open_load(spark, feed, Locations(bronze_path, silver_path, quarantine_path)).run(
        landing_path, day
    )


def days_between(days: Iterable[str], first: date | str, last: date | str) -> list[str]:
    """Filter ``days`` to the inclusive range from ``first`` to ``last``."""
    return [
        day for day in days if landing.day_name(first) <= day <= landing.day_name(last)
    ]
