"""Incremental sessionization of device activity from a stream of raw plays."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit
from pyspark.sql.types import StructType

from daybook.analytics.activity import SESSION_GAP_SECONDS
from daybook.feeds import PLAYS
from daybook.functions import utc
from daybook.operators import refine
from daybook.operators.matching import compute_signed_changes
from daybook.operators.sessions import merge_intervals
from daybook.sources.scratch import materialize
from daybook.sources.table import Table, collect_partitions
from daybook.streaming.consumer import Consumer

_SPAN = "day_span"
_SCHEMA = (
    "device_id string, session_start timestamp, last_start timestamp, records long"
)


class DeviceSessions(Consumer):
    """Sessionizes batches of any size and order. Late plays extend or merge existing sessions.

    Sessions are partitioned by their first and last epoch day, such as ``20350_20351``, so
    partitions can be pruned by name regardless of session length. Only sessions of devices in the
    batch are merged, and a partition is rewritten only if one of its sessions changes.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, f"{root}/checkpoint")
        self.gap_seconds = gap_seconds
        schema = StructType.fromDDL(f"{_SCHEMA}, {_SPAN} string")
        self.sessions = Table(spark, f"{root}/sessions", schema, _SPAN)

    def read(self) -> DataFrame:
        """Read all sessions, including those that may still be extended."""
        return self.sessions.read().drop(_SPAN)

    def consume(self, batch_df: DataFrame, label: str) -> None:
        self.sessions.finish_rewrite()
        plays_df = (
            refine.get_valid_rows(PLAYS, batch_df)
            .filter(isnotnull("played_at") & (col("device_id") != ""))
            .select(
                "device_id",
                col("played_at").alias("session_start"),
                col("played_at").alias("last_start"),
                lit(1).alias("records"),
            )
        )
        incoming_df = materialize(self._merged(plays_df))
        batch_spans = collect_partitions(
            incoming_df.select(_day_span(self.gap_seconds)), _SPAN
        )
        candidates_df = self.sessions.read(
            _find_overlapping_spans(self.sessions.partitions(), batch_spans)
        )
        existing_df = candidates_df.join(
            incoming_df.select("device_id").distinct(), "device_id", "left_semi"
        )
        merged_df = self._merged(
            existing_df.drop(_SPAN).unionByName(incoming_df)
        ).select("*", _day_span(0))
        self.sessions.apply(
            materialize(compute_signed_changes(existing_df, merged_df)), label
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df,
            ["device_id"],
            "session_start",
            "last_start",
            self.gap_seconds,
            ["records"],
        )


def _day_span(margin_seconds: int) -> Column:
    margin_ms = lit(margin_seconds * 1000)
    first_day = utc.time_bucket(
        utc.add_millis("session_start", -margin_ms), utc.SECONDS_PER_DAY
    )
    last_day = utc.time_bucket(
        utc.add_millis("last_start", margin_ms), utc.SECONDS_PER_DAY
    )
    return concat_ws("_", first_day, last_day).alias(_SPAN)


def _find_overlapping_spans(
    stored_spans: list[str], batch_spans: list[str]
) -> Iterator[str]:
    """Yield the stored spans that overlap at least one batch span.

    A span overlaps if more batch spans start on or before its end than end before its start.
    """
    starts, ends = (
        sorted(int(span.split("_")[i]) for span in batch_spans) for i in (0, 1)
    )
    for span in stored_spans:
        start, end = map(int, span.split("_"))
        if bisect_right(starts, end) > bisect_left(ends, start):
            yield span
