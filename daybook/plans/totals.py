"""Incrementally maintain totals per event date and content as drops arrive or are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from daybook.columns import SNAPSHOT_DATE, EVENT_DATE
from daybook.feeds import PLAYS
from daybook.functions.totals import WIDE_DECIMAL_TYPE, sum_as_long, sum_as_decimal
from daybook.operators import refine
from daybook.sources.scratch import materialize
from daybook.sources.table import Partition, Table, in_partitions, collect_partitions


class ContentTotals:
    """Content totals by event date, backed by a table of partial aggregates per drop.

    A redelivered drop overwrites its partial aggregates, so previously processed plays never need
    to be rescanned or subtracted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        common_ddl = "event_date date, content_id string, plays long"
        totals_schema = StructType.fromDDL(f"{common_ddl}, total_ms long")
        partial_schema = StructType.fromDDL(
            f"{common_ddl}, total_ms {WIDE_DECIMAL_TYPE}, {SNAPSHOT_DATE} date"
        )
        self.totals = Table(spark, f"{root}/totals", totals_schema, EVENT_DATE)
        self.by_drop = Table(spark, f"{root}/by_drop", partial_schema)

    def refresh(self, raw_df: DataFrame) -> list[Partition]:
        """Update the totals from complete drops and return the rewritten event date partitions.

        Partial aggregates are overwritten last so that, after a failure, the old ones still
        identify the event dates that a retry must recompute.
        """
        drop_partitions = collect_partitions(raw_df)
        new_partials_df = materialize(
            refine.build_daily_events(PLAYS, raw_df)
            .groupBy(SNAPSHOT_DATE, EVENT_DATE, "content_id")
            .agg(
                count("*").alias("plays"), sum_as_decimal("ms_played").alias("total_ms")
            )
        )
        affected_dates = collect_partitions(
            self.by_drop.read(drop_partitions).unionByName(new_partials_df), EVENT_DATE
        )
        other_partials_df = self.by_drop.read(
            set(self.by_drop.partitions()) - set(drop_partitions)
        )
        totals_df = (
            other_partials_df.filter(in_partitions(affected_dates, EVENT_DATE))
            .unionByName(new_partials_df)
            .groupBy(EVENT_DATE, "content_id")
            .agg(
                F.sum("plays").alias("plays"), sum_as_long("total_ms").alias("total_ms")
            )
        )
        self.totals.overwrite(totals_df, affected_dates)
        self.by_drop.overwrite(new_partials_df, drop_partitions)
        return affected_dates
