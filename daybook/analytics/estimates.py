"""Approximate distinct counts and quantiles from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybook.columns import SNAPSHOT_DATE, EVENT_DATE
from daybook.feeds import PLAYS
from daybook.functions import utc
from daybook.operators import refine
from daybook.sources.table import Table, collect_partitions

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_BITS = 15
# KLL sketch size, giving a maximum rank error of about 0.04%.
_KLL_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class ListenerSketches:
    """HyperLogLog sketches of listeners per snapshot and event date, mergeable over any period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "event_date date, sketch binary, records long, snapshot_date date"
        self.table = Table(spark, path, StructType.fromDDL(schema))

    def record(self, raw_df: DataFrame) -> None:
        """Write sketches for complete drops, overwriting the matching snapshot date partitions."""
        # Hash the ids because the sketch ignores empty strings, which are valid ids here.
        sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_BITS)
        sketches = (
            refine.with_event_date(PLAYS, refine.get_valid_rows(PLAYS, raw_df))
            .groupBy(SNAPSHOT_DATE, EVENT_DATE)
            .agg(sketch.alias("sketch"), count("*").alias("records"))
            .filter(isnotnull(EVENT_DATE))
        )
        self.table.overwrite(sketches, collect_partitions(raw_df))

    def listeners(self) -> DataFrame:
        """Return estimated listeners and exact record counts by ``day``, ``week`` and ``all``."""
        period_starts = {
            "day": col(EVENT_DATE),
            "week": utc.start_of_week(EVENT_DATE),
            "all": lit(None).cast("date"),
        }
        periods = map_from_arrays(
            lit(list(period_starts)), array(*period_starts.values())
        )
        return (
            self.table.read()
            .select(
                "sketch", "records", explode(periods).alias("grain", "period_start")
            )
            .groupBy("grain", "period_start")
            .agg(
                hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
                F.sum("records").alias("records"),
            )
        )


def estimate_play_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of play ``duration`` and recording ``delay`` (ms) per snapshot date.

    The sketch stores 64-bit integers losslessly, so every estimate is an observed value.
    """
    measures = silver_df.select(
        SNAPSHOT_DATE,
        col("ms_played").alias("duration"),
        utc.millis_between("played_at", "created_at").alias("delay"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return (
        measures.unpivot(SNAPSHOT_DATE, ["duration", "delay"], "measure", "value")
        .filter(isnotnull("value"))
        .groupBy(SNAPSHOT_DATE, "measure")
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )
