"""SparkSession setup, shuffle sizing and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_PARALLEL_JOBS = 8
_TASK_ROWS = 500_000


def build_session(app_name: str = "daybook") -> SparkSession:
    """Build the CLI's session. Master, memory and storage settings come from ``spark-submit``.

    The Spark UI is disabled. Results do not depend on these settings, so any session can be used.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Estimate a partition count that limits rows per task, never below the session setting."""
    return max(
        get_shuffle_partitions(spark), math.ceil(rows / (rows_per_task or _TASK_ROWS))
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a job fails, its error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
