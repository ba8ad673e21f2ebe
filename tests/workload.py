"""Collect Spark task read, shuffle and write metrics for a code block from a dedicated event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    most_rows_received: int = 0


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def measured(spark: SparkSession, base_dir: Path) -> Iterator[WorkloadMetrics]:
    """Yield task metrics for the enclosed block. They are populated only after the block exits."""
    log_dir = base_dir / "event-log"
    sc = spark._jsc.sc()
    metrics = WorkloadMetrics()
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        sc.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "tasks").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.written_rows += task_metrics["Output Metrics"]["Records Written"]
            shuffle_read_rows = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_received = max(
                metrics.most_rows_received, shuffle_read_rows
            )
