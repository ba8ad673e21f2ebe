from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import write_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose session time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("daybook-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty archive directories, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    sample_dirs = {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
        for scale in ("sf0.001", "sf0.01")
    }
    return {
        **sample_dirs,
        "odd": write_edge_case_archive(tmp_path_factory.mktemp("odd")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }
