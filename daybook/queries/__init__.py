"""Entry points for running every job and report against an archive of deliveries.

A query is a function of ``(spark, sf_dir)``, where ``sf_dir`` is the archive directory. Queries
that write tables use a new scratch directory and return the data read back from it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# The modules whose public functions are queries.
_QUERY_MODULES = (
    "loads",
    "landing",
    "cleaning",
    "history",
    "maintenance",
    "quality",
    "listening",
    "streams",
    "predictions",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
