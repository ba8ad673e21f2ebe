"""Reference DuckDB SQL that defines each query's expected result over the archive tables.

The statements favour clarity over performance and share no logic with the Spark jobs, so tests
can compare two independent implementations. ``@name`` includes ``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expected_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: expected_sql(f"parts/{match[1]}").strip(), text
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
