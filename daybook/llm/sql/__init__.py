"""What the corpus queries must return, in plain DuckDB SQL that shares no logic with the jobs."""

from __future__ import annotations

from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """The statement in ``<name>.sql``, over views named ``documents`` and ``benchmark``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
