"""Helpers for building test DataFrames and comparing results. Test timestamps are naive UTC."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.queries.sql import expected_sql
from daybook.sources.archive import SCHEMAS

EPOCH = datetime(2025, 6, 1)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of June 2025."""
    return EPOCH + timedelta(minutes=minutes)


def june(day: int) -> date:
    return date(2025, 6, day)


def create_arrow_table(schema: StructType, records: Iterable[tuple | dict]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only the given columns."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = strip_timezones(table.select(columns) if columns else table)
    return [tuple(row.values()) for row in selected.to_pylist()]


def to_multiset(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Return rows as an unordered multiset, rounding floats to ten significant digits."""
    records = (
        rows(result, *columns) if isinstance(result, DataFrame | pa.Table) else result
    )
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in records
    )


def run_sql(archive_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over an archive's tables."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def query_plays(archive_dir: str, source: str = "plays"):
    """Query an archive's deduplicated ``plays``, ``silver`` plays or all ``records`` in DuckDB."""
    return run_sql(
        archive_dir, f"WITH {expected_sql('parts/plays')} FROM {source}"
    ).to_pandas()


def play(play_id: str | None, **overrides) -> dict:
    """Build a valid raw play record with optional field overrides."""
    defaults = {
        "play_id": play_id,
        "user_id": "u1",
        "content_id": "c1",
        "device_id": "d1",
        "played_at": "2025-06-01T10:00:00",
        "created_at": "2025-06-01T10:00:00",
        "ms_played": "60000",
    }
    return defaults | overrides


def user(user_id: str | None, **overrides) -> dict:
    """A valid raw user, with any fields changed. The address is made up for the tests."""
    defaults = {
        "user_id": user_id,
        "email": f"{user_id}@mail.example",
        "country": "SE",
        "plan_tier": "basic",
        "created_at": "2025-01-01T00:00:00",
    }
    return defaults | overrides


def make_raw_records(day: int, *records: dict) -> list[dict]:
    """Add snapshot date and source file metadata for the given day in June 2025."""
    return [
        {"snapshot_date": june(day), "source_file": f"{day}.json"} | row
        for row in records
    ]


def write_drop(
    source_dir: Path, day: date | str, *lines: dict | str, name: str = "part.json"
) -> None:
    snapshot_dir = source_dir / str(day)
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    (snapshot_dir / name).write_text(
        "".join(f"{line}\n" for line in serialized), encoding="utf-8"
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """List the Parquet files under a directory. Every write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))
