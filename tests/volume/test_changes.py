from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from daybook.sources.table import Table
from tests.helpers import to_multiset, create_df, june
from tests.workload import measured

TABLE_SCHEMA = "n long, snapshot_date date"
STORED_ROWS = [(n, june(1)) for n in (None, *range(5000))]
CHANGE_ROWS = [(None, june(1), -1), (0, june(1), -1), (-7, june(1), 1)]
EXPECTED_ROWS = [*STORED_ROWS[2:], (-7, june(1))]


@pytest.fixture
def table(large, tmp_path):
    populated_table = Table(
        large, str(tmp_path / "table"), StructType.fromDDL(TABLE_SCHEMA)
    )
    populated_table.overwrite(create_df(large, TABLE_SCHEMA, STORED_ROWS))
    return populated_table


def test_small_changeset_does_not_shuffle_entire_partition(large, table, tmp_path):
    with measured(large, tmp_path) as metrics:
        table.apply(
            create_df(large, "n int, snapshot_date date, _change int", CHANGE_ROWS)
        )

    assert to_multiset(table.read()) == to_multiset(EXPECTED_ROWS)
    assert metrics.shuffled_rows < 100


def test_saturated_bitmap_filter_loses_no_rows(large, table, monkeypatch):
    monkeypatch.setattr("daybook.operators.screening._BITMAP_BITS", 1)
    table.apply(create_df(large, f"{TABLE_SCHEMA}, _change int", CHANGE_ROWS))

    assert to_multiset(table.read()) == to_multiset(EXPECTED_ROWS)
