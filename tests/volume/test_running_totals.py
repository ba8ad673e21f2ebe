from __future__ import annotations

from daybook import session
from daybook.operators.sliced import with_running_totals
from tests.helpers import at, to_multiset, create_df
from tests.workload import measured


def test_sort_parallelism_scales_with_row_count(large, tmp_path, monkeypatch):
    large.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(session, "_TASK_ROWS", 200, raising=False)
    events = [(n % 50, at(n), 1) for n in range(4000)]
    source_df = create_df(large, "key int, at timestamp, n long", events)

    with measured(large, tmp_path) as metrics:
        actual = to_multiset(
            with_running_totals(source_df, "at", "n", {"sum": ["key"]})
        )

    assert actual == to_multiset(
        (*event, n // 50 + 1) for n, event in enumerate(events)
    )
    assert metrics.most_rows_received < 1000
