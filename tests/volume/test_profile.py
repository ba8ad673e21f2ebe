from __future__ import annotations

from daybook import PLAYS, session
from daybook.quality.profile import profile_columns
from tests.helpers import make_raw_records, create_df, play, rows
from tests.workload import measured


def test_profiling_parallelism_scales_with_value_count(large, tmp_path, monkeypatch):
    large.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(session, "_TASK_ROWS", 500, raising=False)
    play_rows = [
        play(None) | dict.fromkeys(PLAYS.schema.names, str(n)) for n in range(1000)
    ]
    raw_df = create_df(large, PLAYS.raw_schema, make_raw_records(1, *play_rows))

    with measured(large, tmp_path) as metrics:
        actual = rows(profile_columns(PLAYS, raw_df), "row_count", "distinct_values")

    assert actual == [(1000, 1000)] * 8
    assert metrics.most_rows_received < 1000
