from __future__ import annotations

from daybook import PLAYS
from daybook.operators import refine
from daybook.sources import landing
from tests.helpers import (
    to_multiset,
    make_raw_records,
    create_df,
    june,
    play,
    write_drop,
)
from tests.workload import measured


def test_export_writes_each_row_once_without_shuffle(large, tmp_path):
    play_rows = [
        row for n in range(100) for row in make_raw_records(1 + n % 2, play(str(n)))
    ]
    typed_df = refine.cast_raw_rows(
        PLAYS, create_df(large, PLAYS.raw_schema, play_rows)
    )
    output_dir = tmp_path / "plays"
    write_drop(output_dir, june(1), play("stale"))

    with measured(large, tmp_path) as metrics:
        exported_dates = landing.write_drops(typed_df, str(output_dir))

    exported_df = landing.read_drops(large, PLAYS, str(output_dir), exported_dates)
    assert to_multiset(refine.cast_raw_rows(PLAYS, exported_df)) == to_multiset(
        typed_df
    )
    assert sorted(date_dir.name for date_dir in output_dir.iterdir()) == exported_dates
    assert (metrics.written_rows, metrics.shuffled_rows) == (100, 0)
