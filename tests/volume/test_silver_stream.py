from __future__ import annotations

from daybook import PLAYS
from daybook.streaming.ingest import SilverEvents
from tests.helpers import to_multiset, make_raw_records, create_df, play
from tests.workload import measured


def test_new_keys_skip_deduplication_against_existing_rows(large, tmp_path):
    stream = SilverEvents(large, PLAYS, str(tmp_path))
    stream.consume(
        create_df(large, PLAYS.raw_schema, make_raw_records(1, play(None), play("a"))),
        "first",
    )
    conflicting_rows = make_raw_records(
        1, play(None, ms_played="70000"), play("a", ms_played="5")
    )
    new_rows = make_raw_records(2, *map(play, map(str, range(2000))))

    with measured(large, tmp_path) as metrics:
        stream.consume(
            create_df(large, PLAYS.raw_schema, conflicting_rows + new_rows), "second"
        )

    first_day_df = stream.silver.read(["2025-06-01"])
    assert to_multiset(first_day_df, "play_id", "ms_played") == to_multiset(
        [(None, 70000), ("a", 60000)]
    )
    assert stream.silver.read(["2025-06-02"]).count() == len(new_rows)
    assert max(metrics.shuffled_rows, metrics.written_rows) < 2.1 * len(new_rows)
