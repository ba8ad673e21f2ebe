from __future__ import annotations

from daybook.feeds import PLAYS_WITH_REQUIRED_ID
from daybook.plans.upserts import LatestEvents
from tests.helpers import make_raw_records, create_df, play
from tests.workload import measured


def test_upsert_does_not_reshuffle_batch_for_index_lookup(large, tmp_path):
    play_rows = make_raw_records(1, *map(play, map(str, range(2000))))
    plays = LatestEvents(large, PLAYS_WITH_REQUIRED_ID, str(tmp_path))
    with measured(large, tmp_path) as metrics:
        plays.upsert(create_df(large, PLAYS_WITH_REQUIRED_ID.raw_schema, play_rows))

    assert plays.table.read().count() == len(play_rows)
    assert metrics.shuffled_rows < 4.5 * len(play_rows)
