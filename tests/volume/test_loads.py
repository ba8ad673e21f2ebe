from __future__ import annotations

from daybook import PLAYS
from daybook.plans.loads import EventLoad, Locations
from tests.helpers import list_data_files, make_raw_records, create_df, play
from tests.workload import measured

RAW_PLAYS = [
    row
    for day in range(1, 7)
    for row in make_raw_records(day, *map(play, map(str, range(500))))
]


def test_append_only_load_shuffles_once_per_layer(large, tmp_path):
    load = EventLoad(
        large, PLAYS, Locations.under(str(tmp_path), PLAYS, "once", append_only=True)
    )
    with measured(large, tmp_path) as metrics:
        load.deliver(create_df(large, PLAYS.raw_schema, RAW_PLAYS))

    assert load.bronze.read().count() == load.silver.read().count() == len(RAW_PLAYS)
    assert metrics.shuffled_rows < 2.1 * len(RAW_PLAYS)
    assert len(list_data_files(tmp_path / "silver")) <= 6 + 8


def test_duplicate_rows_do_not_cause_task_skew(large, tmp_path):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    load = EventLoad(
        large, PLAYS, Locations.under(str(tmp_path), PLAYS, "hot", append_only=True)
    )
    with measured(large, tmp_path) as metrics:
        load.deliver(
            create_df(large, PLAYS.raw_schema, RAW_PLAYS + RAW_PLAYS[:1] * 3000)
        )

    assert load.bronze.read().count() == len(RAW_PLAYS)
    assert metrics.most_rows_received < 1000
