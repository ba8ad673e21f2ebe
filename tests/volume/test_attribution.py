from __future__ import annotations

from daybook.analytics.listening import with_user_version
from daybook.plans import attribution
from tests.helpers import at, to_multiset, create_df, june

PLAY_SCHEMA = "play_id string, user_id string, content_id string, played_at timestamp, ms_played long"
INTERVAL_SCHEMA = (
    "user_id string, since timestamp, until timestamp, country string, plan_tier string"
)


def test_restate_prunes_play_columns_before_history_join(large, tmp_path, monkeypatch):
    play_rows = [(n, "u1", "c1", at(5), 1, june(1)) for n in "ab"] + [
        ("c", "u1", None, None, 1, None)
    ]
    plays = attribution.AttributedPlays(large, str(tmp_path))
    plays.store(
        create_df(large, f"{PLAY_SCHEMA}, event_date date", play_rows),
        create_df(large, INTERVAL_SCHEMA, []),
    )
    input_schemas = []

    def spy_with_user_version(events_df, intervals_df):
        input_schemas.append(events_df.schema.simpleString())
        return with_user_version(events_df, intervals_df)

    monkeypatch.setattr(attribution, "with_user_version", spy_with_user_version)
    restated_dates = plays.restate(
        create_df(large, INTERVAL_SCHEMA, [("u1", at(0), None, "SE", "basic")])
    )

    assert restated_dates == ["2025-06-01"]
    assert to_multiset(
        plays.read(), "play_id", "country", "original_country"
    ) == to_multiset([("a", "SE", None), ("b", "SE", None), ("c", None, None)])
    assert (
        len(input_schemas) == 1
        and "play_id" not in input_schemas[0]
        and "content_id" not in input_schemas[0]
    )
