from __future__ import annotations

from daybook.feeds import USERS
from daybook.operators import timeline
from daybook.queries import inputs
from tests.helpers import to_multiset


def test_loaded_history_returns_resolved_intervals_without_shuffle(spark, archives):
    user_load = inputs.create_empty_load(spark, USERS)
    user_load.silver.publish(inputs.user_history(spark, archives["odd"]))
    user_load.deliver(inputs.records(spark, archives["odd"], USERS))
    intervals_df = user_load.spans()
    expected = to_multiset(
        timeline.resolve_overlapping_intervals(
            user_load.silver.read(), USERS.key, USERS.tracked
        )
    )

    assert expected and to_multiset(intervals_df) == expected
    assert (
        "Exchange" not in intervals_df._jdf.queryExecution().executedPlan().toString()
    )


def test_unwritten_history_has_no_intervals(spark):
    assert inputs.create_empty_load(spark, USERS).spans().isEmpty()
