"""Test the scans and shuffle counts in the physical plans of the core queries."""

from __future__ import annotations

import re

import pytest

from daybook import USERS
from daybook.operators import refine, scd2, versions
from daybook.queries import cleaning, inputs, listening


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_casting_and_validation_avoid_shuffle_and_prune_provenance(
    large, archives, plan_of
):
    plan = plan_of(cleaning.split_valid_invalid(large, archives["odd"]))

    assert "Exchange" not in plan
    assert "source_file" not in plan


def test_deduplication_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    large, archives, plan_of
):
    _, pre_shuffle_plan = plan_of(inputs.silver_plays(large, archives["odd"])).split(
        "Exchange"
    )

    assert "partial_max" in pre_shuffle_plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(user_id\)", pre_shuffle_plan)


def test_scd2_load_uses_one_join_and_does_not_shuffle_closed_versions(
    large, archives, plan_of
):
    snapshot_df = refine.build_snapshot(
        USERS, inputs.records(large, archives["odd"], USERS)
    )
    history_df = inputs.user_history(large, archives["odd"])
    plan = plan_of(
        scd2.apply_snapshot(
            history_df, snapshot_df, USERS.key, USERS.tracked, "effective_at"
        )
    )
    closed_versions_plan, join_plan = plan.split("SortMergeJoin")

    assert "Exchange" not in closed_versions_plan
    assert join_plan.count("Exchange") == 2


def test_history_repair_shuffles_versions_once_and_hourly_buckets_twice(
    large, archives, plan_of
):
    plan = plan_of(
        versions.repair_history(inputs.user_history(large, archives["odd"]), USERS.key)
    )

    assert plan.count("Exchange") == 3
    assert not re.search(r"Aggregate.*email", plan)


def test_charts_apply_top_n_limit_before_shuffle(large, archives, plan_of):
    plan = plan_of(listening.weekly_country_charts(large, archives["odd"]))

    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
