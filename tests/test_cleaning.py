from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daybook import PLAYS, USERS, DeclarationError, Rule, required
from daybook.operators import refine
from daybook.operators.cleaning import cast_to_schema, keep_latest, split_valid_invalid
from tests.helpers import to_multiset, make_raw_records, create_df, june, play, rows


def test_cast_selects_only_declared_columns_in_schema_order(spark):
    raw_df = create_df(
        spark,
        "extra string, price string, day string, flag string, size int",
        [
            ("x", "1.50", "2025-06-01", "true", 300),
            ("y", "cheap", "someday", "perhaps", 3),
        ],
    )
    target_schema = StructType.fromDDL(
        "size tinyint, flag boolean, day date, price decimal(5,2)"
    )
    typed_df = cast_to_schema(raw_df, target_schema)

    assert typed_df.schema == target_schema
    assert to_multiset(typed_df) == to_multiset(
        [(None, True, june(1), Decimal("1.50")), (3, None, None, None)]
    )


def test_cast_error_reports_missing_columns(spark):
    with pytest.raises(AnalysisException, match="ms_played"):
        cast_to_schema(create_df(spark, "play_id string", []), PLAYS.schema)


def test_null_condition_is_treated_as_invalid(spark):
    source_df = create_df(spark, "n int", [(0,), (-1,), (None,)])
    valid_df, invalid_df = split_valid_invalid(source_df, col("n") >= 0)

    assert rows(valid_df) == [(0,)]
    assert to_multiset(invalid_df) == to_multiset([(-1,), (None,)])


@pytest.mark.parametrize("cluster_by_key", [False, True])
@pytest.mark.parametrize("direction", [1, -1])
def test_keeps_latest_row_regardless_of_input_order(spark, direction, cluster_by_key):
    latest_rows = [
        ("a", "x", 2),
        ("b", "y", 1),
        ("c", "a", 0),
        (None, "n", None),
        ("", None, None),
    ]
    superseded_rows = [
        ("a", "z", 1),
        ("b", "x", 1),
        ("b", None, 1),
        ("c", "z", None),
        (None, "m", None),
    ]
    records = (latest_rows + superseded_rows + latest_rows)[::direction]
    source_df = create_df(spark, "id string, text string, n int", records)

    assert to_multiset(
        keep_latest(source_df, ["id"], ["n"], cluster_by_key=cluster_by_key)
    ) == to_multiset(latest_rows)


def test_newer_invalid_row_does_not_replace_valid_row(spark):
    newer_invalid_row = play(
        "1", created_at="2025-06-01T11:00:00", ms_played="NaN", user_id=None
    )
    raw_df = create_df(
        spark, PLAYS.raw_schema, make_raw_records(1, play("1"), newer_invalid_row)
    )

    assert rows(refine.build_daily_events(PLAYS, raw_df), "ms_played") == [(60_000,)]
    assert rows(refine.rejected_rows(PLAYS, raw_df), "failed_rules") == [
        ("user_id,ms_played",)
    ]


def test_rule_can_compare_columns(spark):
    ordering_rule = Rule(
        "in_order",
        ("played_at", "created_at"),
        lambda played_at, created_at: played_at <= created_at,
    )
    records = [
        play("1"),
        play("2", played_at="2025-06-02T00:00:00"),
        play("3", played_at=None),
    ]
    raw_df = create_df(spark, PLAYS.raw_schema, make_raw_records(1, *records))
    rejected_df = refine.rejected_rows(replace(PLAYS, rules=(ordering_rule,)), raw_df)

    assert to_multiset(rejected_df, "play_id", "failed_rules") == to_multiset(
        [("2", "in_order"), ("3", "in_order")]
    )


@pytest.mark.parametrize(
    ("feed", "change"),
    [
        (PLAYS, {"key": ("absent",)}),
        (PLAYS, {"key": ()}),
        (PLAYS, {"order": ("absent",)}),
        (PLAYS, {"event_time": "absent"}),
        (PLAYS, {"rules": (required("absent"),)}),
        (PLAYS, {"event_time": "ms_played"}),
        (PLAYS, {"schema": PLAYS.silver_schema}),
        (USERS, {"tracked": ("absent",)}),
        (USERS, {"change_time": ("updated_at",)}),
        (USERS, {"rules": (required("created_at"),)}),
    ],
)
def test_rejects_invalid_feed_declaration(feed, change):
    with pytest.raises(DeclarationError):
        replace(feed, **change)
