from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from daybook import (
    PLAYS,
    USERS,
    CannotRestate,
    DimensionFeed,
    Locations,
    MissingDrop,
    at_least,
    open_load,
    required,
)
from daybook.plans import drills, erasure, migration
from daybook.plans.gate import QualityGate
from tests.helpers import (
    to_multiset,
    list_data_files,
    make_raw_records,
    create_df,
    june,
    play,
    rows,
    user,
    write_drop,
)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def locations(tmp_path):
    return Locations(
        *((tmp_path / layer).as_uri() for layer in ("bronze", "silver", "rejects"))
    )


def make_plan_change(plan: str, day: int) -> dict:
    return user("1", plan_tier=plan, updated_at=f"{june(day)}T09:00:00")


def read_plan_history(load) -> list[str]:
    return [
        plan for _, plan in sorted(rows(load.silver.read(), "valid_from", "plan_tier"))
    ]


def test_load_ingests_all_rows_then_deduplicates_and_quarantines(
    spark, source, locations
):
    correction = play("1", created_at="2025-06-01T15:00:00", ms_played="45000")
    # The corrupt line is synthetic test data.
    invalid_records = [
        play("2", ms_played="-3"),
        play("3", ms_played="NaN"),
        "broken line",
    ]
    write_drop(source, june(2), play("1"), correction, *invalid_records)
    load = open_load(spark, PLAYS, locations)
    for _ in range(2):
        load.run(str(source), june(2))

    assert load.bronze.read().count() == 5
    silver_rows = rows(
        load.silver.read(), "play_id", "ms_played", "event_date", "snapshot_date"
    )
    assert silver_rows == [("1", 45_000, june(1), june(2))]
    assert to_multiset(
        load.quarantine.read(), "play_id", "ms_played", "failed_rules"
    ) == to_multiset(
        [
            ("2", -3, "ms_played"),
            ("3", None, "ms_played"),
            (None, None, "user_id,ms_played"),
        ]
    )


def test_corrected_drop_removes_stale_rows_even_when_empty(spark, source, locations):
    load = open_load(spark, PLAYS, locations)

    def load_and_count_rows(day: int, *lines) -> list[int]:
        write_drop(source, june(day), *lines)
        load.run(str(source), june(day))
        return [
            table.read().count()
            for table in (load.bronze, load.silver, load.quarantine)
        ]

    assert load_and_count_rows(1, play("1"), play("2", user_id=None)) == [2, 1, 1]
    assert load_and_count_rows(2, play("1"), play("2", user_id=None)) == [4, 2, 2]
    assert load_and_count_rows(2, play("1"), play("2")) == [4, 3, 1]
    assert load_and_count_rows(2) == [2, 1, 1]


def test_missing_drop_raises_without_writing_tables(spark, source, locations, tmp_path):
    with pytest.raises(MissingDrop):
        open_load(spark, PLAYS, locations).run(str(source), june(1))
    assert not list(tmp_path.iterdir())


def test_backfill_applies_new_rules_only_within_date_range(spark, source, locations):
    for day in (1, 2, 3):
        write_drop(source, june(day), play("1"))
        open_load(spark, PLAYS, locations).run(str(source), june(day))
    strict_load = open_load(
        spark, replace(PLAYS, rules=(at_least("ms_played", 10**6),)), locations
    )

    assert strict_load.backfill(june(2), june(9)) == ["2025-06-02", "2025-06-03"]
    assert rows(strict_load.silver.read(), "snapshot_date") == [(june(1),)]
    assert strict_load.quarantine.read().count() == 2


def test_failed_event_load_preserves_earlier_partitions(
    spark, source, locations, tmp_path
):
    for day in (1, 2):
        write_drop(source, june(day), play("1"), play("2", user_id=None))
    load = open_load(spark, PLAYS, locations)
    load.run(str(source), june(1))
    first_day_files = list_data_files(tmp_path)

    failure_cases = {
        drills.FailAfterBronzeLoad: [4, 1, 1],
        drills.FailAfterSilverLoad: [4, 2, 1],
    }
    for load_cls, counts in failure_cases.items():
        with pytest.raises(drills.InjectedFailure):
            load_cls(spark, PLAYS, locations).run(str(source), june(2))
        assert [
            t.read().count() for t in (load.bronze, load.silver, load.quarantine)
        ] == counts
    load.run(str(source), june(2))

    assert load.quarantine.read().count() == 2
    assert first_day_files < list_data_files(tmp_path)


def test_extracts_build_history_including_previously_rejected_users(
    spark, source, locations
):
    write_drop(source, june(1), user("1"), user("1"), user("2", email=None), user("3"))
    write_drop(source, june(2), make_plan_change("plus", 2), user("2"))
    load = open_load(spark, USERS, locations)
    for day in (1, 2, 2):
        load.run(str(source), june(day))

    assert to_multiset(
        load.silver.read(), "user_id", "plan_tier", "valid_to", "is_current"
    ) == to_multiset(
        [
            ("1", "basic", datetime(2025, 6, 2, 9), False),
            ("1", "plus", None, True),
            ("2", "basic", None, True),
            ("3", "basic", None, True),
        ]
    )
    assert rows(load.quarantine.read(), "user_id", "failed_rules") == [("2", "email")]


def test_late_or_corrected_extract_restates_history(spark, source, locations):
    load = open_load(spark, USERS, locations)

    def load_and_read_plans(day: int, record: dict) -> list[str]:
        write_drop(source, june(day), record)
        load.run(str(source), june(day))
        return read_plan_history(load)

    assert load_and_read_plans(2, make_plan_change("basic", 2)) == ["basic"]
    assert load_and_read_plans(4, make_plan_change("family", 4)) == ["basic", "family"]
    assert load_and_read_plans(3, make_plan_change("wrong", 3)) == [
        "basic",
        "wrong",
        "family",
    ]
    assert load_and_read_plans(5, make_plan_change("plus", 5)) == [
        "basic",
        "wrong",
        "family",
        "plus",
    ]
    assert load_and_read_plans(3, make_plan_change("basic", 2)) == [
        "basic",
        "family",
        "plus",
    ]
    assert load_and_read_plans(5, make_plan_change("plus", 5)) == [
        "basic",
        "family",
        "plus",
    ]
    assert load_and_read_plans(1, make_plan_change("student", 1)) == [
        "student",
        "basic",
        "family",
        "plus",
    ]


def test_custom_dimension_supports_typed_composite_key(spark, source, locations):
    prices_feed = DimensionFeed(
        name="prices",
        schema=StructType.fromDDL(
            "shop int, sku long, action string, version int, at timestamp"
        ),
        key=("shop", "sku"),
        rules=(required("shop"), required("sku"), required("at")),
        tracked=("action",),
        change_time=("at",),
    )
    base_record = {"shop": 1, "sku": 7, "version": 1, "at": "2025-06-01"}
    write_drop(source, june(1), base_record, base_record | {"shop": 2})
    write_drop(
        source, june(2), base_record | {"sku": "007", "action": "sale", "version": 2}
    )
    load = open_load(spark, prices_feed, locations)
    expected = [(1, None, 1, False), (1, "sale", 2, True), (2, None, 1, True)]

    for runs in ([[june(1)], [june(2)]], [[june(1), june(2)]]):
        for days in runs:
            load.run(str(source), *days)
        assert to_multiset(
            load.silver.read(), "shop", "action", "version", "is_current"
        ) == to_multiset(expected)


def test_load_extends_imported_history(spark, source, locations):
    load = open_load(spark, USERS, locations)
    timestamps = {
        "created_at": datetime(2020, 1, 1),
        "valid_from": datetime(2020, 1, 1),
    }
    load.silver.publish(
        create_df(
            spark, USERS.silver_schema, [user("1", is_current=True, **timestamps)]
        )
    )
    for plan in ("wrong", "plus"):
        write_drop(source, june(1), make_plan_change(plan, 1))
        load.run(str(source), june(1))

    assert read_plan_history(load) == ["basic", "plus"]


def test_load_raises_when_existing_history_has_no_published_edition(
    spark, source, locations
):
    create_df(spark, USERS.silver_schema, []).write.parquet(locations.silver)
    write_drop(source, june(1), user("1"))

    with pytest.raises(ValueError, match="no published edition"):
        open_load(spark, USERS, locations).run(str(source), june(1))


def test_partial_history_write_is_ignored_by_readers_and_rerun(
    spark, source, locations, tmp_path
):
    write_drop(source, june(1), user("1"))
    write_drop(source, june(2), make_plan_change("plus", 2))
    load = open_load(spark, USERS, locations)
    load.run(str(source), june(1))

    with pytest.raises(drills.InjectedFailure):
        drills.FailDuringHistoryWriteLoad(spark, USERS, locations).run(
            str(source), june(2)
        )
    assert list_data_files(tmp_path / "silver" / "edition=2")
    assert read_plan_history(load) == ["basic"]

    load.run(str(source), june(2))
    assert read_plan_history(load) == ["basic", "plus"]


@pytest.fixture
def extract(spark):
    return lambda day, plan: create_df(
        spark, USERS.raw_schema, make_raw_records(day, make_plan_change(plan, day))
    )


@pytest.fixture
def three_days(spark, locations, extract):
    load = open_load(spark, USERS, locations)
    for day, plan in enumerate(("basic", "wrong", "family"), start=1):
        load.deliver(extract(day, plan))
    return load


def test_restatement_raises_when_bronze_partitions_are_missing(
    spark, locations, extract
):
    load = open_load(spark, USERS, locations)
    load.backfill(
        raw=extract(1, "basic").union(extract(2, "wrong")).union(extract(3, "family"))
    )

    with pytest.raises(CannotRestate, match="2025-06-01.*2025-06-03"):
        load.deliver(extract(2, "plus"))
    assert read_plan_history(load) == ["basic", "wrong", "family"]


def test_single_day_backfill_replays_later_days_from_bronze(three_days, extract):
    three_days.backfill(raw=extract(2, "plus"))

    assert read_plan_history(three_days) == ["basic", "plus", "family"]


def test_compacted_history_can_be_restated(three_days, extract):
    three_days.compact_history()
    three_days.deliver(extract(2, "plus"))

    assert read_plan_history(three_days) == ["basic", "plus", "family"]


def test_rejects_restatement_predating_manually_published_edition(three_days, extract):
    three_days.silver.publish(three_days.silver.read())

    with pytest.raises(CannotRestate, match="no load made"):
        three_days.deliver(extract(2, "plus"))
    three_days.deliver(extract(4, "student"))
    assert read_plan_history(three_days) == ["basic", "wrong", "family", "student"]


def test_catalog_history_exposes_only_complete_editions_across_sessions(
    spark, locations, extract
):
    catalog_locations = replace(
        locations, history_name=f"test_{uuid.uuid4().hex}.users"
    )
    reader_session = spark.newSession()
    open_load(spark, USERS, catalog_locations).deliver(extract(1, "basic"))

    drills.run_with_expected_failure(
        drills.FailDuringHistoryWriteLoad(spark, USERS, catalog_locations).deliver,
        extract(2, "plus"),
    )
    assert rows(reader_session.table(catalog_locations.history_name), "plan_tier") == [
        ("basic",)
    ]

    open_load(spark, USERS, catalog_locations).deliver(extract(2, "plus"))
    assert to_multiset(
        reader_session.table(catalog_locations.history_name), "plan_tier"
    ) == to_multiset([("basic",), ("plus",)])


def test_load_does_not_rewrite_old_closed_versions(three_days, extract, tmp_path):
    for day in (4, 5):
        files_before = list_data_files(tmp_path / "silver")
        three_days.deliver(extract(day, f"plan {day}"))
    new_files = map(str, list_data_files(tmp_path / "silver") - files_before)

    expected = [("family",), ("plan 4",), ("plan 5",)]
    assert to_multiset(
        three_days.spark.read.parquet(*new_files), "plan_tier"
    ) == to_multiset(expected)
    assert read_plan_history(three_days) == [
        "basic",
        "wrong",
        "family",
        "plan 4",
        "plan 5",
    ]


def test_history_read_requires_settled_partitions_but_not_superseded_editions(
    three_days, tmp_path
):
    for edition in ("1", "2"):
        (tmp_path / "silver" / f"edition={edition}").rename(tmp_path / edition)
    assert read_plan_history(three_days) == ["basic", "wrong", "family"]

    (tmp_path / "silver" / "edition=settled-3").rename(tmp_path / "settled")
    with pytest.raises(AnalysisException):
        read_plan_history(three_days)


def test_erasure_deletes_versions_shared_across_editions(spark, three_days, extract):
    erasure.erase_users(
        three_days.silver.storage, create_df(spark, "user_id string", [("1",)])
    )
    assert spark.read.parquet(three_days.silver.path).isEmpty()

    three_days.deliver(extract(4, "student"))
    assert read_plan_history(three_days) == ["student"]


def test_catalog_history_has_shared_versions_and_new_fields(
    spark, three_days, locations, source
):
    catalog_locations = replace(
        locations, history_name=f"test_{uuid.uuid4().hex}.users"
    )
    evolved_feed = migration.add_fields(
        spark, USERS, catalog_locations, StructType.fromDDL("age long")
    )
    write_drop(source, june(4), make_plan_change("plus", 4) | {"age": 30})
    open_load(spark, evolved_feed, catalog_locations).run(str(source), june(4))

    expected = [("basic", None), ("wrong", None), ("family", None), ("plus", 30)]
    assert to_multiset(
        spark.newSession().table(catalog_locations.history_name), "plan_tier", "age"
    ) == to_multiset(expected)


def test_quality_gate_holds_invalid_deliveries_and_is_idempotent(
    spark, locations, tmp_path
):
    gate = QualityGate(open_load(spark, PLAYS, locations), str(tmp_path / "gate"))
    deliveries = {1: play("old"), 2: play("new"), 3: play("broken", user_id=None)}
    for delivery_id in (1, 2, 3, 1, 3):
        gate.offer(
            create_df(
                spark, PLAYS.raw_schema, make_raw_records(1, deliveries[delivery_id])
            ),
            delivery_id,
        )

    decisions = to_multiset(gate.decisions.read(), "delivery", "decision")
    assert decisions == to_multiset([(1, "published"), (2, "published"), (3, "held")])
    for table in (gate.load.bronze, gate.load.silver):
        assert rows(table.read(), "play_id") == [("new",)]
    assert rows(gate.held(3).read(), "play_id", "source_file") == [("broken", "1.json")]


@pytest.mark.parametrize("append_only", [False, True])
def test_schema_evolution_updates_all_tables_without_rewrites(
    spark, source, tmp_path, append_only
):
    table_locations = Locations.under(
        str(tmp_path), PLAYS, f"test_{uuid.uuid4().hex}", append_only
    )
    for day in (1, 2):
        write_drop(
            source,
            june(day),
            play("1", bitrate=320),
            play("2", bitrate="96", user_id=None),
        )
    open_load(spark, PLAYS, table_locations).run(str(source), june(1))
    first_day_files = list_data_files(tmp_path)
    new_fields = StructType.fromDDL("bitrate long")

    evolved_feed = migration.add_fields(spark, PLAYS, table_locations, new_fields)
    assert (
        migration.add_fields(spark, evolved_feed, table_locations, new_fields)
        == evolved_feed
    )
    open_load(spark, evolved_feed, table_locations).run(str(source), june(2))

    old_schema_load = open_load(spark, PLAYS, table_locations)
    bronze = (
        old_schema_load.bronze if append_only else old_schema_load.bronze.as_recorded()
    )
    assert to_multiset(bronze.read(), "bitrate") == {
        (None,): 2,
        ("320",): 1,
        ("96",): 1,
    }
    assert to_multiset(
        old_schema_load.silver.as_recorded().read(), "bitrate"
    ) == to_multiset([(None,), (320,)])
    assert to_multiset(
        old_schema_load.quarantine.as_recorded().read(), "bitrate"
    ) == to_multiset([(None,), (96,)])
    assert first_day_files < list_data_files(tmp_path)
    with pytest.raises(ValueError, match="another type"):
        migration.add_fields(
            spark, PLAYS, table_locations, StructType.fromDDL("bitrate double")
        )
