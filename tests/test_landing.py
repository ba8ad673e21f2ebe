from __future__ import annotations

import pytest

from daybook import PLAYS, MissingDrop
from daybook.operators import refine
from daybook.sources import landing
from daybook.sources.archive import read_archive
from tests.helpers import to_multiset, create_df, june, play, rows, write_drop


def read_lines(spark, landing_dir, *lines):
    write_drop(landing_dir, june(1), *lines)
    return landing.read_drops(spark, PLAYS, str(landing_dir), [june(1)])


def test_reads_values_as_strings_with_case_sensitive_field_names(spark, tmp_path):
    raw_df = read_lines(
        spark,
        tmp_path,
        '{"ms_played": 1.50, "play_id": 7, "undeclared": 1}',
        '{"play_id": "\\u00e9\\"", "ms_played": {"a": [true]}}',
        '{"Play_Id": "7", "ms_played": null}',
        '[{"play_id": "a"}, {"play_id": "b"}]',
    )
    assert to_multiset(raw_df, "play_id", "ms_played") == to_multiset(
        [("7", "1.50"), ('é"', '{"a": [true]}'), (None, None), ("a", None), ("b", None)]
    )
    assert set(rows(raw_df, "updated_at", "_corrupted")) == {(None, None)}


def test_malformed_line_keeps_raw_text_with_null_fields(spark, tmp_path):
    # These corrupt lines are synthetic test data.
    malformed_lines = [
        '{"play_id":"1","user_id":{"x":}',
        '{"play_id":"1',
        " Oops ",
        "{'play_id':'1'}",
        "7",
    ]
    raw_df = read_lines(spark, tmp_path, "", *malformed_lines, " \t\x0c", play("2"))

    expected = [(None, line) for line in malformed_lines] + [("2", None)]
    assert to_multiset(raw_df, "play_id", "_corrupted") == to_multiset(expected)
    assert raw_df.count() == len(expected)


def test_rows_include_snapshot_date_source_file_and_ingestion_time(spark, tmp_path):
    raw_df = read_lines(spark, tmp_path / "with space", play("1"))
    [(snapshot_date, source_file, ingested_at)] = rows(
        raw_df, "snapshot_date", "source_file", "ingested_at"
    )

    assert snapshot_date == june(1)
    assert source_file.endswith("/2025-06-01/part.json")
    assert ingested_at is not None


def test_adds_provenance_to_rows_without_source_file(spark):
    result_df = landing.with_provenance(
        create_df(spark, "play_id string", [("1",)]), "2025-06-02"
    )

    assert rows(result_df, "snapshot_date", "source_file") == [(june(2), "")]


def test_rejects_missing_directory_and_invalid_date(spark, tmp_path):
    with pytest.raises(MissingDrop):
        landing.read_drops(spark, PLAYS, str(tmp_path), [june(1)])
    with pytest.raises(ValueError):
        landing.read_drops(spark, PLAYS, str(tmp_path), ["../other"])


def test_export_round_trip_preserves_typed_rows(spark, archives, tmp_path):
    typed_df = refine.cast_raw_rows(
        PLAYS, read_archive(spark, archives["odd"], "play_drops")
    )
    write_drop(tmp_path, "2025-09-26", play("stale"))
    write_drop(tmp_path, june(1), play("other day"))

    days = landing.write_drops(typed_df, str(tmp_path))

    reloaded_df = refine.cast_raw_rows(
        PLAYS, landing.read_drops(spark, PLAYS, str(tmp_path), days)
    )
    assert to_multiset(reloaded_df) == to_multiset(typed_df)
    assert (tmp_path / "2025-06-01" / "part.json").exists()
