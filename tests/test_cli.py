from __future__ import annotations

import uuid

import pytest

from daybook import cli
from daybook.queries.history import users_as_of
from tests.helpers import list_data_files, june, play, user, write_drop

DATE_RANGE_ARGS = ["--from", "2025-06-01", "--to", "2025-06-03"]


def test_reports_missing_days_and_row_counts_for_loaded_days(spark, tmp_path, capsys):
    for environment in ("dev", "prod"):
        landing_dir = tmp_path / environment / "landing"
        # The corrupt line is synthetic test data.
        write_drop(landing_dir / "plays", june(1), play("1"), play("1"), "broken line")
        write_drop(landing_dir / "plays", june(3), "")
        write_drop(landing_dir / "users", june(1), user("1"))
    dev_args = ["--root", str(tmp_path / "dev")]

    prod_args = [
        "--root",
        str(tmp_path / "prod"),
        "--feeds",
        "users",
        "--from",
        "2025-06-01",
    ]
    assert cli.main(["load", *prod_args], spark) == 0
    assert not (tmp_path / "prod" / "bronze" / "plays").exists()
    prod_files = list_data_files(tmp_path / "prod")

    assert (
        cli.main(["load", *dev_args, *DATE_RANGE_ARGS], spark) == cli.EXIT_MISSING_DROP
    )
    assert "plays: no drop for 2025-06-02" in capsys.readouterr().err
    assert not list(tmp_path.rglob("*2025-06-02*"))

    assert cli.main(["backfill", *dev_args, *DATE_RANGE_ARGS], spark) == 0
    assert cli.main(["compact", *dev_args], spark) == 0
    capsys.readouterr()
    assert cli.main(["account", *dev_args, *DATE_RANGE_ARGS], spark) == 0
    assert [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]] == [
        ["plays", "2025-06-01", "3", "1", "1", "1", "1"],
        ["plays", "2025-06-03", "0", "0", "0", "0", "0"],
        ["users", "2025-06-01", "1", "0", "0", "0", "1"],
    ]
    assert list_data_files(tmp_path / "prod") == prod_files


def test_redelivered_day_is_added_to_append_only_bronze(spark, tmp_path):
    namespace = f"test_{uuid.uuid4().hex}"
    options = [
        f"--root={tmp_path}",
        "--from=2025-06-01",
        "--append-only",
        "--namespace",
        namespace,
    ]
    for key in ("1", "2"):
        write_drop(tmp_path / "landing" / "plays", june(1), play(key))
        write_drop(tmp_path / "landing" / "users", june(1), user(key))
        assert cli.main(["load", *options], spark) == 0

    assert (
        cli.main(["backfill", *options], spark)
        == cli.main(["account", *options], spark)
        == 0
    )
    assert spark.table(f"{namespace}_bronze.plays").count() == 2
    assert spark.table(f"{namespace}_silver.users").count() == 2
    assert spark.read.parquet(str(tmp_path / "silver" / "plays")).count() == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["--root", "lake", "--from", "yesterday"],
        ["--root", "lake", "--from", "2025-06-02", "--to", "2025-06-01"],
        ["--root", "lake", "--feeds", "songs", *DATE_RANGE_ARGS],
        ["--root", "", *DATE_RANGE_ARGS],
        ["--root", "lake", "--append-only", *DATE_RANGE_ARGS],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["load", *arguments])
    assert exc_info.value.code == 2
