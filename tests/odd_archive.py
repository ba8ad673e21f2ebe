"""Generate a small archive with a high proportion of edge cases.

All IDs, addresses and corrupt lines are synthetic. Values are drawn from small pools and timestamps
from a coarse grid, so ties, duplicates, overlaps and exact boundary values occur frequently.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from daybook.sources.archive import SCHEMAS
from tests.helpers import create_arrow_table

# IDs that differ only in padding, case or Unicode form, or that sort differently in UTF-16.
EDGE_CASE_IDS = ["", " 7", "7", "007", "10", "9", "a", "A"]
EDGE_CASE_IDS += ["\u00e9", "e\u0301", "\ufb01", "\U0001f3a7", 'q"\\']
USER_IDS = EDGE_CASE_IDS + [f"u{number}" for number in range(25)]
UNPARSEABLE_TIMESTAMPS = [
    "",
    "n/a",
    "2025-02-30T10:00:00",
    "03/10/2025 10:00",
    "0000-00-00 00:00:00",
]
EXTREME_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2035, 1, 1),
]
DURATIONS = [
    "0",
    "29999",
    "30000",
    "300000",
    "600000",
    " 1800000 ",
    "+3600000",
    "0900000",
]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "-1",
    "NaN",
    "12.0",
    "1e3",
    "9223372036854775808",
    "259200000",
]
DROP_DAYS = [
    date(2025, 9, 26) + timedelta(offset) for offset in (0, 1, 2, 4, 8, 9, 10, 11, 20)
]
MALFORMED_LINES = [
    "",
    "  \t",
    "{}",
    "42",
    "true",
    "null",
    '{"user_id":"cut',
    "retrying",
    "{'a':1}",
]


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    generator = _RecordGenerator(seed)
    plays = generator.drops(generator.play, DROP_DAYS, 150)
    redelivered = generator.drops(generator.play, [DROP_DAYS[1], date(2025, 9, 29)], 40)
    redelivered += [row for row in plays if row["snapshot_date"] == DROP_DAYS[1]][::2]
    redelivered += [
        row | {"user_id": None}
        for row in generator.drops(generator.play, [DROP_DAYS[5]], 5)
    ]
    return write_archive(
        archive_dir,
        play_drops=plays + plays[:1] * 200,
        play_redrops=redelivered,
        play_lines=generator.lines(generator.drops(generator.play, DROP_DAYS[2:5], 60)),
        user_drops=generator.drops(generator.user, DROP_DAYS, 35),
        user_redrops=generator.drops(
            generator.user, [DROP_DAYS[2], date(2025, 10, 2)], 35
        ),
        user_lines=generator.lines(generator.drops(generator.user, DROP_DAYS[:3], 50)),
        user_versions=generator.with_copies([generator.version() for _ in range(160)]),
    )


class _RecordGenerator(Random):
    def rarely(self, rare_values: list, default):
        return self.choice(rare_values) if self.random() < 0.08 else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.rarely([2, 3], 1))]

    def user_id(self, pool: list[str]) -> str:
        return "venue" if self.random() < 0.3 else self.choice(pool)

    def instant(self, day: date) -> datetime:
        midnight = datetime(day.year, day.month, day.day) - timedelta(
            self.rarely([1, 2, 3, 9], 0)
        )
        return self.rarely(
            EXTREME_TIMESTAMPS,
            midnight + timedelta(minutes=10 * self.randrange(-9, 18)),
        )

    def spelled(self, timestamp: datetime) -> str | None:
        formatted_variants = [
            timestamp.isoformat(),
            f" {timestamp.isoformat(' ')}\t",
            f"{timestamp.isoformat(timespec='milliseconds')}Z",
            f"{(timestamp + timedelta(hours=9)).isoformat()}+09:00",
            f"{(timestamp - timedelta(hours=3.5)).isoformat()}-03:30",
        ]
        return self.rarely(
            [None, *UNPARSEABLE_TIMESTAMPS], self.choice(formatted_variants)
        )

    def play(self, day: date) -> dict:
        return {
            "play_id": self.rarely(
                [None, None, *EDGE_CASE_IDS], str(self.randrange(1200))
            ),
            "user_id": self.rarely([None, "stranger"], self.user_id(USER_IDS)),
            "content_id": self.rarely(
                [None], self.choice(EDGE_CASE_IDS + ["c1", "c2", "c3", "c4"])
            ),
            "device_id": self.rarely([None, ""], f"d{self.randrange(6)}"),
            "played_at": self.spelled(self.instant(day)),
            "created_at": self.spelled(datetime(2025, 10, self.randrange(1, 4))),
            "updated_at": self.rarely([self.spelled(self.instant(day))], None),
            "ms_played": self.rarely(EDGE_CASE_DURATIONS, self.choice(DURATIONS)),
        }

    def user(self, day: date) -> dict:
        updated_at = datetime(day.year, day.month, day.day) - timedelta(
            self.randrange(6)
        )
        return {
            "user_id": self.rarely([None], self.user_id(USER_IDS[:-2])),
            "email": self.rarely(
                [None, ""], self.choice(["a@mail.example", "A@mail.example"])
            ),
            "country": self.rarely([None, "", "se"], self.choice(["SE", "SE", "BR"])),
            "plan_tier": self.rarely(
                [None, " plus"], self.choice(["basic", "basic", "plus"])
            ),
            "created_at": self.spelled(datetime(2025, 9, self.choice([1, 22, 30]))),
            "updated_at": self.choice(
                [None, self.spelled(updated_at), self.spelled(updated_at)]
            ),
        }

    def version(self) -> dict:
        def sample_boundary() -> datetime:
            fixed_boundaries = [
                datetime(2025, 1, 1),
                datetime(2025, 9, 15),
                datetime(2025, 10, 1),
            ]
            return self.choice(
                [*fixed_boundaries, *(self.instant(day) for day in DROP_DAYS[:7])]
            )

        start, end = sorted(
            [sample_boundary(), sample_boundary()], reverse=self.random() < 0.1
        )
        return {
            "user_id": self.user_id(USER_IDS[:-6]),
            "email": self.choice(["a@mail.example", "b@mail.example"]),
            "country": self.choice(["SE", "SE", "BR", ""]),
            "plan_tier": self.choice(["basic", "plus"]),
            "created_at": datetime(2025, 9, self.choice([8, 28, 29])),
            "updated_at": self.choice([None, start]),
            "valid_from": start,
            "valid_to": self.choice([end, end, None]),
            "is_current": self.random() < 0.4,
        }

    def drops(
        self, record_factory, days: list[date], records_per_day: int
    ) -> list[dict]:
        return self.with_copies(
            [
                record_factory(day)
                | {"snapshot_date": day, "source_file": f"{day}/{self.randrange(3)}"}
                for day in days
                for _ in range(records_per_day)
            ]
        )

    def lines(self, records: list[dict]) -> list[dict]:
        lines = []
        for record in records:
            *fields, _, _ = record.items()
            fields = dict(self.sample(fields, len(fields)))
            edge_case_values = [
                7,
                1.5,
                False,
                {"code": [1, "x"]},
                ["y"],
                "long " * 4000,
            ]
            field_names = [*fields, "User_Id", "extra", 'quo"ted']
            fields |= self.rarely(
                [{self.choice(field_names): self.choice(edge_case_values)}], {}
            )
            line = json.dumps(
                fields, separators=(",", ":"), ensure_ascii=self.random() < 0.5
            )
            line = self.rarely(
                [*MALFORMED_LINES, line[:-1], '{"extra":1,"extra":"1"}'], line
            )
            lines.append({"line": line, "snapshot_date": record["snapshot_date"]})
        return self.with_copies(lines)
