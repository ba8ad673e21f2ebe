from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.types import LongType

from daybook.functions import utc
from daybook.functions.json_fields import field_types
from daybook.functions.text import format_timestamp, parse_text, parse_timestamp
from tests.helpers import create_df, rows

NOON = datetime(2025, 6, 1, 12)


def apply_to_values(spark, column_fn, data_type: str, values) -> dict:
    source_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        rows(source_df.select("value", column_fn(col("value")).alias("result")))
    )


def test_timestamps_parse_as_utc_unless_time_zone_is_specified(spark):
    expected = {
        "2025-06-01T12:00:00": NOON,
        "2025-06-01 12:00:00": NOON,
        "\t2025-06-01T12:00:00 \n": NOON,
        "2025-06-01T12:00:00Z": NOON,
        "2025-06-01T14:00:00+02:00": NOON,
        "2025-06-01T08:30:00-0330": NOON,
        "2025-06-01 14:00:00 Europe/Paris": NOON,
        "2025-06-01T12:00": NOON,
        "2025-06-01": datetime(2025, 6, 1),
        "2025-06-01T12:00:00.123456789": NOON.replace(microsecond=123456),
        # This time falls in a daylight saving gap in the session time zone.
        "2025-10-05T02:30:00": datetime(2025, 10, 5, 2, 30),
    }
    assert apply_to_values(spark, parse_timestamp, "string", expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    values = [None, "", "now", "2025", "12:30:00", "1748779200", "01/06/2025 12:00"]
    values += ["2025-02-30T00:00:00", "2025-06-01T24:00:00", "2025-06-01T12:00:00 PM"]
    assert apply_to_values(spark, parse_timestamp, "string", values) == dict.fromkeys(
        values
    )


def test_integer_parsing_accepts_only_sign_and_ascii_digits_within_64_bits(spark):
    expected = {"007": 7, " +7\t": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["", "NaN", "12.0", "1e3", "7ms", "٧", str(2**63)])
    assert (
        apply_to_values(
            spark, lambda text: parse_text(text, LongType()), "string", expected
        )
        == expected
    )


def test_format_timestamp_omits_zero_fractional_seconds(spark):
    expected = {
        None: None,
        NOON: "2025-06-01T12:00:00",
        NOON.replace(microsecond=40_000): "2025-06-01T12:00:00.040000",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "1969-12-31T23:59:59.999999",
        datetime(999, 1, 2): "0999-01-02T00:00:00",
    }
    assert apply_to_values(spark, format_timestamp, "timestamp", expected) == expected


def test_day_and_hour_boundaries_use_utc_including_pre_epoch(spark):
    end_of_day = datetime(2025, 6, 1, 23, 59, 59)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    days = {end_of_day: date(2025, 6, 1), pre_epoch: date(1969, 12, 31), None: None}
    hours = {
        end_of_day: datetime(2025, 6, 1, 23),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    next_midnight_days = {
        datetime(2025, 6, 1): date(2025, 6, 1),
        end_of_day: date(2025, 6, 2),
    }

    assert apply_to_values(spark, utc.day_of, "timestamp", days) == days
    assert apply_to_values(spark, utc.hour_of, "timestamp", hours) == hours
    assert (
        apply_to_values(spark, utc.next_midnight_day, "timestamp", next_midnight_days)
        == next_midnight_days
    )


def test_adding_max_duration_exceeds_any_parseable_timestamp(spark):
    def exceeds_max_date(millis):
        return utc.add_millis(timestamp_seconds(lit(0)), millis) > lit("9999-12-31")

    assert apply_to_values(spark, exceeds_max_date, "long", [1, 2**63 - 1]) == {
        1: False,
        2**63 - 1: True,
    }


def test_add_millis_is_exact_for_large_durations(spark):
    def compute_end_micros(millis):
        return unix_micros(utc.add_millis(timestamp_micros(lit(-1500)), millis))

    max_millis = (2**63 + 1499) // 1000
    expected = {millis: 1000 * millis - 1500 for millis in (0, 2 * 10**15, max_millis)}
    assert apply_to_values(
        spark, compute_end_micros, "long", [*expected, None]
    ) == expected | {None: None}


def test_integer_parsing_allows_only_whitespace_padding(spark):
    expected = {
        " +12\t": 12,
        "-0\n": 0,
        "\x0112": None,
        "12\x7f": None,
        "1 2": None,
        "١٢": None,
    }

    assert (
        apply_to_values(
            spark, lambda text: parse_text(text, LongType()), "string", expected
        )
        == expected
    )


def test_field_types_distinguishes_quoted_from_unquoted_values(spark):
    expected = {
        '{"a":"1","b":1,"c":"true","d":true}': "a:string b:number c:string d:boolean",
        '{"a":null,"b":{"x":1,"x":2},"c":[],"d":"{}"}': "a:null b:object c:array d:string",
        '{"a":1,"\\u0061":"last","A":-1e3}': "A:number a:string",
        '{"q\\"":"\\\\","":"' + '\\"' * 20_000 + '"}': ':string q":string',
        " {} ": "",
    }
    # These corrupt lines are synthetic test data.
    expected |= dict.fromkeys(
        ["", "7", "null", '[{"a":1}]', '{"a":1', "{'a':1}", '{"a":NaN}']
    )
    expected |= dict.fromkeys(['{"a":1} x', '{"a":1},{"b":1}', '{"a":1},{"end":null}]'])

    def format_fields(fields):
        return " ".join(
            sorted(f"{field['field_name']}:{field['json_type']}" for field in fields)
        )

    actual = apply_to_values(spark, field_types, "string", expected)
    assert {
        line: None if f is None else format_fields(f) for line, f in actual.items()
    } == expected
