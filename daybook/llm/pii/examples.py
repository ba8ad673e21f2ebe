"""Synthetic labelled sentences for training when no annotated data exists. All values are random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from daybook.llm.pii.expressions import extract_digits, let, luhn_remainder

_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It was ",
    "see\n",
    "as noted: ",
    "we kept the ",
    "(",
)
_SUFFIXES = ("", ".", ", and so on", " for now.", "\nNext", ")", "!!", " | more")
_UNIT_SUFFIXES = (" km", " USD", " items", " people", " bytes", ".", "")
_IDENTIFIER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking code ",
    "serial: ",
    "ref ",
    "part ",
    "model ",
)

# Each group is (is PII, prefixes, value templates, suffixes). In a template, `#` is any digit,
# `!` a digit from 2 to 6, `%` a hex digit, `?` a letter and `=` a Luhn check digit.
_TEMPLATE_GROUPS = (
    (
        True,
        (*_NEUTRAL_PREFIXES, "write to ", "E-mail: ", "contact "),
        (
            "?????@????.???",
            "???.??##@???#.?????.??",
            "??é??@???ü?.??",
            "????? [at] ???? [dot] ???",
            "???.????(at)?????.??",
            "???? (at) ??? (dot) ??",
        ),
        _SUFFIXES,
    ),
    (
        True,
        (*_NEUTRAL_PREFIXES, "login from ", "IP: ", "the server at "),
        (
            "1##.##.1##.#",
            "!#.#.##.1##",
            "2%%%:%%%:%%%%:%%:%%%%:%%%%:%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "fe80::%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%",
        ),
        _SUFFIXES,
    ),
    (
        True,
        (*_NEUTRAL_PREFIXES, "card number ", "paid with Visa ", "charge it to "),
        (
            "!##############=",
            "!### #### #### ###=",
            "!###-####-####-###=",
            "3### ###### ####=",
            "3#############=",
            "!###############",
            "!### #### #### ####",
        ),
        _SUFFIXES,
    ),
    (
        True,
        (*_NEUTRAL_PREFIXES, "call ", "Tel.: ", "my mobile is "),
        (
            "+# (!##) ###-####",
            "+!# ## #### ####",
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "0## #### ####",
            "0#### ######",
        ),
        _SUFFIXES,
    ),
    (
        True,
        ("1 ", "row 27 ", ""),
        ("!###############", "+# (!##) ###-####"),
        (" 12", " 2031 x", ""),
    ),
    (
        False,
        _IDENTIFIER_PREFIXES,
        ("################", "!### #### #### ####", "!##-###-####", "#####-######"),
        _SUFFIXES,
    ),
    (
        False,
        (*_NEUTRAL_PREFIXES, *_IDENTIFIER_PREFIXES, "ISBN ", "timestamp "),
        (
            "978-#-###-#####-#",
            "1############",
            "20############",
            "##################",
            "######################",
            "#### #### #### #### #### ####",
            "0000000000000000",
            "## ## ## ## ## ## ## ## ##",
            "# # # # # # # # # # # # # # # #",
            "20##-0#-1# 20##-0#-2#",
        ),
        _SUFFIXES,
    ),
    (
        False,
        (*_NEUTRAL_PREFIXES, "total ", "range "),
        ("!## ### ###", "!#.###.###", "#.################"),
        _UNIT_SUFFIXES,
    ),
    (
        False,
        (*_NEUTRAL_PREFIXES, "version ", "release ", "section ", "at "),
        (
            "1#.#.!###.###",
            "9##.#.#.##",
            "1#:!#:##",
            "0#:0#:!#",
            "#:#:#",
            "0#:!#:##:###",
        ),
        _SUFFIXES,
    ),
)


def starter_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` with PII and hard negatives in context."""

    def random_choice(options: Column, salt: int) -> Column:
        return let(
            options,
            lambda values: values[_pseudorandom_index(lit(-salt), size(values))],
        )

    def sample_group_field(field_index: int) -> Column:
        options_by_group = lit(
            ["\t".join(group[field_index]) for group in _TEMPLATE_GROUPS]
        )
        return random_choice(split(options_by_group[col("family")], "\t"), field_index)

    base_df = spark.range(count).withColumn(
        "family", (col("id") % len(_TEMPLATE_GROUPS)).cast("int")
    )
    parts_df = base_df.select(
        lit([group[0] for group in _TEMPLATE_GROUPS])[col("family")].alias("personal"),
        sample_group_field(1).alias("before"),
        _fill_template(sample_group_field(2)).alias("value"),
        sample_group_field(3).alias("after"),
    )
    start = length("before")
    span = struct(start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"),
        array_repeat(span, col("personal").cast("int")).alias("spans"),
    )


def _fill_template(template: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "!": "23456",
        "%": "0123456789abcdef",
        "?": "aeioubdklmnrst",
    }

    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            when(
                char == key,
                lit(alphabet).substr(
                    _pseudorandom_index(index, lit(len(alphabet))) + 1, lit(1)
                ),
            )
            for key, alphabet in alphabets.items()
        )
        return coalesce(*replacements, char)

    def fill_check_digit(value: Column) -> Column:
        remainder = let(concat(extract_digits(value), lit("0")), luhn_remainder)
        return replace(value, lit("="), ((10 - remainder) % 10).cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )


def _pseudorandom_index(salt: Column, num_choices: Column) -> Column:
    return pmod(F.hash("id", salt), num_choices)
