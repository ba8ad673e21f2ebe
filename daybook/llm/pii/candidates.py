"""Candidate span generation and feature extraction for PII detection.

Each generator finds its own leftmost, non-overlapping matches; matches from different generators
may overlap. The patterns use possessive quantifiers and match only from the start of a run, so they
take linear time and constant stack depth on arbitrarily long runs of digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from daybook.llm.pii.expressions import extract_digits, let, luhn_remainder, prefix_scan

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
# Context keywords: preceding words that suggest each PII kind or non-PII, and trailing units.
_PII_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|host|server|client|login|connect|address",
    "card": "card|visa|mastercard|amex|credit|debit|pay|paid|charge",
    "phone": "call|phone|tel|mobile|cell|fax|dial|contact|reach",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|ref|part|model|version|release|section|total|range|"
    "timestamp|checksum|image|file"
)
_UNITS = "km|kg|mb|ms|usd|eur|items|units|people|bytes"


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(digits: Column, min_digits: int) -> Column:
    has_valid_length = length(digits).between(min_digits, 19)
    return when(has_valid_length, luhn_remainder(digits) == 0).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Regex-based candidate generator for one PII kind.

    The pattern runs only on texts that contain ``clue``, or a digit if ``clue`` is not set. A match
    that satisfies ``certain`` is a base span and is kept regardless of its model score.
    """

    kind: str
    pattern: str
    clue: str | None = None
    certain: Callable[[Column], Column] | None = None

    def propose(self, text: Column, has_digit: Column) -> Column:
        """Return the matches with their offsets and context, or null if there are none."""

        def build_spans(values: Column, gaps: Column) -> Column:
            def build_span(value: Column, end: Column, i: Column) -> Column:
                is_base = (
                    self.certain(value).eqNullSafe(True) if self.certain else lit(False)
                )
                return struct(
                    lit(KINDS.index(self.kind)).alias("kind"),
                    (end - length(value)).alias("start"),
                    end.alias("end"),
                    is_base.alias("base"),
                    value.alias("value"),
                    substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                    substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
                )

            segment_lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return let(
                prefix_scan(segment_lengths, operator.add),
                lambda ends: transform(
                    values, lambda value, i: build_span(value, ends[i], i)
                ),
            )

        def build_spans_or_null(values: Column) -> Column:
            gaps = split(text, self.pattern)
            return when(
                size(values) > 0,
                let(gaps, lambda bound_gaps: build_spans(values, bound_gaps)),
            )

        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return when(
            text.contains(self.clue) if self.clue else has_digit,
            let(matches, build_spans_or_null),
        )


def _build_obfuscated_email_generator(
    open_bracket: str, close_bracket: str
) -> CandidateGenerator:
    at_pattern, dot_pattern = (
        rf" ?\{open_bracket}{word}\{close_bracket} ?" for word in ("at", "dot")
    )
    pattern = (
        rf"(?<![\w.+-])[\w.+-]++{at_pattern}[\w-]++(?:(?:\.|{dot_pattern})[\w-]++)++"
    )
    return CandidateGenerator("email", pattern, f"{open_bracket}at{close_bracket}")


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_has_valid_octets
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        certain=lambda value: let(
            extract_digits(value), lambda digits: _passes_luhn(digits, 16)
        ),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
    # Unicode or obfuscated emails, IPv6, and numbers with no country code or next to other numbers.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)++",
        "@",
    ),
    _build_obfuscated_email_generator("[", "]"),
    _build_obfuscated_email_generator("(", ")"),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])", ":"
    ),
    CandidateGenerator("card", r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,5}[ .-])"
        r"\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return an array of the candidate PII spans in ``text``.

    Each is a struct of ``kind`` (index into ``KINDS``), ``start``, ``end``, ``base`` and
    ``features``.
    """
    spans_by_generator = let(
        text.rlike("[0-9]"),
        lambda has_digit: array(
            *(generator.propose(text, has_digit) for generator in CANDIDATE_GENERATORS)
        ),
    )

    def add_features(span: Column) -> Column:
        features = let(
            extract_digits(span["value"]),
            lambda digits: _extract_features(span, digits),
        )
        span_fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "base")
        )
        return struct(*span_fields, features.alias("features"))

    return transform(
        flatten(F.filter(spans_by_generator, lambda spans: spans.isNotNull())),
        add_features,
    )


def _extract_features(span: Column, digits: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    keyword_matches = array(
        *(before.rlike(rf"(?i)\b(?:{_PII_KEYWORDS[kind]})\b") for kind in KINDS)
    )
    format_features = [
        span["kind"],
        span["base"],
        length(value),
        length(digits),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (" ", r"\.", "-", ":", "[+(]")
        ),
        value.contains("::"),
        value.rlike(r"^\d{1,3}(?:[ .]\d{3})++$"),
        digits.startswith("0"),
        digits.rlike(r"^(\d)\1*+$"),
        _passes_luhn(digits, 13),
    ]
    context_features = [
        keyword_matches[span["kind"]],
        before.rlike(rf"(?i)\b(?:{_NON_PII_KEYWORDS})\b"),
        before.rlike(r"(?:\w|\d[.,-])\z"),
        before.rlike(r"\d \z"),
        after.rlike(r"^(?:\w|[.,-]\d)"),
        after.rlike(r"^ \d"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})\b"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
