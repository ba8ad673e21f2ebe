"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from daybook.llm import bpe, pii, queries
from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    documents,
    preserves_internal_name_columns,
    get_executed_plan,
    read_rows,
    with_internal_name_columns,
    write_corpus,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("@" if pii_type == "email" else "[0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def assert_reference_spans_detected(spark, corpus_dir: str) -> None:
    def summarize(spans: list[str]) -> tuple:
        counts = (
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_RULES
        )
        return (*counts, sha256(",".join(spans).encode()).hexdigest())

    actual = rows(queries.personal_data(spark, corpus_dir))
    expected = [
        (doc_id, find_reference_spans(text))
        for doc_id, text in read_rows(corpus_dir, "doc_id", "text")
    ]
    spans_by_digest = {summarize(spans)[-1]: set(spans) for _, spans in expected}

    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        (doc_id, *summarize(spans)) for doc_id, spans in expected
    )
    assert all(
        spans_by_digest[digest] <= set(spans.split(",")) for *_, digest, spans in actual
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.SpanModel.fit(pii.starter_examples(spark))


def test_base_spans_match_reference_rules(spark, corpus):
    assert_reference_spans_detected(spark, corpus)


def test_base_spans_match_reference_rules_on_fuzzed_and_long_texts(spark, tmp_path):
    fragments = [
        *"..--  +@_()",
        "1",
        "25",
        "256",
        "007",
        "a",
        "b.c",
        "a@b.c",
        "😀",
        "\n",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "4111 1111", "+1 (555) 010", "x@y"]
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    long_texts = ["1-" * 100_000, "a@b" + ".c" * 50_000, "é 10.0.0.1 " * 10_000]

    assert_reference_spans_detected(
        spark, write_corpus(tmp_path, list(enumerate(fuzzed_texts + long_texts)), [])
    )


def test_model_detects_additional_spans_by_format_and_context(spark, model):
    expected_redactions = {
        "😀 Call me on (415) 555-0134 today": "😀 Call me on <PHONE> today",
        "Ask jo [at] post [dot] example, or zoë@post.example.": "Ask <EMAIL>, or <EMAIL>.",
        "seen 2001:db8::8a2e:7334 and 192.0.2.7": "seen <IP> and <IP>",
        "Amex 3782 822463 10005": "Amex <CARD>",
        "both 4111111111111111 5500005555555559": "both <CARD> <CARD>",
    }
    non_pii_texts = [
        "Your order 415-555-0134 has shipped",
        "invoice 4111111111111112",
        "ISBN 978-3-16-148410-0, at 12:30:45",
        "about 250 000 000 people use version 10.0.300.999",
        "pi is 3.1415926535897932",
        "",
        None,
    ]
    docs_df = with_internal_name_columns(
        documents(spark, enumerate([*expected_redactions, *non_pii_texts]))
    )
    result_df = pii.redact(docs_df, model)

    assert dict(rows(result_df, "text", "redacted_text")) == expected_redactions | dict(
        zip(non_pii_texts, non_pii_texts)
    )
    assert preserves_internal_name_columns(result_df)


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = pii.starter_examples(spark, 9000).subtract(
        pii.starter_examples(spark)
    )
    true_positives = false_negatives = false_positives = 0
    for true_spans, predicted_spans in rows(
        pii.find_personal_data(held_out_df, model), "spans", "pii_spans"
    ):
        true_positives += bool(true_spans and predicted_spans)
        false_negatives += bool(true_spans and not predicted_spans)
        false_positives += not true_spans and any(
            not span["base"] for span in predicted_spans
        )

    assert (
        true_positives > 1000
        and false_negatives < 0.03 * true_positives
        and false_positives < 0.03 * true_positives
    )


def test_redaction_plan_has_no_python_udfs_or_shuffle(spark, model, corpora):
    plan = get_executed_plan(
        pii.redact(queries.read_table(spark, corpora["sample"]), model)
    )

    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_redaction_can_be_chained_with_another_operator(spark, model, tmp_path):
    docs_df = queries.read_table(
        spark, write_corpus(tmp_path, [(1, "at 192.0.2.7")], [])
    )
    redacted_df = pii.redact(docs_df, model).selectExpr(
        "doc_id", "redacted_text AS text"
    )

    assert rows(bpe.round_trip(redacted_df, queries.load_byte_codec()), "decoded") == [
        (b"at <IP>",)
    ]


def test_fit_raises_without_candidate_spans(spark):
    training_df = create_df(
        spark, "text string, spans array<struct<start:int,end:int>>", [("none", [])]
    )

    with pytest.raises(ValueError, match="no candidate"):
        pii.SpanModel.fit(training_df)
