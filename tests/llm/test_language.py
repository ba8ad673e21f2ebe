from __future__ import annotations

import zlib

import pytest

from daybook.llm import language, queries
from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    documents,
    preserves_internal_name_columns,
    generate_text,
    read_rows,
    with_internal_name_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages; ``south`` has two unrelated written variants."""
    lang_by_variant = {"aa": "north", "bb": "south", "cc": "south"}
    examples = [
        (generate_text(n, 3 + 4 * n, variant), lang_by_variant[variant])
        for variant in lang_by_variant
        for n in range(60)
    ]
    invalid_examples = [(None, "west"), ("12 34", "west"), (generate_text(0, 50), None)]
    return language.LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, examples + invalid_examples), max_examples=100
    )


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    predictions = rows(queries.language_id(spark, corpus))
    input_rows = read_rows(corpus, "doc_id", "text", "lang")

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    assert to_multiset(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, *_ in predictions
    ) == to_multiset(
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in input_rows
    )
    assert {row[2] for row in predictions} <= {
        "und",
        *(lang for *_, lang in input_rows),
    }
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_held_out_documents_are_identified_and_not_rejected(spark, corpora):
    true_labels = dict(read_rows(corpora["sample"], "doc_id", "lang"))
    predictions = (
        queries.language_id(spark, corpora["sample"]).filter("held_out").collect()
    )

    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
    assert not any(row.rejected for row in predictions)


def test_each_language_variant_has_a_centroid(spark, model):
    texts = (generate_text("new", 200, variant) for variant in ("aa", "bb", "cc"))
    records = enumerate(text.replace("e", "E").replace("é", "É") for text in texts)
    predictions = sorted(
        rows(language.identify_language(documents(spark, records), model).drop("text"))
    )

    assert [lang for _, lang, *_ in predictions] == ["north", "south", "south"]
    assert min(score for _, _, score, _ in predictions) > 0.85
    assert set(model.languages) == {"north", "south"}


def test_rejects_out_of_distribution_texts_but_keeps_short_texts(spark, model):
    unknown_lang_texts = [
        "Съешь же ещё этих мягких французских булок",
        "Why did Jeff buy dizzy puppy whips",
    ]
    records = list(
        enumerate(["Kalo.", generate_text("new", 4), *unknown_lang_texts, "404", None])
    )
    accepted_df = language.drop_rejected(
        with_internal_name_columns(documents(spark, records)), model
    )

    assert to_multiset(accepted_df, "doc_id") == to_multiset([(0,), (1,)])
    assert preserves_internal_name_columns(accepted_df)


def test_long_text_is_not_truncated(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"{generate_text(1, 3)} {'1234 ' * 300_000} {generate_text(1, 500, 'bb')}",
            )
        ],
    )

    assert rows(language.identify_language(docs_df, model), "lang_pred") == [("south",)]


def test_ties_break_alphabetically_and_empty_model_does_not_reject_text(spark):
    docs_df = documents(spark, [(1, "same words")])
    tied_df = create_df(
        spark, LABELLED_SCHEMA, [("same words", "y"), ("same words", "x")]
    )

    def fit_and_predict(training_df):
        fitted_model = language.LanguageModel.fit(training_df)
        return rows(
            language.identify_language(docs_df, fitted_model), "lang_pred", "rejected"
        )

    assert fit_and_predict(tied_df) == [("x", False)]
    assert fit_and_predict(tied_df.limit(0)) == [("und", False)]
