"""Tests for URL filtering. All hostnames are synthetic."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

from daybook.llm import queries, urls
from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    preserves_internal_name_columns,
    generate_text,
    read_rows,
    with_internal_name_columns,
)

LABELLED_SCHEMA = "url string, verdict string"
CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/es/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/1", "awww.example.com", "/en/1", "example.com/en/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com?to=http://b.net/es/", "example.com", "", None),
    ("http://example.com:80/", "example.com:80", "/", None),
    ("x://net/fr/\n#", "net", "/fr/\n", "net/fr/"),
    ("http://É.internet/es/", "É.internet", "/es/", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def labelled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    rng, examples = random.Random(seed), []
    for i in range(count):
        name, page = generate_text((seed, i), 2).split()
        spam_keyword = rng.choice(["casino", "pills", "jackpot"])
        host, path, verdict = rng.choice(
            [
                (f"{spam_keyword}-{name}", page, "block"),
                (name, f"adclick/{page}", "block"),
                (name, f"news/{spam_keyword}-{page}", "allow"),
                (f"{name}-library", page, "allow"),
            ]
        )
        examples.append((f"https://{host}.example/{path}", verdict))
    return examples


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_df(spark, "url string", [case[:1] for case in CASES])

    assert to_multiset(
        urls.apply_rules(pages_df, queries.URL_RULES).drop("verdict")
    ) == to_multiset(CASES)


def test_every_page_is_classified_and_rules_override_classifier(spark, corpus):
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    actual = queries.url_filter(spark, corpus).collect()
    input_rows = read_rows(corpus, "page_id", "url", table="pages")

    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (page_id, *urlsplit(url if "://" in (url or "") else "")[1:3])
        for page_id, url in input_rows
    )
    for row in actual:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_classifier_distinguishes_host_from_path_on_held_out_urls(spark):
    invalid_examples = [(None, None), ("https://a.example/", "unsure")]
    classifier = urls.UrlClassifier.fit(
        create_df(spark, LABELLED_SCHEMA, labelled_urls(400, 0) + invalid_examples)
    )
    labels = dict(labelled_urls(300, 1)) | {
        f"https://casino-ka.example/{'ka' * 100_000}": "block"
    }
    pages_df = with_internal_name_columns(create_df(spark, "url string", zip(labels)))
    classified_df = urls.classify_urls(pages_df, [], classifier)

    num_correct = sum(
        labels[url] == verdict for url, verdict in rows(classified_df, "url", "verdict")
    )
    assert num_correct >= 0.97 * len(labels)
    assert preserves_internal_name_columns(classified_df)


def test_single_class_or_empty_training_set_predicts_constant_verdict(spark):
    pages_df = create_df(spark, LABELLED_SCHEMA, [("https://a.example/", "block")] * 2)

    for training_df, verdict in ((pages_df, "block"), (pages_df.limit(0), "allow")):
        classified_df = urls.classify_urls(
            pages_df, [], urls.UrlClassifier.fit(training_df)
        )
        assert rows(classified_df, "verdict") == [(verdict,)] * 2
