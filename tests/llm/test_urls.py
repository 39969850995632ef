"""Test URL rules on manually verified cases and the URL classifier on held-out data. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np

from pagereel.llm import queries
from pagereel.llm.urls import judge_urls, train_url_model
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    stored,
    table,
    with_colliding_columns,
)

LABELLED_SCHEMA = "url string, verdict string"
LONG_PATH = "/es/" + "x" * 300_000
# Expected (host, path, rule, verdict) for each URL, given a model that allows everything.
CASES = {
    "https://Shop.EXAMPLE.com/en/a?b=/c#d": (
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://m.www.example.com/en/a": (
        "m.www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/a": ("myexample.com", "/en/a", "com/", "allow"),
    "http://example.com/EN/a": ("example.com", "/EN/a", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "ftp://É.example.net/fr/\n://x": (
        "É.example.net",
        "/fr/\n://x",
        "net/fr/",
        "block",
    ),
    f"://net{LONG_PATH}": ("net", LONG_PATH, "net/es/", "block"),
    "http://example.net/de/": ("example.net", "/de/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_parses_invalid_urls_as_empty(spark):
    pages_df = with_colliding_columns(
        table(spark, [(url,) for url in CASES] * 2, "url string"), "host", "Rule"
    )
    result = judge_urls(
        pages_df, train_url_model(table(spark, [], LABELLED_SCHEMA)), queries.URL_RULES
    ).collect()

    assert len(result) == 2 * len(CASES) and {
        row.block_probability for row in result
    } == {0.5}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == CASES
    assert_colliding_columns_preserved(result)


def test_model_classifies_held_out_urls_by_host_and_path(spark):
    rng = random.Random(1)

    def make_example(seed):
        site, section = rng.choices(["casino", "library", "news", "pills"], k=2)
        url = f"http://{generate_text(seed, 1)}{site}.example/{section}/{generate_text(-seed, 1)}"
        return url, "block" if site == "casino" or section == "pills" else "allow"

    examples = [make_example(seed) for seed in range(1_000)]
    invalid_examples = [
        (None, "block"),
        ("http://news.example/", None),
        ("http://news.example/", "maybe"),
    ]
    model = train_url_model(
        table(spark, examples[:700] + invalid_examples, LABELLED_SCHEMA),
        max_examples=400,
    )
    retrained_model = train_url_model(
        table(spark, examples[:700][::-1] * 2, LABELLED_SCHEMA), max_examples=400
    )
    predictions = judge_urls(
        table(spark, examples[700:], "url string, truth string"), model
    ).collect()

    assert np.mean([row.verdict == row.truth for row in predictions]) >= 0.98
    assert np.array_equal(model.host_weights, retrained_model.host_weights)


def test_single_class_model_predicts_that_class_and_handles_empty_input(spark):
    model = train_url_model(
        table(spark, [("http://a.example/", "block")], LABELLED_SCHEMA)
    )
    assert (
        judge_urls(table(spark, [("x://other",)], "url string"), model).first().verdict
        == "block"
    )
    assert judge_urls(table(spark, [], "url string"), model).collect() == []


def test_query_classifies_every_page(spark, sample_dir):
    urls = dict(stored(sample_dir, "pages", "page_id", "url"))
    result = queries.url_filter(spark, str(sample_dir)).collect()

    assert sorted(row.page_id for row in result) == sorted(urls)
    for row in result:
        _, host, path, *_ = urlsplit(urls[row.page_id])
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        expected_decision = (
            (rule.name, rule.verdict)
            if rule
            else (None, "block" if row.block_probability > 0.5 else "allow")
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            *expected_decision,
        )
