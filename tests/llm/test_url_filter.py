"""Tests for URL filtering. All hosts in this file are fictitious."""

import random

import pytest

from earshot.llm import queries
from earshot.llm.settings import URL_RULES
from earshot.llm.url_filter import UrlRule, fit_url_model, classify_urls
from earshot.session import create_local_df
from tests.helpers import collect_by_key
from tests.llm.samples import (
    has_conflicting_columns_intact,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def examples(spark, seed: int, count: int):
    """Generate labelled URLs. One in five is blocked and has a spam keyword in its host or path."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        domain, path_segment, *_ = make_prose(rng.random(), 5).lower().split()
        blocked = i % 5 == 0
        if blocked and i % 2:
            domain += rng.choice(["casino", "pills"])
        elif blocked:
            path_segment += "-jackpot"
        host = f"{domain}.{rng.choice(['test', 'example'])}"
        rows.append((f"https://{host}/{path_segment}/{i}", blocked))
    return create_local_df(spark, rows, LABELLED_URL_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = create_local_df(
        spark,
        [(None, True), ("http://a.test/", None), ("", False)],
        LABELLED_URL_SCHEMA,
    )
    return fit_url_model(examples(spark, 1, 300).union(edge_cases_df))


def test_model_generalizes_to_unseen_urls(spark, model):
    classified_df = classify_urls(examples(spark, 2, 500), model)
    assert classified_df.filter("(verdict = 'block') != blocked").count() <= 5


def test_url_parsing_and_rule_matching(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://net/\nx://y": ("net", "/\nx://y", "net/", "block"),
        "x://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    }
    classified_df = classify_urls(
        create_local_df(spark, zip(expected), "url string"), None, URL_RULES
    )
    assert (
        collect_by_key(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_rules_override_model_and_first_rule_wins_ties(spark, model):
    urls_df = create_local_df(
        spark, [["http://casino.test/a"], ["http://casino.test/b"]], "url string"
    )
    rules = [UrlRule("allow", "test", "/a"), UrlRule("block", "test", "/a")]
    classified_df = classify_urls(urls_df, model, rules)
    assert collect_by_key(classified_df, "path", "verdict") == {
        "/a": "allow",
        "/b": "block",
    }


def test_handles_edge_case_rows(spark, model):
    urls = [
        None,
        "",
        "http://a.test/" + make_prose(1, 50_000),
        "http://b.test",
        "http://b.test",
    ]
    urls_df = with_conflicting_columns(
        create_local_df(spark, zip(urls, urls), "url string, host string")
    )
    classified_df = classify_urls(urls_df, model, URL_RULES)
    assert classified_df.filter(
        "block_score BETWEEN 0 AND 1 AND verdict IS NOT NULL"
    ).count() == len(urls)
    assert classified_df.columns.count("host") == 1 and has_conflicting_columns_intact(
        classified_df
    )
    assert classify_urls(urls_df.limit(0), model).isEmpty()


def test_fit_returns_none_without_both_classes(spark):
    assert fit_url_model(examples(spark, 1, 20).filter("blocked")) is None
    assert fit_url_model(examples(spark, 1, 0)) is None


def test_classifies_every_stored_page(spark, sample_dir):
    classified_df = queries.classify_page_urls(
        spark, sample_dir, examples(spark, 1, 50)
    )
    verdicts = collect_by_key(classified_df, "page_id", "verdict")
    assert sorted(zip(verdicts)) == sorted(
        read_stored_rows(sample_dir, "pages", "page_id")
    )
    assert set(verdicts.values()) == {"allow", "block"}
