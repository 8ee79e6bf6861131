"""Tests for URL rules and path templates, using synthetic URLs."""

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.urls import filter_urls
from nightledger.operators.rows import create_small_df
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns


def apply_url_rules(spark, rows, rules=()):
    pages = with_conflicting_columns(
        create_small_df(spark, rows, "url string, bad boolean")
    )
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("host", "shape", "learned", "verdict")}
    )
    result = filter_urls(pages, F.col("bad"), rules).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    return {row.url: row for row in result}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 50_000
    expected = {
        "http://A.Example.COM/en/1?q=/x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://É.net/fr#/": ("É.net", "/fr", None, "allow"),
        f"http://a.org{deep_path}": ("a.org", deep_path, None, "allow"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    rows_by_url = apply_url_rules(
        spark, [(url, None) for url in [*expected, None]], queries.URL_RULES
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows_by_url.items()
    } == expected


def test_templates_generalise_merge_and_block_paths(large_spark):
    slugs = [a + b for a in "ghijk" for b in "lmnopqrs"]
    rows = [(f"http://a.org/news/{slug}", False) for slug in slugs]
    rows += [
        (f"http://a.org/{part}/{n}.html", True)
        for part in ("ads", "buy")
        for n in range(20)
    ]
    rows += [
        (f"http://b.org/{s}/{action}", action == "print")
        for s in slugs
        for action in ("view", "print")
    ]
    rows += [
        (f"http://c.org/{part}/{n}", n == 0) for part in ("x", "y") for n in range(20)
    ]
    rows += [("http://a.org/ads/999.html", None), ("http://b.org/unseen/print", None)]
    rows += [("http://c.org/z/1/deeper", True)]
    rows_by_url = apply_url_rules(large_spark, rows)
    expected = {
        "a.org/news/gl": ("/news/*", "allow"),
        "a.org/ads/999.html": ("/ads/*", "block"),
        "b.org/gl/view": ("/*/view", "allow"),
        "b.org/unseen/print": ("/*/print", "block"),
        "c.org/x/0": ("/*/*", "allow"),
        "c.org/z/1/deeper": ("/*/*/*", "allow"),
    }
    actual = {url: rows_by_url[f"http://{url}"] for url in expected}
    assert {url: (row.template, row.verdict) for url, row in actual.items()} == expected
    # The two bad path prefixes of a.org are merged and scored on their combined 40 pages.
    host_bad_rate = (40 + 2 * 83 / 201) / (80 + 2)
    assert rows_by_url["http://a.org/buy/1.html"].purity == pytest.approx(
        (40 + 2 * host_bad_rate) / 42
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, []) == {}


def test_query_classifies_every_page_without_python_udfs(spark, large_data):
    verdicts_df = queries.url_verdicts(spark, large_data)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    rows = verdicts_df.collect()
    assert len(rows) == queries.read_table(spark, large_data, "pages").count()
    for row in (row for row in rows if row.rule is None):
        is_spam = any(word in row.host for word in queries.SPAM_WORDS)
        assert row.verdict == ("block" if is_spam else "allow")
