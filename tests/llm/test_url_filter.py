"""Test manual URL rules and templates learnt from synthetic sites."""

import random

from pyspark.sql import functions as F

from riskframe.llm.queries import URL_RULES
from riskframe.llm.url_filter import classify_urls
from tests.builders import get_physical_plan
from tests.llm.samples import sort_rows, generate_text


def run_url_filter(spark, rows, rules=()):
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    colliding_cols = [
        F.lit("mine").alias(name) for name in ("host", "path", "count", "shape", "rule")
    ]
    return classify_urls(pages.select("*", *colliding_cols), F.col("bad"), rules)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://example.com/de/://org": (
            "example.com",
            "/de/://org",
            "example.com/de/",
            "block",
        ),
        "\n://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(
        spark, [(i, url, None) for i, url in enumerate(cases)], URL_RULES
    )
    assert {row[0]: row[1:5] for row in result.collect()} == dict(
        enumerate(cases.values())
    )
    assert not any(
        word in get_physical_plan(result) for word in ("Python", "Arrow", "NestedLoop")
    )


def test_unlabelled_pages_inherit_template_verdict(spark):
    # URL pattern -> (fraction of bad pages, expected template, expected verdict).
    cases = {
        "a.test/en/news/{n}": (0.05, "/*/news/{n}", "allow"),
        "a.test/de/news/{n}/": (0.05, "/*/news/{n}", "allow"),
        "a.test/en/tag/{word}": (0.95, "/*/tag/*", "block"),
        "a.test/de/tag/{word}": (0.95, "/*/tag/*", "block"),
        "b.test/tag/{word}": (0.0, "/tag/*", "allow"),
        "b.test/go/{n:x}-0000aaaa/a/b/c": (1.0, "/go/{id}/a/b/c", "block"),
        "b.test/new/page{n}.html": (None, "/new/page{n}.html", "allow"),
    }
    rng, rows, expected = random.Random(0), [], {}
    for pattern, (bad_rate, *outcome) in cases.items():
        for i in range(60):
            url = pattern.format(
                n=rng.randrange(10**6), word=generate_text(len(rows), 1)
            )
            labelled = bad_rate is not None and i < 40
            expected[len(rows)] = tuple(outcome)
            rows.append(
                (len(rows), f"https://{url}", i < 40 * bad_rate if labelled else None)
            )
    result = run_url_filter(spark, rows).collect()
    assert {row.page_id: (row.template, row.verdict) for row in result} == expected


def test_template_blocking_requires_enough_samples_and_rules_take_precedence(spark):
    rows = [(1, f"http://few.org/x/{i}", True) for i in range(2)]
    rows += [(2, f"http://many.org/x/{i}", True) for i in range(20)]
    rows += [(3, f"http://many.org/fr/{i}", True) for i in range(20)]
    verdicts = {
        (row.page_id, row.verdict)
        for row in run_url_filter(spark, rows, URL_RULES).collect()
    }
    assert verdicts == {(1, "allow"), (2, "block"), (3, "allow")}


def test_handles_duplicate_rows_null_ids_and_long_urls(spark):
    path = "/abcdef" * 20_000
    rows = [(1, "http://a/b", None)] * 2 + [
        (None, None, True),
        (2, f"http://a{path}", False),
    ]
    actual = [(row.page_id, row.path) for row in run_url_filter(spark, rows).collect()]
    assert sort_rows(actual) == sort_rows([(1, "/b"), (1, "/b"), (None, ""), (2, path)])


def test_empty_input(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
