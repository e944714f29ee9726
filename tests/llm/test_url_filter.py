"""Tests for URL classification against brute-force rule matching."""

import random

import pytest

from chartlake.llm.url_filter import classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize("prefix_bytes", [1, 4, 8])
def test_longest_matching_rule_applies_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("ab/", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages, expected = [], []
    for page_id in range(600):
        host, path = generate_host_and_path(5, 5)
        matches = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        pages.append((page_id, f"https://{host.upper()}{path}?q=1", "clash"))
        expected.append(
            (page_id, host, path, *max(matches, default=(None, "review"))[-2:])
        )
    pages = make_df(spark, pages, "page_id long, url string, rule string")
    result_df = classify_urls(
        pages, make_df(spark, rules, RULES_SCHEMA), "review", prefix_bytes
    )
    assert_same_rows(result_df, expected)


def test_incomplete_rules_and_long_urls(spark):
    host = "x." * 5000 + "a.com"
    path = "/" + "y" * 50_000
    pages_df = make_df(
        spark, [(1, f"http://{host}{path}"), (2, "http://a.com"), (3, None)], "pages"
    )
    rules = [
        ("A.com", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/yyyy"),
    ]
    assert_same_rows(
        classify_urls(pages_df, make_df(spark, rules, RULES_SCHEMA)).select(
            "page_id", "rule", "verdict"
        ),
        [(1, "a.com", "block"), (2, "a.com", "block"), (3, None, "allow")],
    )


def test_duplicate_pages_each_get_default_verdict_without_rules(spark):
    pages_df = make_df(spark, [(1, "http://a.com/b")] * 3, "pages")
    result_df = classify_urls(pages_df, make_df(spark, [], RULES_SCHEMA))
    assert_same_rows(result_df, [(1, "a.com", "/b", None, "allow")] * 3)
