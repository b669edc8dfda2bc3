"""Tests that sweep-based URL rule matching agrees with brute force. All hosts are synthetic."""

import random

from dockledger.llm.queries import URL_RULES
from dockledger.llm.url_filter import apply_url_rules, rule_table
from tests.support import assert_same_rows, frame, collect_rows

DDL = "page_id bigint, url string"


def brute_force_match(host, path, rules):
    matches = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return max(matches)[:1:-1] if matches else (None, "review")


def test_nested_rules_and_skewed_host_across_partitions(spark, as_if_large):
    rng = random.Random(9)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/😀", "/" + "z" * 9], k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    url_parts = [random_host_and_path() for _ in range(600)] + [("a.a", "/x")] * 300
    pages = [
        (i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(url_parts)
    ]
    result_df = apply_url_rules(
        frame(spark, DDL, pages), rule_table(spark, rules), default="review"
    )
    expected = [
        (i, *parts, *brute_force_match(*parts, rules))
        for i, parts in enumerate(url_parts)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_edge_case_urls_and_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "HTTP://WWW.Example.COM/en/a#b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "x://m.example.com/en/?a://b": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://É.example.net/fr/\n": ("É.example.net", "/fr/\n", "net/fr/", "block"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        ":///es/": ("", "/es/", None, "allow"),
    }
    invalid_rules = [("block", None, "/"), (None, "net", "/"), ("block", "", "")]
    pages_df = frame(spark, DDL, [(None, url) for url in cases] * 2)
    result_df = apply_url_rules(
        pages_df, rule_table(spark, [*URL_RULES, *URL_RULES, *invalid_rules])
    )
    assert_same_rows(
        collect_rows(result_df), [(None, *expected) for expected in cases.values()] * 2
    )


def test_empty_rules_apply_default_verdict(spark):
    result_df = apply_url_rules(
        frame(spark, DDL, [(1, "http://a/b")]), rule_table(spark, []), "block"
    )
    assert collect_rows(result_df) == [(1, "a", "/b", None, "block")]
