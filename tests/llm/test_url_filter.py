import random
import re
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from partnerledger.llm.url_filter import index_rules, classify_urls
from tests.llm.corpus import to_sorted_tuples, table, with_extra_columns

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    verdicts = classify_urls(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES), **options
    )
    return [
        tuple(row)
        for row in verdicts.orderBy("page_id")
        .select("host", "path", "rule", "verdict")
        .collect()
    ]


def matches_rule(rule: str, host: str, path: str) -> bool:
    rule_host, rule_path = re.fullmatch(r"([^/]*)(.*)", rule.removesuffix("$")).groups()
    host_globs = [rule_host.lower() or "*", f"*.{rule_host.lower()}"]
    return any(fnmatchcase(host, glob) for glob in host_globs) and fnmatchcase(
        path, rule_path + "*" * (rule[-1] != "$")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=1#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net/\nx": ("net", "/\nx", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "a://É.test/go/http://x.net/": ("É.test", "/go/http://x.net/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, cases, rules) == list(cases.values())


def test_indexed_lookup_matches_brute_force(spark, many_slices):
    rng = random.Random(1)

    def generate_address(labels):
        host = ".".join(rng.choices(labels, k=rng.randint(1, 3)))
        return host + "".join(
            f"/{segment}" for segment in rng.choices([*labels, ""], k=rng.randint(0, 2))
        )

    literals = ["ad", "ads", "a-d", "shop", "x+y", "ü"]
    addresses = [generate_address(literals) for _ in range(600)]
    patterns = {
        generate_address([*literals, "ad*", "*s"]) + rng.choice(["", "", "$"])
        for _ in range(120)
    } | {"*ho*/ü", "/a-d/"}
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)]
    expected = []
    for address in addresses:
        host, path = re.fullmatch(r"([^/]*)(.*)", address).groups()
        matches = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if matches_rule(rule, host, path)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        expected.append((host, path, rule, verdict))
    assert len({row[2] for row in expected}) > 25
    assert (
        run_url_filter(
            spark,
            [f"https://{address}" for address in addresses],
            rules,
            default="block",
        )
        == expected
    )


def test_indexes_each_rule_by_rarest_complete_token(spark):
    rules = [
        "shop.example.com/",
        "example.com/rare",
        "example.com/rare$",
        "*rare*.com/",
        "*rare*",
    ]
    tokens = table(
        spark, [("com",)] * 3 + [("example",)] * 2 + [("shop",)], "token string"
    )
    index = index_rules(
        table(spark, [(rule, "block") for rule in rules], RULES), tokens
    )
    assert dict(index.select("rule", "token").collect()) == dict(
        zip(rules, ["shop", "example", "rare", "com", ""])
    )


def test_blocks_on_ties_and_ignores_invalid_rules(spark):
    rules = [
        ("a.test/", "allow"),
        ("a.test/", "block"),
        ("a.test/", "block"),
        (None, "block"),
        ("", "block"),
    ]
    rules += [("a.test/x", None), ("a.test/x", "maybe")]
    long_path = "/x" * 50_000
    assert run_url_filter(
        spark, [f"http://a.test{long_path}", "http://b.test/"], rules
    ) == [
        ("a.test", long_path, "a.test/", "block"),
        ("b.test", "/", None, "allow"),
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_tables(spark):
    rows = [(1, "http://a.test/"), (1, "http://a.test/"), (None, None)]
    pages = with_extra_columns(
        table(spark, rows, PAGES), "token", "regex", "count", "host", "rule", "verdict"
    )
    rules = with_extra_columns(
        table(spark, [("test/", "block")], RULES), "host", "token"
    )
    result = classify_urls(pages, rules).select(
        "page_id", F.concat("token", "regex", "count"), "host", "rule", "verdict"
    )
    blocked_row = (1, "tokenregexcount", "a.test", "test/", "block")
    assert to_sorted_tuples(result.collect()) == [
        blocked_row,
        blocked_row,
        (None, "tokenregexcount", "", None, "allow"),
    ]
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert run_url_filter(spark, ["http://a.test/"], []) == [
        ("a.test", "/", None, "allow")
    ]
    with pytest.raises(ValueError):
        classify_urls(pages, rules, default="maybe")
