"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
import re

import pytest

from meterlake.llm import queries, statements
from meterlake.llm.url_filter import apply_url_rules, apply_bloom_filter
from meterlake.session import create_small_df
from tests.llm.corpus import (
    assert_matches_sql,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


def run_url_filter(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, {"page_id": "bigint", "url": "string"})
    )
    return apply_url_rules(
        pages_df, create_small_df(spark, rules, RULE_SCHEMA), **options
    )


def test_edge_case_urls_and_rules_have_expected_verdicts(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (
            "http://M.Example.NET/en/A?q=/#f",
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        ("a://net/b://org/fr/", "net", "/b://org/fr/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.test", "a.test", "", "test", "block"),
        (
            "http://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    edge_case_rules = [
        ("TEST", None, "allow"),
        ("test", "", "block"),
        (None, "/", "block"),
    ]
    edge_case_rules += [("internet", "/", None), ("inter", "net/", "block")]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]

    result_df = run_url_filter(
        spark,
        [(n, case[0]) for n, case in rows],
        [*queries.URL_RULES, *edge_case_rules],
    )

    assert_same_rows(collect_tuples(result_df), [(n, *case[1:]) for n, case in rows])


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 64], ids=["roomy filter", "overfull filter"]
)
def test_verdicts_match_brute_force_reference(spark, filter_bytes):
    rng = random.Random(4)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path(5) for _ in range(600)]

    def match_rule(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(longest), rules[longest]) if longest else (None, "block")

    pages = [(n, f"https://{host}{path}") for n, (host, path) in enumerate(urls)]
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    result_df = run_url_filter(
        spark, pages, rule_rows, default="block", max_filter_bytes=filter_bytes
    )

    assert collect_tuples(result_df) == [
        (n, *url, *match_rule(*url)) for n, url in enumerate(urls)
    ]


def test_normalization_prevents_rule_bypass_by_equivalent_urls(spark):
    cases = [
        ("http://guest@Bad.NET.:8080", "bad.net", "/", "net/", "block"),
        ("http://bad.%4Eet:/", "bad.net", "/", "net/", "block"),
        ("http://example.net/en/../x", "example.net", "/x", "net/", "block"),
        ("http://example.net/en/%2e%2E/../..", "example.net", "/", "net/", "block"),
        (
            "http://example.com//./%64e/.",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "http://example.net/é/../en/",
            "example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.com/de%2f%c3%a9%zz%",
            "example.com",
            "/de%2F%C3%A9%zz%",
            None,
            "allow",
        ),
        ("http://bad.net@[::1]:80/%2564", "[::1]", "/%2564", None, "allow"),
        ("http://a.test/.hidden", "a.test", "/.hidden", "a.test/.", "block"),
        (
            "http://a.test" + "/x/.." * 20_000 + "/open",
            "a.test",
            "/open",
            None,
            "allow",
        ),
        (None, "", "/", None, "allow"),
    ]
    rules = [*queries.URL_RULES, ("A.test.:443", "//%2E", "block")]

    result_df = run_url_filter(
        spark, [(n, case[0]) for n, case in enumerate(cases)], rules, normalize=True
    )

    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    assert collect_tuples(result_df) == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookups_df = spark.range(100_000).selectExpr(
        "id", "concat('host', id, '/') AS rule"
    )

    candidates_df = apply_bloom_filter(
        lookups_df, lookups_df.filter("id < 3200"), blocks=100
    )

    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert true_positives == 3200 and false_positives < 300


def test_handles_empty_pages_or_rules(spark):
    assert collect_tuples(run_url_filter(spark, [], queries.URL_RULES)) == []
    assert collect_tuples(run_url_filter(spark, [(1, "x://a.net/")], [])) == [
        (1, "a.net", "/", None, "allow")
    ]


def test_sample_table_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)

    assert not re.search("Python|Arrow|html|NestedLoop", get_executed_plan(result_df))
    assert_matches_sql(
        result_df, statements.LONGEST_MATCHING_RULES_SQL, sample_dir, "pages"
    )
