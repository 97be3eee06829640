from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_job_matches_sql, make_df, get_executed_plan
from wagebasket.llm import jobs, url_filter
from wagebasket.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls


def test_url_verdicts_job_matches_sql(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.url_verdicts, sample_dir)


def test_classifies_edge_case_urls(spark):
    long_path = "/x" * 50_000
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, ALLOW),
        (
            "h://É.Example.ORG/es/A#b",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("h://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        (
            "h://example.org/en/14?u=h://x.com",
            "example.org",
            "/en/14",
            "example.org/en/1",
            BLOCK,
        ),
        ("h://example.org/es", "example.org", "/es", "org/", ALLOW),
        ("h://example.org/es", "example.org", "/es", "org/", ALLOW),
        (f"://com/de{long_path}", "com", f"/de{long_path}", "com/de/", BLOCK),
    ]
    pages = make_df(
        spark, [row[:1] for row in expected], "url string", clashing="host verdict"
    )
    classified = classify_urls(pages, jobs.URL_RULES)
    assert_same_rows(classified.collect(), expected)
    assert "Exchange" not in get_executed_plan(classified)
    assert classify_urls(pages.limit(0), []).isEmpty()


@pytest.mark.parametrize("chars_per_trie", [150, url_filter.MAX_RULE_CHARS])
def test_trie_lookup_matches_brute_force(spark, monkeypatch, chars_per_trie):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARS", chars_per_trie)
    rng = random.Random(0)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=6)))[: rng.randrange(2 * depth)],
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3))
        for _ in range(80)
    ]
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(1000)):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        *_, verdict, rule_name = max(matching_rules, default=(BLOCK, None))
        expected.append((f"http://{host}{path}", host, path, rule_name, verdict))
    pages = make_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(classify_urls(pages, rules, default=BLOCK).collect(), expected)


def test_rejects_invalid_rules(spark):
    pages = make_df(spark, [], "url string")
    with pytest.raises(ValueError, match="needs a host"):
        classify_urls(pages, [UrlRule("deny", "org")])
