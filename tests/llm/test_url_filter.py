"""Tests for URL rules and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm import corpus
from tests.llm.corpus import table
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tillstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_bloom_filter,
    classify_urls,
    probe_bloom_filter,
)

RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "net", "/es/"),
    Rule(BLOCK, "net", "/es/"),
]


def pages(spark, urls):
    return table(spark, "pages", enumerate(urls))


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "HTTP://A.Example.COM/en/X?q": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", ALLOW),
        "https://example.com?x=/en/": ("example.com", "", None, ALLOW),
        "https://example.com:8080/en/": ("example.com:8080", "/en/", None, ALLOW),
        "x://É.net/es/a\nb#c://d": ("É.net", "/es/a\nb", "net/es/", BLOCK),
        "https://u@WWW.bad.org:443//a/?z=1&utm_source=x&b=2#top": (
            "u@www.bad.org:443",
            "//a/",
            None,
            BLOCK,
        ),
        "https://bad.org/a?b=2": ("bad.org", "/a", None, ALLOW),
        f"http://x.org/{'a' * 50_000}": ("x.org", f"/{'a' * 50_000}", None, ALLOW),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, ALLOW)),
    }
    blocklist = ["http://bad.org/a?b=2&z=1"] * 2 + [
        "https://badexample.com/en/1",
        "",
        None,
    ]
    duplicated_df = corpus.with_conflicting_columns(pages(spark, [*cases, *cases]))
    result_df = classify_urls(duplicated_df, pages(spark, blocklist), RULES)
    assert_same_rows(
        collect_tuples(result_df, "url", "host", "path", "rule", "verdict", "address"),
        [(url, *expected, "own address") for url, expected in cases.items()] * 2,
    )


def test_saturated_bloom_filter_gives_exact_verdicts_without_python_udfs(
    spark, like_a_cluster
):
    urls = [f"http://site.org/{i}" for i in range(1200)]
    result_df = classify_urls(
        pages(spark, urls + urls[:1] * 600), pages(spark, urls[::2]), max_blocks=1
    )
    blocked = [(url,) for url in urls[::2] + urls[:1] * 600]
    assert_same_rows(
        collect_tuples(result_df.filter(col("verdict") == BLOCK), "url"), blocked
    )
    plan = get_physical_plan(result_df)
    assert (
        "ShuffledHashJoin" in plan and "Python" not in plan and "MapInArrow" not in plan
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    addresses_df = spark.range(20_000).withColumn(
        "address", concat(lit("site.org/"), "id")
    )
    probed_df = probe_bloom_filter(
        addresses_df, build_bloom_filter(addresses_df.filter("id < 1600"), 100), 100
    )
    candidate_ids = [
        row_id for (row_id,) in collect_tuples(probed_df.filter("possible"), "id")
    ]
    assert set(range(1600)) <= set(candidate_ids) and len(candidate_ids) < 1600 + 100


def test_empty_tables(spark):
    pages_df = pages(spark, ["http://a.org/"])
    empty_df = pages(spark, [])
    assert collect_tuples(classify_urls(pages_df, empty_df), "verdict") == [(ALLOW,)]
    assert collect_tuples(classify_urls(empty_df, pages_df, RULES)) == []


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError):
        Rule("maybe", "com")
