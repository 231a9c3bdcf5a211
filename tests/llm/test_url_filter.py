"""Tests for Bloom filter cascades and URL rules. All hosts are fictitious."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boltgrid.llm.bloom_cascade import BloomCascade
from boltgrid.llm.queries import URL_RULES
from boltgrid.llm.url_filter import classify_urls
from tests.llm.corpus import preserves_input_columns, is_jvm_only, table

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    return classify_urls(
        table(spark, zip(urls), "url string"),
        table(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(spark):
    universe_df = spark.range(30_000).select((F.col("id") % 20_000).alias("key"))
    cascade = BloomCascade.build(spark.range(0, 25_000, 10).toDF("key"), universe_df)
    key = F.col("key")
    assert (
        len(cascade.levels) > 2
        and sum(8 * len(level.words) for level in cascade.levels) < 2 * 2500
    )
    assert (
        universe_df.filter(
            cascade.levels[0].might_contain(key) & (key % 10 != 0)
        ).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(key) != (key % 10 == 0)).isEmpty()


def test_applies_longest_matching_rule_without_join(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/http://a.net/": (
            "É.org",
            "/fr/http://a.net/",
            "org/fr/",
            "allow",
        ),
        f"http://{'a.' * 50_000}example.com/de/": (
            f"{'a.' * 50_000}example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    result_df = run_url_filter(spark, [*cases, *cases], URL_RULES)
    rows = result_df.collect()
    assert Counter((row.url, row[-4:]) for row in rows) == Counter([*cases.items()] * 2)
    assert preserves_input_columns(rows) and is_jvm_only(result_df)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_multi_pass_filtering_matches_brute_force_reference(spark):
    rng = random.Random(2)

    def make_url_parts():
        labels = rng.choices("abc", k=rng.randint(1, 4))
        segments = rng.choices(["/x", "/y"], k=rng.randrange(3))
        return ".".join(labels), "".join(segments)

    rules = [(*make_url_parts(), rng.choice(["allow", "block"])) for _ in range(60)]
    url_parts = [make_url_parts() for _ in range(400)]
    invalid = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/x", None),
        ("a", "/x", "maybe"),
        ("a.", "b", "block"),
    ]

    def reference_classify(host, path):
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, "block", None))[1:]

    input_rules = [
        (host.upper(), path or None, verdict) for host, path, verdict in rules
    ] + invalid
    urls = [f"http://{host}{path}" for host, path in url_parts]
    rows = run_url_filter(
        spark, urls, input_rules, unlisted="block", rules_per_cascade=25
    ).collect()
    assert len(rows) == 400 and all(
        (row.verdict, row.rule) == reference_classify(row.host, row.path)
        for row in rows
    )


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), (["http://a.net/"], [])])
def test_handles_empty_urls_or_rules(spark, urls, rules):
    assert [row.verdict for row in run_url_filter(spark, urls, rules).collect()] == [
        "allow"
    ] * len(urls)
