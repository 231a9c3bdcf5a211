"""Allow or block pages by host and path rules, using a Bloom filter cascade instead of a join.

A URL can match only a few keys, each a host suffix plus a path prefix. The candidate keys of all pages form the
universe over which the cascade is exact. Pages are never shuffled, so host skew adds no cost.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.llm.bloom_cascade import BloomCascade
from boltgrid.llm.columns import (
    ascii_lower,
    null_to_empty,
    packed,
    unpack_row,
    url_host,
    url_path,
)
from boltgrid.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_RULE_MATCH_TYPE = "struct<length: int, verdict: string, rule: string>"
_RULE_SHAPE_TYPE = "struct<labels: int, path_length: int, verdict: string>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    unlisted: str = ALLOW,
    rules_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the best match, or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's; a null or empty path matches any. The longest rule wins, and block rules win ties. Unmatched
    pages get the ``unlisted`` verdict. More than ``rules_per_cascade`` rules are applied in several passes, which
    bounds the data sent to executors at once.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate pages get the same
    verdict and duplicate rules count once. Rules with no host, an unknown verdict or a non-empty path that does not
    start with a slash are ignored. Either table may be empty.
    """
    valid_rules = stage(_valid_rules(rules))
    candidate_keys = _candidate_rule_keys(valid_rules)
    num_passes = math.ceil(valid_rules.count() / rules_per_cascade)
    rows = packed(
        pages,
        host=url_host(url_col),
        path=url_path(url_col),
        best=F.lit(None).cast(_RULE_MATCH_TYPE),
    )
    universe = rows.select(F.explode(candidate_keys).alias("key"))
    rule_keys = valid_rules.select(
        _rule_key(F.col("host"), F.col("path"), F.col("verdict")).alias("key")
    )

    for pass_index in range(num_passes):
        cascade = BloomCascade.build(
            rule_keys.filter(F.pmod(F.hash("key"), F.lit(num_passes)) == pass_index),
            universe,
        )
        best_match = F.greatest(
            "best", F.array_max(F.filter(candidate_keys, cascade.contains))
        )
        rows = (stage(rows) if pass_index else rows).withColumn("best", best_match)
    return unpack_row(
        rows,
        "host",
        "path",
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(unlisted)),
    )


def _valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    has_host = (F.col("host") != "") & ~F.col("host").contains("/")
    return normalized.filter(
        has_host
        & F.left("path", F.lit(1)).isin("", "/")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a page's candidate keys by truncating its host and path to each distinct rule shape."""
    labels = F.array_size(F.split("host", r"\."))
    path_length = F.length("path")
    shapes = (
        rules.select(
            labels.alias("labels"), path_length.alias("path_length"), "verdict"
        )
        .distinct()
        .collect()
    )
    shapes_array = F.from_json(
        F.lit(json.dumps([shape.asDict() for shape in shapes])),
        f"array<{_RULE_SHAPE_TYPE}>",
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _rule_key(domain, F.left("path", shape["path_length"]), shape["verdict"])

    return F.transform(
        F.filter(shapes_array, lambda shape: shape["path_length"] <= F.length("path")),
        build_key,
    )


def _rule_key(host: Column, path: Column, verdict: Column) -> Column:
    """Encode a rule as a struct key that sorts by precedence."""
    rule = F.concat(host, path)
    return F.struct(
        F.length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
    )
