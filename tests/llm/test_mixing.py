"""Tests for Pareto order sampling against a pure-Python reference that sorts each source."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from boltgrid.functions.draws import uniform_from_keys
from boltgrid.llm.columns import word_count
from boltgrid.llm.mixing import MixSettings, mix_sources, repeat_rows
from boltgrid.llm.queries import MIX, round_robin_weights
from tests.llm.corpus import preserves_input_columns, is_jvm_only, table

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_pareto_sample(rows, budget):
    """Return the document IDs that Pareto sampling selects from one source for a given size budget."""
    rows, low, high = [row for row in rows if row.size], 0.0, 1.0
    for _ in range(80):
        scale = (low + high) / 2
        exceeds_budget = (
            sum(min(scale * row.size**0.5, 1) * row.size for row in rows) > budget
        )
        low, high = (low, scale) if exceeds_budget else (scale, high)

    def pareto_rank(row):
        inclusion_prob = min(scale * row.size**0.5, 1)
        return row.draw / (1 - row.draw) * (1 - inclusion_prob) / inclusion_prob

    sampled_ids = set()
    for _, tied_rows in groupby(sorted(rows, key=pareto_rank), pareto_rank):
        tied_rows = list(tied_rows)
        group_size = sum(row.size for row in tied_rows)
        if group_size / 2 > budget:
            break
        sampled_ids = sampled_ids | {row.doc_id for row in tied_rows}
        budget = budget - group_size
    return sampled_ids


def test_redistributes_targets_and_pareto_samples_each_source(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice(["B", "a", "a", "a", "é", "é", None]),
            int(rng.paretovariate(1.2) * 20),
        )
        for n in range(900)
    ]
    rows += [
        (900, "a", None),
        (901, "a", 0),
        (902, "zero", -5),
        (None, "a", 30),
        (903, "a", 40),
        (903, "a", 40),
    ]
    docs_df = table(spark, rows, SIZED_DOC_SCHEMA)
    mixed_df = mix_sources(docs_df, round_robin_weights(docs_df), F.col("size"), MIX)
    mixed_rows = mixed_df.withColumn(
        "draw", uniform_from_keys(F.lit(0), F.col("doc_id"))
    ).collect()
    assert (
        len(mixed_rows) == len(rows)
        and preserves_input_columns(mixed_rows)
        and is_jvm_only(mixed_df)
    )

    weights = {"B": 3, "a": 1, "zero": 2, "é": 3, None: 1}
    sizes = {
        source: sum(row.size for row in mixed_rows if row.source == source)
        for source in weights
    }
    capped_sources = set()
    for _ in weights:
        remaining = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped_sources
        )
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        capped_sources |= {
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        }
    assert {"B", "zero"} <= capped_sources < set(weights)

    for source, weight in weights.items():
        group, target = [row for row in mixed_rows if row.source == source], min(
            scale * weight, 2 * sizes[source]
        )
        full_epochs = math.floor(target / (sizes[source] or 1))
        sampled_ids = reference_pareto_sample(
            group, target - full_epochs * sizes[source]
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert all(
            row.copies == full_epochs + (row.doc_id in sampled_ids) <= 2
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )

    rerun = mix_sources(
        docs_df.repartition(7), round_robin_weights(docs_df), F.col("size"), MIX
    ).collect()
    assert Counter((row.doc_id, row.taken) for row in rerun) == Counter(
        (row.doc_id, row.taken) for row in mixed_rows
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )
    size = F.when(F.col("doc_id") == 0, 5000).otherwise(1 + F.col("doc_id") % 2 * 3)
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    mixed_df = mix_sources(
        docs_df, weights_df, size, MixSettings(total_share=0.4, size_exponent=1)
    )
    sampling_rates = dict(mixed_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.1, 4: 0.4, 5000: 1.0}, abs=0.01)


def test_excludes_unweighted_sources_and_expands_copies_into_rows(spark):
    rows = [
        (1, "a", "one two\xa0two\vthree"),
        (2, "a", None),
        (3, "b", "word " * 200_000),
        (4, "c", ""),
        (5, "d", "x"),
    ]
    docs_df = table(spark, rows, "doc_id bigint, source string, text string")
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None), ("c", 1.0), ("e", 9.0)],
        "source string, weight double",
    )
    mixed_df = mix_sources(
        docs_df, weights, word_count("text"), MixSettings(max_epochs=3)
    )
    repeated = repeat_rows(mixed_df, "copies").collect()
    assert Counter((row.doc_id, row.size) for row in repeated) == {
        (1, 3): 3,
        (2, 0): 3,
    } and preserves_input_columns(repeated)


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SIZED_DOC_SCHEMA)
    assert (
        mix_sources(docs_df, round_robin_weights(docs_df), F.col("size")).collect()
        == []
    )
