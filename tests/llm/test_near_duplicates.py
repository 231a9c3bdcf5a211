"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from boltgrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from boltgrid.llm.tiles import assign_block_tiles
from tests.llm.corpus import (
    preserves_input_columns,
    generate_text,
    shingle_set,
    spaced,
    texts,
    words,
)


def reference_duplicate_groups(rows, width):
    shingle_sets, labels = [
        (n, shingle_set(spaced(text), width)) for n, text in rows
    ], {n: n for n, _ in rows}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and labels[a] != labels[b]
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b) > 0
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                n: min_label if label == max_label else label
                for n, label in labels.items()
            }
    return Counter(
        (n, len(shingles), labels[n], labels[n] == n) for n, shingles in shingle_sets
    )


def mutate_words(tokens, num_edits, rng):
    edit_positions = rng.sample(range(len(tokens)), num_edits)
    return " ".join(
        f"{word}{rng.randrange(2)}" if i in edit_positions else word
        for i, word in enumerate(tokens)
    )


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_groups_match_reference_for_skewed_buckets_chains_and_edge_cases(
    request, session
):
    spark = request.getfixturevalue(session)
    rng = random.Random(9)
    chain = words(400, "chain")
    edge = words(104, "edge")
    long = words(40_000, "long")
    doc_texts = [
        *(
            mutate_words(words(100, "copies"), rng.randint(1, 5), rng)
            for _ in range(150)
        ),
        *(
            f"{generate_text(80, 'licence')} {generate_text(rng.randint(8, 40), n)}"
            for n in range(150)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(part)
            for part in (
                edge[:83],
                edge[:103],
                edge[:20:-1],
                edge[::-1],
                long,
                long[:-5000],
            )
        ),
        *[None, "", " \n", "one", "ONE\t", "one two", "É", "é", "a a a a a", "a a a a"],
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(doc_texts)), doc_texts),
        (None, "one"),
        (2**63 - 1, "one"),
    ]
    rows += [
        rows[0],
        (700, generate_text(50, "x")),
        (700, generate_text(50, "y")),
        (701, generate_text(51, "y")),
        (702, generate_text(50, "x")),
    ]
    actual = find_near_duplicates(
        texts(spark, rows), SimilarityConfig(shingle_words=4, block_shingles=4096)
    ).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_groups(rows, 4)


def test_tiles_cover_cross_component_pairs_without_replicating_large_component(spark):
    rng = random.Random(10)
    members = [(n, 100, 0, -1, 0 if n < 600 else n) for n in range(605)]
    members += sorted(
        {
            (n, 100, rng.randint(1, 6), -2, n - n % 2)
            for n in range(700, 760)
            for _ in range(2)
        }
    )
    schema = "id long, n_shingles long, bucket long, leader long, component long"
    rows = assign_block_tiles(
        spark.createDataFrame(members, schema), block_load=10 * 512
    ).collect()
    covered = {
        frozenset((a.id, b.id))
        for a in rows
        for b in rows
        if a.tile == b.tile and a.probe and b.target
    }
    assert {
        frozenset((a[0], b[0]))
        for a, b in combinations(members, 2)
        if a[2] == b[2] and a[4] != b[4]
    } <= covered
    assert (
        max(Counter(row.tile for row in rows).values()) < 40
        and sum(row.id < 600 for row in rows) == 600
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(50, 1)),
        (1, generate_text(52, 1)),
        (2, generate_text(50, 2)),
        (2, generate_text(50, 2)),
        (None, "x"),
        (4, None),
        (5, None),
    ]
    deduped = drop_near_duplicates(texts(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        [1, 2, None, 4, 5]
    ) and preserves_input_columns(deduped)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(texts(spark, [])).collect() == []
