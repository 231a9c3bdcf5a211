"""Tests for exact deduplication by tree-merging digest runs, checked against grouping directly by text."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from boltgrid.llm.columns import ascii_lower
from boltgrid.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import preserves_input_columns, is_jvm_only, texts

LONG_TEXT = "long " * 100_000
ROWS = [
    *(
        (doc_id, "Hot" if doc_id % 3 == 0 else f"text {doc_id % 50}")
        for doc_id in range(200)
    ),
    *enumerate(
        [
            None,
            "",
            "hOT",
            "É",
            "é",
            "Éa",
            "ÉA",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT.upper() + "A",
        ],
        start=200,
    ),
    *[
        (300, "twice"),
        (300, "twice"),
        (None, "hot"),
        (None, "alone"),
        (-(2**63), "text 1"),
    ],
]


@pytest.mark.parametrize(
    "keep, partitions, bits",
    [("largest", 1, 4), ("largest", 11, 1), ("smallest", 19, 2)],
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, keep, partitions, bits
):
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text in ROWS]

    def build_expected_row(doc_id, text):
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = (max if keep == "largest" else min)(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return doc_id, keep_id, len(ids), sha256(text).hexdigest()

    docs = texts(spark, ROWS).repartition(partitions)
    rows = find_exact_duplicates(
        docs, ascii_lower(F.col("text")), keep=keep, bits_per_round=bits
    ).collect()
    assert Counter((*row[:3], row.text_sha256) for row in rows) == Counter(
        build_expected_row(*row) for row in normalized
    )
    assert Counter(row.text_sha256 for row in rows if row.kept) == Counter(
        {row.text_sha256 for row in rows}
    )
    assert all(row.doc_id == row.keep_id for row in rows if row.kept)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("the same for every text"))
    rows = find_exact_duplicates(
        texts(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    ).collect()
    assert {row.doc_id: row.keep_id for row in rows} == {1: 1, 2: 2, 3: 1}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(texts(spark, [])).collect() == []


def test_keeps_one_full_row_per_text_despite_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    deduplicated = drop_exact_duplicates(texts(spark, rows))
    actual = deduplicated.collect()
    assert len(actual) == 4 and {row[:2] for row in actual} == {
        (1, "a"),
        (2, "b"),
        (None, "c"),
        (3, None),
    }
    assert preserves_input_columns(actual) and is_jvm_only(deduplicated)
    assert drop_exact_duplicates(texts(spark, [])).collect() == []
