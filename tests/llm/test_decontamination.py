"""Tests for containment-based benchmark decontamination, checked against a brute-force all-pairs reference."""

import random
import re
from collections import Counter

import pytest

from boltgrid.llm.decontamination import (
    ContainmentConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.llm.corpus import (
    preserves_input_columns,
    generate_text,
    shingle_set,
    table,
    texts,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    shingled_items = [
        (item_id, shingle_set(tokenize(text), 5), min(len(tokenize(text)), 5))
        for item_id, text in items
        if tokenize(text)
    ]
    leaks = {}
    for doc_id, text in docs:
        doc_shingles = {
            width: shingle_set(tokenize(text), width)
            for width in {width for *_, width in shingled_items}
        }
        for item_id, item_shingles, width in shingled_items:
            if 100 * (overlap := len(item_shingles & doc_shingles[width])) >= 80 * len(
                item_shingles
            ):
                leaks[doc_id, item_id] = max(
                    overlap / len(item_shingles), leaks.get((doc_id, item_id), 0)
                )
    return Counter((*pair, containment) for pair, containment in leaks.items())


@pytest.mark.parametrize("index_bytes", [2**28, 20_000])
def test_finds_complete_truncated_and_split_items_of_any_size(spark, index_bytes):
    rng = random.Random(11)
    items = [
        (size, generate_text(size, size))
        for size in (1, 3, 5, 6, 7, 9, 14, 20, 21, 37, 54, 300)
    ]
    docs = []
    for size, _ in items * 8:
        item_words = words(size, size)[
            : size - rng.choice([0, 0, 1, (size - 4) // 5, size // 5 + 1])
        ]
        split_at = rng.randrange(size)
        parts = [
            generate_text(rng.randrange(300), "a"),
            *item_words[:split_at],
            generate_text(rng.choice([0, 0, 90]), "b"),
            *item_words[split_at:],
        ]
        docs.append((len(docs), " ".join(parts)))
    items += [
        (None, "Où est l’été, ce soir?"),
        (400, None),
        (401, " ?! "),
        (14, generate_text(13, 14)),
        items[3],
    ]
    docs += [
        (900, f"{generate_text(100_000, 'long')} {generate_text(14, 14)}"),
        (None, "— OÙ\nEST L'ÉTÉ\xa0CE SOIR."),
        docs[0],
    ]
    docs += [(901, None), (902, ""), (903, " ?! "), (904, generate_text(2, 3))]
    actual = find_leaks(
        texts(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        ContainmentConfig(index_bytes=index_bytes),
    ).collect()
    expected = reference_contamination(docs, items)
    assert Counter(map(tuple, actual)) == expected and {0.8, 1.0} < {
        containment for *_, containment in expected
    }


def test_flags_or_drops_leaks_and_preserves_clean_documents(spark):
    docs = texts(
        spark,
        [
            (1, f"{generate_text(20, 2)} {generate_text(20, 1)}"),
            *[(2, generate_text(10, 1))] * 2,
            (3, None),
            (None, generate_text(20, 1)),
        ],
    )
    leaks = find_leaks(
        docs,
        table(
            spark, [(1, generate_text(20, 1)), (2, generate_text(20, 2))], ITEM_SCHEMA
        ),
    )
    flagged = flag_leaks(docs, leaks).collect()
    clean = drop_leaks(docs, leaks).collect()
    assert Counter(
        (row.doc_id, row.contaminated, row.containment, *row.item_ids)
        for row in flagged
    ) == {
        (1, True, 1.0, 1, 2): 1,
        (2, False, 0.0): 2,
        (3, False, 0.0): 1,
        (None, True, 1.0, 1): 1,
    }
    assert sorted(row.doc_id for row in clean) == [2, 2, 3] and preserves_input_columns(
        flagged + clean
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a b")])]
)
def test_finds_no_leaks_when_either_input_has_no_words(spark, docs, items):
    assert (
        find_leaks(texts(spark, docs), table(spark, items, ITEM_SCHEMA)).collect() == []
    )
