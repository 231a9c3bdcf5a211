"""Tests for batched shingle hashing, set overlaps and SuperMinHash against unbatched reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boltgrid.llm.overlaps import overlap_matrix
from boltgrid.llm.shingles import Ragged, shingles, hash_whitespace_tokens, text_slices
from boltgrid.llm.superminhash import (
    NUM_SLOTS,
    band_keys,
    band_width,
    shuffle_step,
    compute_signatures,
)
from tests.llm.corpus import shingle_set, spaced

_TEXT_FRAGMENTS = [" ", "\n", "\v", "\x1c", "\0", "a", "A", "É", "é", "sevenly"]
_TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join)


@given(st.lists(_TEXT_STRATEGY), st.integers(1, 5))
@settings(database=None, deadline=None, derandomize=True)
def test_hashing_preserves_shingle_set_overlaps(batch, width):
    hashed = shingles(
        hash_whitespace_tokens(pa.array(batch, pa.string())), width
    ).distinct()
    actual = [hashed[row].tolist() for row in range(len(hashed))]
    expected = [shingle_set(spaced(text), width) for text in batch]
    assert [sum(map(b.count, a)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [3_000_000, 1, 400_000, 400_000, 400_000, 0]]
)
def test_slices_cover_every_row_once(sizes):
    batch = pa.array(["x" * size or None for size in sizes], pa.string())
    assert [
        size for row_slice in text_slices(batch) for size in sizes[row_slice]
    ] == sizes


def test_overlaps_are_exact_for_rare_and_frequent_elements():
    rng = np.random.default_rng(12)
    sets = [
        np.unique(rng.geometric(1 / 2000, size)).astype(np.uint64)
        for size in [0, 1, *[9000] * 28]
    ]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[10:]] for left in sets[:15]
    ]
    assert (
        overlap_matrix(Ragged.of(sets[:15]), Ragged.of(sets[10:])).tolist() == expected
    )
    assert overlap_matrix(Ragged.of(sets[:1]), Ragged.of(sets[:2])).tolist() == [[0, 0]]


def test_early_termination_matches_full_permutation_signatures():
    rng = np.random.default_rng(7)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 40, 3000)]
    for elements, actual in zip(sets, compute_signatures(Ragged.of(sets))):
        expected = [2**64 - 1] * NUM_SLOTS
        permutations = [list(range(NUM_SLOTS)) for _ in elements]
        for step in range(NUM_SLOTS):
            for perm, swap_index, rank in zip(
                permutations, *(part.tolist() for part in shuffle_step(elements, step))
            ):
                perm[step], perm[swap_index] = perm[swap_index], perm[step]
                expected[perm[step]] = min(expected[perm[step]], rank)
        assert actual.tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash_and_threshold_pairs_share_a_band():
    unions = np.random.default_rng(8).integers(0, 2**64, (1500, 50), np.uint64)
    left_sigs = compute_signatures(Ragged.of(list(unions[:, :45])))
    right_sigs = compute_signatures(Ragged.of(list(unions[:, 5:])))
    estimates = (left_sigs == right_sigs).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.002)
        and estimates.var() < 0.6 * 0.8 * 0.2 / NUM_SLOTS
    )
    width = band_width(0.8, 1e-5)
    assert (
        width == 6
        and (band_keys(left_sigs, width) == band_keys(right_sigs, width))
        .any(axis=1)
        .all()
    )
