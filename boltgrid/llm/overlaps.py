"""Exact pairwise intersection sizes between two bounded lists of sets, computed within a single task."""

import numpy as np

from boltgrid.llm.shingles import Ragged

_MAX_ENUMERATED_PAIRS = 64
_ELEMENTS_PER_PRODUCT = 2048


def overlap_matrix(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets.

    Rare elements are counted by enumerating the pairs that share them. Frequent elements, such as boilerplate, are
    counted by matrix multiplication instead.
    """
    (left_values, left_index), (right_values, right_index) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    common = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    left_postings = left_index.take(common[1])
    right_postings = right_index.take(common[2])
    is_rare = left_postings.lengths * right_postings.lengths <= _MAX_ENUMERATED_PAIRS

    rare = np.flatnonzero(is_rare)
    frequent = np.flatnonzero(~is_rare)
    rows = left_postings.take(rare)
    columns = right_postings.take(rare[rows.owners])
    flat_indices = rows.values[columns.owners] * len(right) + columns.values
    overlaps = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )
    for start in range(0, len(frequent), _ELEMENTS_PER_PRODUCT):
        chunk = frequent[start : start + _ELEMENTS_PER_PRODUCT]
        overlaps += (
            _incidence_matrix(left_postings.take(chunk), len(left)).T
            @ _incidence_matrix(right_postings.take(chunk), len(right))
        ).astype(int)
    return overlaps


def _build_inverted_index(sets: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct elements and, for each, a posting list of the sets that contain it."""
    order = sets.values.argsort()
    values, starts = np.unique(sets.values[order], return_index=True)
    return values, Ragged(sets.owners[order], np.append(starts, len(order)))


def _incidence_matrix(postings: Ragged, set_count: int) -> np.ndarray:
    matrix = np.zeros((len(postings), set_count), np.float32)
    matrix[postings.owners, postings.values] = 1
    return matrix
