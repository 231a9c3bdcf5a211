"""SuperMinHash signatures (Ertl 2017) and LSH banding.

Each element seeds a random permutation of the signature's slots and generates a rank between j and j + 1 for its j-th
slot. Each slot keeps the minimum rank. Because one element rarely supplies the minimum for several slots, the fraction
of matching slots estimates Jaccard similarity with lower variance than independent hashes do.
"""

import numpy as np

from boltgrid.llm.shingles import GOLDEN_GAMMA, Ragged, mix

NUM_SLOTS = 256

_EMPTY_SLOT = np.iinfo(np.uint64).max
_SALTS = np.arange(1, NUM_SLOTS + 1, dtype=np.uint64) * GOLDEN_GAMMA


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute one row of ``NUM_SLOTS`` ranks per set, with the integer part of each rank in its upper 32 bits.

    Each Fisher-Yates step is vectorized across all elements. A set stops early once its slots are filled, since every
    later rank is greater. Large sets stop after the first step, before any permutation is materialized.
    """
    ranks = np.full((len(sets), NUM_SLOTS), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners
    unfinished = sets.lengths > 0

    def update_slots(slots: np.ndarray, candidate_ranks: np.ndarray) -> np.ndarray:
        """Update each slot's minimum rank and return a mask of the elements whose sets still have empty slots."""
        np.minimum.at(
            ranks.reshape(-1), set_indices * NUM_SLOTS + slots, candidate_ranks
        )
        unfinished[unfinished] = ranks[unfinished].max(axis=1) == _EMPTY_SLOT
        return unfinished[set_indices]

    swap_indices, candidate_ranks = shuffle_step(elements, 0)
    active = update_slots(swap_indices, candidate_ranks)
    elements, set_indices = elements[active], set_indices[active]
    permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(elements))
    starts = np.arange(len(elements)) * NUM_SLOTS
    permutations[starts + swap_indices[active]] = 0

    step = 1
    while len(elements):
        swap_indices, candidate_ranks = shuffle_step(elements, step)
        slots = permutations[starts + swap_indices]
        permutations[starts + swap_indices] = permutations[starts + step]
        active = update_slots(slots, candidate_ranks)
        elements, set_indices, starts, step = (
            elements[active],
            set_indices[active],
            starts[active],
            step + 1,
        )
    return ranks


def shuffle_step(elements: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index (at least ``step``) and its candidate rank for this step."""
    random_bits = mix(elements + _SALTS[step])
    swap_indices = ((random_bits & 0xFFFFFFFF) * (NUM_SLOTS - step) >> 32).view(
        np.int64
    ) + step
    return swap_indices, (random_bits >> 32) | (step << 32)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``miss_rate``, or else 1."""
    valid_widths = (
        width
        for width in range(1, NUM_SLOTS + 1)
        if (1 - similarity**width) ** (NUM_SLOTS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(ranks: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit key, salted to avoid collisions across bands."""
    bands = NUM_SLOTS // width
    return (
        mix(ranks + _SALTS)[:, : bands * width]
        .reshape(len(ranks), bands, width)
        .sum(axis=2)
        .view(np.int64)
    )
