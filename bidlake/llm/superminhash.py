"""SuperMinHash signatures (Ertl, 2017) and their LSH band buckets.

In standard MinHash, each element draws an independent value for every signature slot. Here it draws
a random permutation of the slots, and its candidate value for the j-th slot is j plus a random
fraction. One element is therefore unlikely to be the minimum in many slots, which reduces variance
for small sets. Once every slot of a set holds a value below j, no later candidate can be smaller,
so processing stops early: a large set costs one update per element, not one per element and slot.
"""

from __future__ import annotations

import numpy as np

from bidlake.llm.arrays import GOLDEN_GAMMA, splitmix64
from bidlake.llm.shingles import ShingleSets

MAX_SLOTS = 255

_FRACTION_BITS = 24
_EMPTY = np.uint32(2**32 - 1)
_MULTIPLIER = 0x915F77F5


def _advance_rng(states: np.ndarray) -> None:
    """Advance each element's RNG state in place."""
    states ^= states >> 15
    states *= _MULTIPLIER


def signatures(shingle_sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` values per set. Slot match rates estimate Jaccard similarity.

    Round j is vectorized over all elements of all unfinished sets. Each element seeds its own RNG,
    so it generates the same candidate values in every set.
    """
    if not 0 < num_slots <= MAX_SLOTS:
        raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots")
    sizes = np.diff(shingle_sets.offsets)
    signature_matrix = np.full((len(sizes), num_slots), _EMPTY)
    active = np.flatnonzero(sizes)
    states = (shingle_sets.hashes * GOLDEN_GAMMA >> 32).astype(np.uint32)
    swaps: list[np.ndarray] = []
    for rank in range(num_slots):
        _advance_rng(states)
        swaps.append(((states >> 8) * (num_slots - rank) >> 24).astype(np.uint8) + rank)

        # Fisher-Yates shuffle without storing the permutation: undo the swaps to find the slot.
        slot = swaps[rank].copy()
        for prev_rank in reversed(range(rank)):
            np.putmask(slot, slot == swaps[prev_rank], prev_rank)
        candidates = states & (2**_FRACTION_BITS - 1) | rank << _FRACTION_BITS
        np.minimum.at(
            signature_matrix.ravel(),
            np.repeat(active * num_slots, sizes[active]) + slot,
            candidates,
        )

        unfinished = (signature_matrix[active] == _EMPTY).any(axis=1)
        if not unfinished.any():
            break
        if not unfinished.all():
            element_mask = np.repeat(unfinished, sizes[active])
            active, states, swaps = (
                active[unfinished],
                states[element_mask],
                [swap[element_mask] for swap in swaps],
            )
    return signature_matrix


def compute_band_buckets(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH bucket for each signature and band by hashing the band's index and values."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for values in np.hsplit(signature_matrix, signature_matrix.shape[1] // num_bands):
        buckets = splitmix64(buckets ^ values)
    return buckets.view(np.int64)
