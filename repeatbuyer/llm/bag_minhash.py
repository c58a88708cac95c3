"""BagMinHash (Ertl, KDD 2018): signatures that estimate the weighted Jaccard similarity of bags.

Weights are discretised to integer units. Each unit of each element has a rate-one Poisson process
whose points are assigned to random slots, and each signature slot stores the label of its earliest
point. Shared units generate the same points, so the probability that two bags match in a slot is
exactly their weighted Jaccard similarity.

Units are not enumerated individually. A range of units is treated as one process with their summed
rate, and is bisected only if its first point is early enough to affect the signature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from repeatbuyer.llm.batches import bit_lengths, counts_to_offsets, spread
from repeatbuyer.llm.words import (
    GOLDEN_GAMMA,
    ngram_hashes,
    mix64,
    pack_row_hash,
    ngram_starts,
    count_row_hashes,
    tokenize,
)

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)

# When few processes remain active, each draws several points per step.
_POINTS_PER_STEP = 8192


class Bags(NamedTuple):
    """The bags (multisets) of one chunk: one entry per distinct (bag, element), sorted by both."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    n_bags: int

    def sizes(self) -> np.ndarray:
        return np.bincount(self.bag, self.weight, self.n_bags).astype(np.int64)

    def overlaps(self, other: "Bags") -> np.ndarray:
        """Return each bag's intersection weight with the bag at the same index in ``other``."""
        keys = (pack_row_hash(bags.bag, bags.element) for bags in (self, other))
        _, self_idx, other_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        shared_weights = np.minimum(self.weight[self_idx], other.weight[other_idx])
        return np.bincount(self.bag[self_idx], shared_weights, self.n_bags).astype(
            np.int64
        )


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Count each text's hashed shingles. A text under ``shingle_words`` words is one shingle."""
    tokens = tokenize(texts)
    hashes = tokens.hashes()
    text_indices, shingles = [], []
    for length in np.unique(np.clip(tokens.counts, 1, shingle_words)):
        text_idx, starts = ngram_starts(tokens.counts, length)
        if length < shingle_words:
            is_whole_text = tokens.counts[text_idx] == length
            text_idx = text_idx[is_whole_text]
            starts = starts[is_whole_text]
        text_indices.append(text_idx)
        shingles.append(ngram_hashes(hashes, length)[starts])
    return Bags(
        *count_row_hashes(np.concatenate(text_indices), np.concatenate(shingles)),
        len(texts)
    )


def minhash_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` point labels for each bag.

    Points are drawn up to a time horizon by which all slots are likely to be filled. A bag with an
    unfilled slot is retried with the horizon doubled, so the horizon never affects the result.
    """
    slot_minima = np.full((bags.n_bags, n_slots), _to_sort_keys(np.array([np.inf]))[0])
    sizes = bags.sizes()
    horizon = n_slots * (np.log(n_slots) + 3) / np.maximum(sizes, 1)
    is_pending = sizes > 0
    while is_pending.any():
        mask = is_pending[bags.bag]
        units = _units_within_horizon(
            bags.bag[mask], bags.element[mask], bags.weight[mask], horizon
        )
        _update_slot_minima(slot_minima, *units, horizon)
        is_pending &= slot_minima.max(axis=1) >= _to_sort_keys(horizon)
        horizon = 2 * horizon
    return slot_minima & _LOW_HALF_MASK


def parity_bitmaps(bags: Bags) -> list[bytes]:
    """Build a bitmap for each bag by toggling one bit per unit of weight.

    Shared units toggle the same bits, so the Hamming distance between two bitmaps is a lower bound
    on the number of units in which the bags differ. A bitmap has two to four bits per unit and a
    power-of-two length, so a longer one can be XOR-folded to the length of a shorter one.
    """
    n_bits = 1 << bit_lengths(np.maximum(2 * bags.sizes(), 64) - 1)
    offsets = counts_to_offsets(n_bits)
    entry_idx, unit_idx = spread(bags.weight)
    bag = bags.bag[entry_idx]
    bit_idx = mix64(
        bags.element[entry_idx] + unit_idx.view(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64) & (n_bits[bag] - 1)
    flip_counts = np.bincount(offsets[bag] + bit_idx, minlength=offsets[-1]).astype(
        np.uint8
    )
    packed = np.packbits(flip_counts & 1, bitorder="little")
    return [bitmap.tobytes() for bitmap in np.split(packed, offsets[1:-1] // 8)]


def _units_within_horizon(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the bag, RNG state and first arrival time of each unit arriving within the horizon.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, so the usual
    weight of one needs no split. ``extent`` is an element's weight above a range's lower bound.
    """
    entry_idx, level = spread(bit_lengths(weight - 1) + 1)
    lower_bound = (1 << level) >> 1
    bag = bag[entry_idx]
    width = np.maximum(lower_bound, 1)
    extent = weight[entry_idx] - lower_bound
    state = mix64(element[entry_idx] + level.view(np.uint64) * GOLDEN_GAMMA)
    time = _waiting_time(state) / width
    units = []
    while len(bag):
        is_active = (time <= horizon[bag]) & (extent > 0)
        leaves = np.flatnonzero(is_active & (width == 1))
        units.append((bag[leaves], state[leaves], time[leaves]))

        # One half inherits the range's first arrival time; the other adds its own waiting time.
        parent = np.repeat(np.flatnonzero(is_active & (width > 1)), 2)
        side = np.arange(len(parent)) & 1
        inherits_time = (state[parent].view(np.int64) & 1) == side
        bag, width = bag[parent], width[parent] >> 1
        extent = extent[parent] - side * width
        state = mix64(state[parent] + (side + 1).view(np.uint64) * GOLDEN_GAMMA)
        time = time[parent] + np.where(inherits_time, 0, _waiting_time(state) / width)
    return [np.concatenate(column) for column in zip(*units)]


def _update_slot_minima(
    slot_minima: np.ndarray,
    bag: np.ndarray,
    state: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate each unit's process up to the horizon, recording each slot's earliest point."""
    n_slots = slot_minima.shape[1]
    while len(bag):
        n_draws = min(_POINTS_PER_STEP // len(bag) + 1, n_slots)
        states = (
            state + GOLDEN_GAMMA * np.arange(1, n_draws + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(states)
        times = np.vstack([time, _waiting_time(draws)])
        for step in range(n_draws):
            times[step + 1] += times[step]
        labels = draws & _LOW_HALF_MASK
        slots = bag * n_slots + (labels * np.uint64(n_slots) >> _HALF_BITS).view(
            np.int64
        )
        np.minimum.at(
            slot_minima.ravel(),
            slots.ravel(),
            (_to_sort_keys(times[:-1]) | labels).ravel(),
        )
        active_idx = np.flatnonzero(times[-1] <= horizon[bag])
        bag = bag[active_idx]
        state = states[-1][active_idx]
        time = times[-1][active_idx]


def _waiting_time(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of random draws to rate-one exponential variates."""
    return -np.log(((draws >> _HALF_BITS) + 0.5) * 2.0**-32)


def _to_sort_keys(times: np.ndarray) -> np.ndarray:
    """Encode times as order-preserving integers, leaving the lower 32 bits free for a label."""
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
