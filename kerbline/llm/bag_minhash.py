"""BagMinHash signatures of shingle multisets, based on Ertl, "BagMinHash" (2018).

A shingle that occurs w times has weight levels 1 to w. Each (shingle, level) pair has a Poisson process
of rate 1, seeded by the shingle, whose points are assigned to random signature components. Each
component keeps its earliest point. Two bags therefore match in a component if and only if the earliest
point of their union comes from a shared level, which happens with probability equal to their weighted
Jaccard similarity. Counts are integers, so the levels introduce no discretization error.

Levels are not simulated individually. They are the leaves of a binary tree, in which a node's process is
the superposition of its children's. Of the subtrees {1}, {2}, {3, 4}, {5..8} and so on, only those that
overlap levels 1 to w are simulated. Each point is assigned to a uniformly random leaf of its subtree and
accepted if that level is at most w. A process stops once its time passes the maximum over all components,
so a shingle costs about log w points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    GOLDEN_GAMMA,
    CHUNK_ROWS,
    find_in_sorted,
    owners,
    random_keys,
    concat_ranges,
    runs,
    mix64,
)
from kerbline.llm.words import LOWERED, Words, shingles

_TEXT_INDEX_BITS = (CHUNK_ROWS - 1).bit_length()
_SHINGLE_BITS = 64 - _TEXT_INDEX_BITS

# Times are integer ticks, so a point has the same time in every bag regardless of summation order.
_TICKS = 2.0**46
_POINTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ShingleBags:
    """Shingle multisets for a chunk of texts. The sorted `keys` pack the text index (high bits) and shingle hash."""

    keys: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        hashes, sizes = shingles(Words.of(texts, LOWERED), shingle_size)
        keys = np.sort(
            owners(sizes).view(np.uint64) << _SHINGLE_BITS | hashes >> _TEXT_INDEX_BITS
        )
        starts, weights = runs(keys)
        return cls(keys[starts], weights, sizes)

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _SHINGLE_BITS).view(np.int64)

    def similarities(self, other: ShingleBags) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity between each bag and the bag at the same index in `other`."""
        found, indices = find_in_sorted(other.keys, self.keys)
        min_weights = np.minimum(self.weights[found], other.weights[indices])
        intersection = np.bincount(self.owners[found], min_weights, len(self.sizes))
        return intersection / (self.sizes + other.sizes - intersection)

    def parities(self, num_bits: int) -> np.ndarray:
        """Compute a parity sketch for each bag, in which every (shingle, level) pair flips one bit.

        Shared elements cancel out, so the Hamming distance is at most the size of the bags' symmetric difference.
        """
        level_keys = (
            np.repeat(self.keys << _TEXT_INDEX_BITS, self.weights)
            + concat_ranges(0, self.weights).view(np.uint64) * GOLDEN_GAMMA
        )
        bit_idx = owners(self.sizes) * num_bits + (
            mix64(level_keys) % np.uint64(num_bits)
        ).view(np.int64)
        flip_counts = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.add.at(flip_counts, bit_idx, np.uint8(1))
        return flip_counts.reshape(-1, num_bits) % 2

    def signatures(self, length: int, seed: int) -> np.ndarray:
        """Compute a signature of `length` hashed components for each bag, one per row."""
        num_subtrees = 1 + np.frexp(self.weights - 1)[1]
        shingle_idx = owners(num_subtrees)
        subtree_idx = concat_ranges(0, num_subtrees)
        level_offsets = (1 << subtree_idx) >> 1
        num_levels, covered_levels = (
            np.maximum(level_offsets, 1),
            self.weights[shingle_idx] - level_offsets,
        )
        bag_idx = self.owners[shingle_idx]
        rng_keys = mix64(
            (self.keys[shingle_idx] << _TEXT_INDEX_BITS | subtree_idx.view(np.uint64))
            ^ random_keys(seed, 1)
        )
        last_times = np.zeros(len(rng_keys), np.int64)

        min_times = np.full((len(self.sizes), length), np.iinfo(np.int64).max)
        num_drawn = 0
        while len(rng_keys):
            batch_size = max(1, min(num_drawn // 2, _POINTS_PER_BATCH // len(rng_keys)))
            draws = mix64(
                rng_keys
                + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
                * GOLDEN_GAMMA
            )
            interarrival_times = np.log(
                ((draws >> 11).view(np.int64) + 1) * 2.0**-53
            ) * (-_TICKS / num_levels)
            times = last_times + np.cumsum(interarrival_times.astype(np.int64), axis=0)
            random_bits = mix64(draws)
            accepted = (random_bits.view(np.int64) & (num_levels - 1)) < covered_levels
            component_idx = bag_idx * length + (
                (random_bits >> 32) * length >> 32
            ).view(np.int64)
            np.minimum.at(
                min_times.reshape(-1), component_idx[accepted], times[accepted]
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
            rng_keys, bag_idx, num_levels, covered_levels = (
                values[active]
                for values in (rng_keys, bag_idx, num_levels, covered_levels)
            )
            last_times = times[-1, active]
            num_drawn = num_drawn + batch_size
        return mix64(min_times.view(np.uint64))
