"""NumPy and Arrow helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

PIECE_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with good avalanche behaviour."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom uint64 values from a seed, reproducibly across library versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat values, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning a mask of the targets found and their indices in that array."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(len(targets), bool)
    )
    return found, indices[found]


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows to limit memory use. An oversized row gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(
            sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy()
                for name in text_cols
            )
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")
                - 1
                - start
            )
            length = min(max(int(rows_within_limit), 1), CHUNK_ROWS)
            yield batch.slice(start, length)
            start += length


def binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest success count k such that P(X < k) <= alpha, where X ~ Binomial(trials, success_prob)."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))
