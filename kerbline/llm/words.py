"""Vectorized tokenization and 64-bit hashing of words and shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LONG_WORD = 32
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Byte translation tables. All split on ASCII whitespace, the last two lowercase A-Z,
# and the last also splits on ASCII punctuation.
VERBATIM = _build_translation_table(string.whitespace, lower=False)
LOWERED = _build_translation_table(string.whitespace, lower=True)
_LOWERED_NO_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with each word stored as a byte range of `data`.

    Text i contains the words at indices `offsets[i]:offsets[i + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = VERBATIM) -> Words:
        """Tokenize texts. A null text yields no words."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        data = (
            delimited.buffers()[2][: text_offsets[-1]]
            .to_pybytes()
            .translate(translation_table)
            + b" " * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def bare(cls, texts: pa.Array) -> Words:
        """Tokenize texts after Unicode lowercasing, treating ASCII punctuation as whitespace."""
        return cls.of(pc.utf8_lower(texts), _LOWERED_NO_PUNCTUATION)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix` bytes if given."""
        lengths = (
            self.ends - self.starts
            if prefix is None
            else np.minimum(self.ends - self.starts, prefix)
        )
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, putting `counts[i]` words in output text i."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), words_and_gaps.take(2 * word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by the window's start position."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `shingle_size` words, and the shingle count per text.

    Shorter texts, including empty ones, are padded to produce a single shingle.
    """
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = padded_lengths - shingle_size + 1
    return rolling_hashes(padded, shingle_size)[concat_ranges(starts, counts)], counts
