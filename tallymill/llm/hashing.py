"""Vectorized 64-bit hashing of words and word shingles.

A word is a maximal run of bytes other than ASCII whitespace. Case and punctuation are preserved.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import counts_to_offsets, ragged_range
from tallymill.llm.batches import concat_text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_WORDS_PER_CHUNK = 1 << 15


class Hashes(NamedTuple):
    """The concatenated hashes of several texts, with offsets marking the text boundaries."""

    values: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine each sequence of word hashes into one hash, given one column per position."""
    first, *rest = columns
    combined = first + GOLDEN_GAMMA
    for column in rest:
        combined *= GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def word_hashes(texts: pa.Array) -> Hashes:
    """Hash every word of each text. A null text produces no hashes."""
    data, offsets = concat_text_bytes(texts, after=b" " * _LANE_BYTES)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    lanes = np.ndarray(max(len(data) - _LANE_BYTES + 1, 0), "<u8", data, strides=1)
    values = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _WORDS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
        values[chunk] = _hash_words(lanes, starts[chunk], ends[chunk] - starts[chunk])
    return Hashes(values, np.searchsorted(starts, offsets))


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> Hashes:
    """Hash every `size` consecutive words. A shorter text with at least one word is one shingle."""
    words = word_hashes(texts)
    word_counts = np.diff(words.offsets)
    starts = counts_to_offsets(word_counts + size - 1)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[ragged_range(starts[:-1], word_counts)] = words.values
    values = sequence_hashes(
        padded[shift : shift + starts[-1]] for shift in range(size)
    )
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return Hashes(
        values[ragged_range(starts[:-1], shingle_counts)],
        counts_to_offsets(shingle_counts),
    )


def _hash_words(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each word's 8-byte lanes; `lanes[i]` holds the 8 bytes at offset `i`."""

    def hash_lanes(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        word_bytes = (
            lanes[offsets] & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
        )
        return mix64(word_bytes + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    values = hash_lanes(starts, lengths)
    long_words = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
    word_idx = np.repeat(long_words, extra_lanes)
    lane_offsets = _LANE_BYTES * ragged_range(1, extra_lanes)
    np.add.at(
        values,
        word_idx,
        hash_lanes(starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets),
    )
    return values
