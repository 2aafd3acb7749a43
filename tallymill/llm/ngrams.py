"""Array-based word n-gram extraction, aggregation and hash sharding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import counts_to_offsets, ragged_range, run_starts
from tallymill.llm.hashing import GOLDEN_GAMMA, mix64, sequence_hashes, word_hashes

_TEXT_END = 0
_TEXT_START = GOLDEN_GAMMA


class Tokens(NamedTuple):
    """Texts as 32-bit word hashes, each padded with `order - 1` start tokens and one end token."""

    ids: np.ndarray
    offsets: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Tokens:
        """Tokenize texts, giving each consecutive repeat of a word a distinct token id.

        Otherwise a text that only repeats one common word would be as probable as normal prose.
        """
        words = word_hashes(texts)
        counts = np.diff(words.offsets)
        offsets = counts_to_offsets(counts + order)
        padded = np.full(offsets[-1], _TEXT_START)
        padded[offsets[1:] - 1] = _TEXT_END
        padded[ragged_range(offsets[:-1] + order - 1, counts)] = words.values
        run_positions = ragged_range(0, np.diff(run_starts(padded), append=len(padded)))
        return cls(
            (mix64(padded + run_positions.view(np.uint64)) >> 32).astype(np.uint32),
            offsets,
            order,
        )

    def word_counts(self) -> np.ndarray:
        return np.diff(self.offsets) - self.order

    def grams(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return all n-grams of `length` as one column per position, plus their text indices.

        Lower orders include the n-gram ending in the last start token, which is never predicted
        but provides the context for the first word.
        """
        first_end = self.order - 1 - (length < self.order)
        counts = np.diff(self.offsets) - first_end
        ends = ragged_range(self.offsets[:-1] + first_end, counts)
        columns = [self.ids[ends - lag] for lag in reversed(range(length))]
        return columns, np.repeat(np.arange(len(counts)), counts)


class GramTable(NamedTuple):
    """Distinct n-grams sorted by key, with additive metric columns in `figures`."""

    keys: np.ndarray
    words: list[np.ndarray]
    figures: list[np.ndarray]

    def encoded(self, rows: slice = slice(None)) -> list[np.ndarray]:
        """Dictionary-encode `rows`. Frequent words get small indices, which compress well."""
        words = pc.dictionary_encode(
            np.concatenate([column[rows] for column in self.words])
        )
        metrics = (column[rows] for column in self.figures)
        return [words.dictionary.to_numpy(), words.indices.to_numpy(), *metrics]


def decode_grams(arrays: Sequence[np.ndarray], length: int) -> list[np.ndarray]:
    """Decode `GramTable.encoded` output into `length` word columns followed by the metrics."""
    dictionary, indices, *metrics = arrays
    return [*np.split(dictionary[indices], length), *metrics]


def gram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    return sequence_hashes(column.astype(np.uint64) for column in words)


def aggregate_grams(
    words: Sequence[np.ndarray], metrics: Sequence[np.ndarray]
) -> tuple[GramTable, np.ndarray]:
    """Sum `metrics` by n-gram. Return the table and each input row's index into it."""
    keys = gram_keys(words)
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    first_indices = sort_indices[starts]
    group_indices = np.empty(len(keys), np.int64)
    group_indices[sort_indices] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    sums = [np.bincount(group_indices, column).astype(np.int64) for column in metrics]
    downcast_sums = [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in sums
    ]
    return (
        GramTable(
            keys[first_indices],
            [column[first_indices] for column in words],
            downcast_sums,
        ),
        group_indices,
    )


def shard_bounds(sorted_keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return shard boundary offsets into `sorted_keys`, using equal ranges of the top 32 bits."""
    lower_bounds = (np.arange(num_shards, dtype=np.uint64) << 32) // num_shards << 32
    return np.append(np.searchsorted(sorted_keys, lower_bounds), len(sorted_keys))
