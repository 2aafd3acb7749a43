"""NumPy utilities for sorted and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

Columns = tuple[np.ndarray, ...]


def concat_blocks(blocks: Iterable[Sequence[np.ndarray]]) -> Columns:
    """Concatenate each column across blocks, returning an empty tuple if there are no blocks."""
    return tuple(np.concatenate(chunks) for chunks in zip(*blocks))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Find `query_keys` in sorted `keys` and return their last-axis `values`, or 0 if missing."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(query_keys)), values.dtype)
    indices = np.searchsorted(keys[:-1], query_keys)
    return values.take(indices, axis=-1) * (keys[indices] == query_keys)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of small integers, bit-packing keys with indices for speed."""
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
