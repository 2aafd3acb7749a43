"""Split texts into segments so that identical windows always have the same anchor.

A window's anchor is its minimizer: the minimum hash of its substrings of a fixed, shorter length
(Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It
depends only on the window's bytes. A segment is a run of consecutive windows with the same anchor,
so each window starts in exactly one segment, and partitioning segments by anchor co-locates all
copies of a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import ragged_range, run_starts, sorted_distinct
from tallymill.llm.batches import Batches, concat_text_bytes
from tallymill.llm.hashing import GOLDEN_GAMMA

SEGMENTS_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "checksum": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.int64(),
        # True if the anchor recurs within the segment, which may then contain internal repeats.
        "periodic": pa.bool_(),
    }
)

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)


def cut_segments(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    """Split `(owner, checksum, content)` rows into segments at most two windows long.

    Yields record batches with the schema `SEGMENTS_SCHEMA`.
    """
    segmenter = _Segmenter(window, anchor_bytes)
    for batch in batches:
        data, offsets = concat_text_bytes(batch["content"])
        chunk_segments = [
            segmenter.segments(
                data[start : start + _WINDOWS_PER_CHUNK + window - 1], offsets - start
            )
            for start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK)
        ]
        if chunk_segments:
            rows, *columns = map(np.concatenate, zip(*chunk_segments))
            key_columns = batch.select(["owner", "checksum"]).take(rows).columns
            yield pa.record_batch([*key_columns, *columns], SEGMENTS_SCHEMA)


class _Segmenter:
    def __init__(self, window: int, anchor_bytes: int) -> None:
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._places = np.arange(_WINDOWS_PER_CHUNK + window, dtype=np.uint64)
        self._rising_powers = GOLDEN_GAMMA**self._places
        self._falling_powers = self._rising_powers[::-1].copy()

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return `(row, start, length, anchor, periodic)`, skipping windows that span rows."""
        num_windows = len(data) - self._window + 1
        changes, anchors = self._anchors(data)
        row_bounds = np.concatenate(
            [offsets, offsets - self._window + 1, [num_windows]]
        )
        row_bounds = row_bounds[(row_bounds > 0) & (row_bounds <= num_windows)]
        splits = sorted_distinct(
            np.concatenate([changes[run_starts(anchors)], row_bounds])
        )
        segment_counts = -(-np.diff(splits) // self._window)
        first_pos = np.repeat(
            splits[:-1], segment_counts
        ) + self._window * ragged_range(0, segment_counts)
        last_pos = np.append(first_pos[1:], num_windows) - 1
        rows = np.searchsorted(offsets, first_pos, "right") - 1
        in_bounds = last_pos + self._window <= offsets[rows + 1]
        rows, first_pos, last_pos = (
            rows[in_bounds],
            first_pos[in_bounds],
            last_pos[in_bounds],
        )
        first_run, last_run = (
            np.searchsorted(changes, pos, "right") - 1 for pos in (first_pos, last_pos)
        )
        lengths = last_pos - first_pos + self._window
        return (
            rows,
            first_pos - offsets[rows],
            lengths,
            anchors[first_run],
            first_run != last_run,
        )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices where the minimizer changes position, and its hash at each."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._rising_powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes *= self._falling_powers[: len(hashes)]
        minima = (hashes & ~_POSITION_MASK) | self._places[: len(hashes)]
        width = 1
        target_width = self._window - self._anchor_bytes + 1
        while width < target_width:
            shift = min(width, target_width - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        changes = run_starts(minima)
        return changes, hashes[minima[changes] & _POSITION_MASK].view(np.int64)
