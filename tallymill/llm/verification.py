"""Compute exact Jaccard similarities for the candidate pairs in one tile of an LSH forest.

A trie node's leader is its minimum text. Nodes with the same leader form a group, so
near-duplicates, which collide in most trees, are shuffled together only once. Large groups are
split into blocks, and a tile consists of one or two blocks. Each pair is assigned to the group
for the first tree in which it collides, so it is verified and counted exactly once. Individual
pairs are never emitted as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    counts_to_offsets,
    ragged_range,
    run_starts,
    sorted_distinct,
)
from tallymill.llm.batches import (
    Batches,
    rows_to_batches,
    iter_sorted_groups,
    iter_text_blocks,
)
from tallymill.llm.forest import LshForest
from tallymill.llm.hashing import shingle_hashes
from tallymill.plans.graphs import local_connected_components

TILE_KEYS = ["leader", "low_block", "high_block"]
# Each row holds either a text's `root` and `links` within a tile, or a similarity histogram
# bin (`percent`, `pairs`).
VERIFICATION_SCHEMA = pa.schema(
    dict.fromkeys(["id", "root", "links", "percent", "pairs"], pa.int64())
)

_COMPARISONS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CandidatePairVerifier:
    """Verifies pairs that share a prefix of length `depth` but none of length `searched`."""

    forest: LshForest
    depth: int
    searched: int | None

    def __call__(self, members: Batches) -> Batches:
        shifts = [
            self.forest.ignored_bits(depth)
            for depth in (self.depth, self.searched)
            if depth
        ]
        results = (
            row
            for (_, low, high), batches in iter_sorted_groups(members, TILE_KEYS)
            for row in self._findings(
                pa.concat_batches(list(batches)), low, high, shifts
            )
        )
        return rows_to_batches(results, VERIFICATION_SCHEMA)

    def _findings(
        self, tile: pa.RecordBatch, low: int, high: int, shifts: list[int]
    ) -> list[dict]:
        left, right = _get_tile_pairs(tile, low, high, *shifts)
        if not len(left):
            return []
        similarities = self._similarities(tile["text"], left, right)
        is_match = similarities >= self.forest.threshold
        left = left[is_match]
        right = right[is_match]
        size = len(tile)
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], size) + np.bincount(
            right, copies[left], size
        )
        roots = ids[local_connected_components(left, right, size)]
        histogram = np.bincount((100 * similarities[is_match]).astype(int))
        return [
            *(
                {"id": ids[i], "root": roots[i], "links": int(degrees[i])}
                for i in degrees.nonzero()[0]
            ),
            *(
                {"percent": percent, "pairs": histogram[percent]}
                for percent in histogram.nonzero()[0]
            ),
        ]

    def _similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        shingle_sets = [
            sorted_distinct(hashes)
            for block in iter_text_blocks(texts)
            for hashes in shingle_hashes(
                texts[block], self.forest.shingle_words
            ).per_text()
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        overlaps = intersection_sizes(shingle_sets, left, right)
        return overlaps / (sizes[left] + sizes[right] - overlaps)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets. Pairs must be sorted by `left`.

    Each set is encoded as its symmetric difference from the majority set (the elements present
    in most sets). Only these differences are compared, and they are small for near-duplicates.
    """
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * frequencies > len(sets)
    in_multiple_diffs = np.where(is_majority, len(sets) - frequencies, frequencies) > 1
    majority = np.flatnonzero(is_majority)
    mask = np.zeros(len(frequencies), bool)
    missing_counts = np.empty(len(sets), np.int64)
    diffs = []
    for row, elements in enumerate(
        np.split(element_ids, np.cumsum([len(s) for s in sets[:-1]]))
    ):
        mask[elements] = True
        missing = majority[~mask[majority]]
        mask[elements] = False
        diff = np.concatenate([missing, elements[~is_majority[elements]]])
        diffs.append(diff[in_multiple_diffs[diff]])
        missing_counts[row] = len(missing)

    overlaps = len(majority) - missing_counts[left] - missing_counts[right]
    sizes = np.array([len(d) for d in diffs])
    flat_diffs = np.concatenate(diffs)
    offsets = counts_to_offsets(sizes)
    for start, end in pairwise([*run_starts(left).tolist(), len(left)]):
        elements = diffs[left[start]]
        neighbors = right[start:end]
        if len(elements):
            mask[elements] = True
            hits = np.flatnonzero(
                mask[flat_diffs[ragged_range(offsets[neighbors], sizes[neighbors])]]
            )
            overlaps[start:end] += np.diff(
                np.searchsorted(hits, counts_to_offsets(sizes[neighbors]))
            )
            mask[elements] = False
    return overlaps


def _get_tile_pairs(
    tile: pa.RecordBatch,
    low: int,
    high: int,
    shift: int,
    searched_shift: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs assigned to this tile as row indices, sorted by left index."""
    labels = tile["labels"].flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    led_trees = tile["led_trees"].to_numpy()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    batch_size = max(_COMPARISONS_PER_BATCH // labels.size, 1)
    pairs = [(left_rows[:0], right_rows[:0])]
    for batch in (
        left_rows[start : start + batch_size]
        for start in range(0, len(left_rows), batch_size)
    ):
        left_labels = labels[batch, None]
        right_labels = labels[None, right_rows]
        collisions = left_labels >> shift == right_labels >> shift
        in_tile = collisions.any(axis=2) & (
            led_trees[batch, None] >> collisions.argmax(axis=2) & 1 == 1
        )
        if searched_shift is not None:
            in_tile &= ~(
                left_labels >> searched_shift == right_labels >> searched_shift
            ).any(axis=2)
        if low == high:
            in_tile &= batch[:, None] < right_rows
        rows, columns = in_tile.nonzero()
        pairs.append((batch[rows], right_rows[columns]))
    return tuple(map(np.concatenate, zip(*pairs)))
