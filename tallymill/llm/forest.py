"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005): labels, tries and collision probabilities.

In each tree, a text's label encodes several of its min-hashes. Two texts with Jaccard similarity
`s` match on the first `d` with probability `s ** d`. Sorted labels are the leaves of a prefix
trie, in order, so the texts under any node are contiguous.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import Batches, iter_text_blocks
from tallymill.llm.hashing import GOLDEN_GAMMA, mix64, sequence_hashes, shingle_hashes

LEAVES_SCHEMA = pa.schema(
    {"label": pa.int64(), "id": pa.int64(), "tree": pa.int32(), "depth": pa.int32()}
)

# A label is one 64-bit integer: a hash of the shortest prefix, then one digit per extra level.
_EXTRA_LEVELS = 3
_DIGIT_BITS = 5
_MAX_FLOOR_DEPTH = 16
_MAX_TREES = 63
_CACHED_TEXT_BYTES = 1 << 18


@dataclass(frozen=True)
class LshForest:
    threshold: float
    recall: float
    trees: int
    shingle_words: int

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.trees <= _MAX_TREES
        ):
            raise ValueError(
                f"threshold and recall must be shares, trees at most {_MAX_TREES}"
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                "these trees cannot reach this recall at so low a threshold"
            )

    @property
    def shortest(self) -> int:
        """Minimum search depth: the longest prefix that meets `recall` for pairs at the threshold."""
        depths = range(1, _MAX_FLOOR_DEPTH + 1)
        return max(
            depth
            for depth in depths
            if self.chance(self.threshold, depth) >= self.recall
        )

    @property
    def longest(self) -> int:
        return self.shortest + _EXTRA_LEVELS

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair shares a prefix of length `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def ignored_bits(self, depth: int) -> int:
        """Return the right shift that truncates a label to its prefix of length `depth`."""
        return _DIGIT_BITS * (self.longest - depth)

    def next_depth(
        self, current_depth: int, edge_counts: Mapping[int, int]
    ) -> int | None:
        """Return the next prefix length to search, or None if `current_depth` met the recall.

        `edge_counts` counts the edges found so far by similarity, in whole percent. Each count is
        weighted by its inverse collision probability to estimate the true total. One extra edge is
        assumed at the threshold, so that finding few edges does not end the search early.
        """
        observed = [
            (max(percent / 100, self.threshold), count)
            for percent, count in edge_counts.items()
        ]
        estimated = [
            (similarity, count / self.chance(similarity, current_depth))
            for similarity, count in [*observed, (self.threshold, 1)]
        ]
        target_count = self.recall * math.fsum(count for _, count in estimated)
        for depth in range(current_depth, self.shortest, -1):
            if (
                math.fsum(count * self.chance(sim, depth) for sim, count in estimated)
                >= target_count
            ):
                return depth if depth < current_depth else None
        return self.shortest if self.shortest < current_depth else None

    def labels(self, texts: pa.Array) -> pa.Array:
        """Return each text's label in every tree, or null for a text with no words."""
        blocks = iter_text_blocks(texts, _CACHED_TEXT_BYTES)
        min_hashes, is_empty = map(
            np.hstack, zip(*(self._min_hashes(texts[block]) for block in blocks))
        )
        levels = min_hashes.astype(np.uint64).reshape(
            self.longest, self.trees, len(texts)
        )
        tree_ids = np.broadcast_to(
            np.arange(self.trees, dtype=np.uint64)[:, None], levels[0].shape
        )
        labels = sequence_hashes([tree_ids, *levels[: self.shortest]])
        for level in levels[self.shortest :]:
            labels = labels << _DIGIT_BITS | mix64(level) >> (64 - _DIGIT_BITS)
        offsets = self.trees * np.arange(len(texts) + 1, dtype=np.int32)
        values = labels.T.ravel().view(np.int64)
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(is_empty))

    def branching_leaves(self, sorted_leaves: Batches) -> Batches:
        """Add `depth`, the length of the longest prefix each leaf shares with an adjacent leaf.

        Leaves that match less than the minimum depth are dropped. A leaf at a batch boundary has
        a neighbour in another batch, and is assumed to match it.
        """
        for batch in sorted_leaves:
            labels = batch["label"].to_numpy()
            diff_bits = labels[1:] ^ labels[:-1]
            prefix_lengths = np.zeros(len(batch) + 1, np.int32)
            for depth in range(self.shortest, self.longest + 1):
                prefix_lengths[1:-1][diff_bits >> self.ignored_bits(depth) == 0] = depth
            prefix_lengths[[0, -1]] = self.longest
            depths = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            yield batch.append_column("depth", pa.array(depths)).filter(depths > 0)

    def _min_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = shingle_hashes(texts, self.shingle_words)
        values = shingles.values.astype(np.uint32)
        is_empty = np.diff(shingles.offsets) == 0
        starts = shingles.offsets[:-1][~is_empty]
        permuted = np.empty_like(values)
        seeds = np.arange(1, self.longest * self.trees + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        min_hashes = np.zeros((len(multipliers), len(texts)), np.uint32)
        min_hashes[:, ~is_empty] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        return min_hashes, is_empty
