"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix, or valley, is an S-type suffix that follows an L-type one. Given the
sorted LMS suffixes, an ascending scan induces the order of the L-type suffixes and a descending
scan that of the S-type suffixes. LMS suffixes are sorted by ranking the LMS substrings between
them and recursively suffix-sorting the sequence of ranks.

Each scan pops `(key, position, lcp)` tuples from a disk-backed priority queue and pushes their
predecessors in the text. Tuples are processed in blocks so that NumPy can vectorize the work. Each
level's symbols are looked up in a memory-mapped file rather than stored in the tuples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.arrays import Columns, concat_blocks, run_starts, stable_argsort
from tallymill.llm.spill import MemoryBudget, PriorityQueue

MAX_LCP_LIMIT = (1 << 15) - 2

_UNKNOWN = -1
_SINGLE_STEPS = 5
_WIDE_STEP = 32
_SAMPLES_PER_BLOCK = 8
_MIN_BLOCKS = 16
_MIN_BLOCK_SIZE = 2048


def sorted_suffixes(
    symbols: np.ndarray, max_lcp: int, memory: MemoryBudget
) -> Iterator[Columns]:
    """Yield `(positions, lcp)` blocks listing all suffixes in descending order.

    `symbols` must be non-negative integers. `lcp` is the length of each suffix's longest common
    prefix with the previous suffix in the output, capped at `max_lcp`.
    """
    if len(symbols):
        yield from _RecursionLevel(symbols, max_lcp, memory).suffixes()


class _RecursionLevel:
    """One level of the recursive sort. Each position is encoded as `2 * (symbol + 1) + is_s_type`.

    The ascending scan uses these codes as keys and the descending scan uses their complements. In
    both scans, keys increase, seed tuples have odd keys, and induced tuples have even keys.
    """

    def __init__(self, symbols: np.ndarray, max_lcp: int, memory: MemoryBudget) -> None:
        self._length = len(symbols)
        self._limit = max_lcp
        self._memory = memory
        self._codes = _classify_suffixes(symbols, memory)
        self._rows = sliding_window_view(self._codes, _WIDE_STEP)
        # The end-of-text sentinel is the last LMS position and the smallest suffix.
        (self._valleys,) = memory.gather(
            (self._valleys_among(np.arange(chunk.start, chunk.stop)),)
            for chunk in memory.steps(self._length + 1)
        )

    def suffixes(self) -> Iterator[Columns]:
        lms_queue = PriorityQueue(self._memory, self._turned(self._sorted_valleys()))
        return (block[1:] for block in self._induce_all(lms_queue))

    def _sorted_valleys(self) -> Iterator[Columns]:
        """Yield LMS suffixes in descending order.

        Equal ranks imply equal LMS substrings, so only the symbols after them need comparing.
        """
        prev_position = self._length
        for lms_indices, rank_lcp in sorted_suffixes(
            self._stretch_names(), self._limit, self._memory
        ):
            positions = self._valleys[lms_indices]
            known_lcp = np.minimum(
                self._valleys[lms_indices + rank_lcp] - positions, self._limit
            )
            lcp = self._compare(
                positions,
                _shift_right(positions, prev_position),
                known_lcp,
                self._limit,
            )
            prev_position = positions[-1]
            yield ~self._codes[positions], positions, lcp.astype(np.int16)
        yield ~self._codes[[self._length]], np.array([self._length]), np.zeros(
            1, np.int16
        )

    def _stretch_names(self) -> np.ndarray:
        """Return the rank of each LMS substring (both endpoints inclusive), in text order."""
        count = len(self._valleys) - 1
        memory = self._memory
        lms_lookup = memory.zeros(self._length // 2 + 1, _smallest_int_dtype(count))
        queue = PriorityQueue(memory)
        for chunk in memory.steps(count + 1):
            positions = self._valleys[chunk]
            lms_lookup[positions >> 1] = np.arange(chunk.start, chunk.stop)
            positions = positions[stable_argsort(self._codes[positions])]
            queue.push((self._codes[positions], positions))

        ranks = memory.zeros(count, lms_lookup.dtype)
        prev_rank = count
        prev_position = self._length
        prev_length = 0
        for _, positions in self._induce_all(queue):
            if len(positions := self._valleys_among(positions)):
                lms_indices = lms_lookup[positions >> 1].astype(np.int64)
                lengths = self._valleys[lms_indices + 1] - positions + 1
                max_lcp = lengths * (lengths == _shift_right(lengths, prev_length))
                lcp = self._compare(
                    positions, _shift_right(positions, prev_position), 0, max_lcp
                )
                ranks[lms_indices] = block_ranks = prev_rank - np.cumsum(lcp < lengths)
                prev_rank = block_ranks[-1]
                prev_position = positions[-1]
                prev_length = lengths[-1]
        return ranks

    def _induce_all(self, lms_queue: PriorityQueue) -> Iterator[Columns]:
        """Induce all suffixes in descending order, with LCP values if `lms_queue` has them."""
        ascending = self._scan(lms_queue, flip=0)
        l_suffixes = self._turned(
            _take_rows(block, _even_key_indices(block[0])) for block in ascending
        )
        return self._scan(PriorityQueue(self._memory, l_suffixes), flip=-1)

    def _turned(self, blocks: Iterable[Columns]) -> Columns:
        """Store and reverse tuples for the opposite scan, aligning LCPs to the new predecessors."""
        keys, positions, *lcp = self._memory.gather(_append_final_lcp(blocks))
        return keys[::-1], positions[::-1], *(column[:0:-1] for column in lcp)

    def _scan(self, queue: PriorityQueue, flip: int) -> Iterator[Columns]:
        prev_position = self._length
        for bound, (keys, positions, *lcp) in self._popped_blocks(queue, flip):
            next_keys = self._codes[positions - 1] ^ flip
            sources = np.flatnonzero(
                (next_keys & 1 == 0) & (next_keys >= bound) & (positions > 0)
            )
            sources = sources[stable_argsort(next_keys[sources])]
            induced = [next_keys[sources], positions[sources] - 1]
            if lcp:
                self._complete_shared(keys, positions, *lcp, prev_position)
                induced.append(self._induced_shared(*lcp, sources, induced[0]))
            queue.push(tuple(induced))
            prev_position = positions[-1]
            yield keys, positions, *lcp

    def _popped_blocks(
        self, queue: PriorityQueue, flip: int
    ) -> Iterator[tuple[int, Columns]]:
        """Yield finalized blocks, each with the lower bound of the keys left to the queue.

        Keys are sampled to split them into ranges of roughly one block of suffixes. A hot key that
        exceeds a block gets its own range and is popped one block at a time.
        """
        block_size = min(
            self._memory.block, max(self._length // _MIN_BLOCKS, _MIN_BLOCK_SIZE)
        )
        num_samples = _SAMPLES_PER_BLOCK * self._length // block_size
        sample_positions = np.random.default_rng(0).integers(
            self._length, size=num_samples
        )
        keys, counts = np.unique(
            self._codes[sample_positions] ^ flip, return_counts=True
        )
        split_indices = run_starts(np.cumsum(counts) // _SAMPLES_PER_BLOCK)
        ranges = zip(
            keys[split_indices].tolist(), counts[split_indices] >= _SAMPLES_PER_BLOCK
        )
        for bound, is_hot in [*ranges, (np.iinfo(keys.dtype).max, False)]:
            if popped := queue.pop_below(bound):
                yield bound, self._with_chains(popped, bound, flip)
            while is_hot and (popped := queue.pop_block(bound)):
                yield bound, popped

    def _with_chains(self, block: Columns, bound: int, flip: int) -> Columns:
        """Insert the suffixes that a block transitively induces within its own key range."""
        keys, positions, *_ = block
        links, frontier, row_offset = [], positions, 0
        while len(frontier):
            next_keys = self._codes[frontier - 1] ^ flip
            active = np.flatnonzero(
                (next_keys & 1 == 0) & (next_keys < bound) & (frontier > 0)
            )
            links.append((next_keys[active], frontier[active] - 1, row_offset + active))
            frontier, row_offset = links[-1][1], row_offset + len(frontier)
        if len(links) == 1:
            return block
        new_keys, new_positions, sources = concat_blocks(links)
        order = _chain_order(keys, new_keys, sources, heads=links[0][2])
        induced = (new_keys[order], new_positions[order], _UNKNOWN)
        indices = np.searchsorted(keys, induced[0], "right")
        return tuple(
            np.insert(column, indices, values) for column, values in zip(block, induced)
        )

    def _complete_shared(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
        prev_position: int,
    ) -> None:
        """Fill in LCPs of the few adjacent pairs not induced together, e.g. at key boundaries."""
        lcp[run_starts(keys)] = _UNKNOWN
        lcp[run_starts(keys >> 1)[1:]] = 0
        unknown = np.flatnonzero(lcp == _UNKNOWN)
        predecessors = np.where(unknown > 0, positions[unknown - 1], prev_position)
        lcp[unknown] = self._compare(positions[unknown], predecessors, 0, self._limit)

    def _induced_shared(
        self, lcp: np.ndarray, sources: np.ndarray, new_keys: np.ndarray
    ) -> np.ndarray:
        """Compute each induced LCP as one plus the minimum LCP between the two source suffixes."""
        range_minima = np.minimum.reduceat(np.append(lcp, lcp[:1]), sources + 1)
        induced_lcp = np.minimum(np.roll(range_minima, 1) + 1, self._limit)
        induced_lcp[run_starts(new_keys)] = _UNKNOWN
        return induced_lcp

    def _compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray | int,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, starting at `known_lcp` and capped at `max_lcp`."""
        lcp = known_lcp + np.zeros(len(left), np.int64)
        max_lcp = np.minimum(max_lcp, self._length - np.maximum(left, right))
        pending, steps = np.flatnonzero(lcp < max_lcp), 0
        while len(pending):
            current_lcp = lcp[pending]
            left_pos = left[pending] + current_lcp
            right_pos = right[pending] + current_lcp
            if (steps := steps + 1) <= _SINGLE_STEPS:
                num_matched = is_match = (
                    self._codes[left_pos] ^ self._codes[right_pos] < 2
                )
            else:
                mismatches = self._rows[left_pos] ^ self._rows[right_pos] > 1
                is_match = ~mismatches.any(axis=1)
                num_matched = np.where(is_match, _WIDE_STEP, mismatches.argmax(axis=1))
            lcp[pending] = current_lcp = current_lcp + num_matched
            pending = pending[
                np.flatnonzero(is_match & (current_lcp < max_lcp[pending]))
            ]
        return np.minimum(lcp, max_lcp)

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        is_lms = self._codes[positions] & ~self._codes[positions - 1] & 1
        return positions[np.flatnonzero(is_lms == 1)]


def _classify_suffixes(symbols: np.ndarray, memory: MemoryBudget) -> np.ndarray:
    """Encode each symbol with its suffix type, right to left, padding the end with S-type zeros."""
    length = len(symbols)
    codes = memory.zeros(
        length + _WIDE_STEP, _smallest_int_dtype(2 * int(symbols.max()) + 4)
    )
    codes[length:] = 1
    for chunk in reversed(list(memory.steps(length))):
        window = codes[chunk.start : chunk.stop + 1]
        window[:-1] = 2 * (symbols[chunk].astype(codes.dtype) + 1)
        current_symbols = window[:-1] >> 1
        next_symbols = window[1:] >> 1
        window[:-1] |= current_symbols < next_symbols
        # A run of equal symbols inherits the suffix type of its last position.
        ties = np.flatnonzero(current_symbols == next_symbols)
        starts = run_starts(ties - np.arange(len(ties)))
        run_lengths = np.diff(starts, append=len(ties))
        window[ties] |= np.repeat(window[ties[starts] + run_lengths] & 1, run_lengths)
    return codes


def _chain_order(
    keys: np.ndarray, new_keys: np.ndarray, sources: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Return the indices that sort chained suffixes by key, then source, using prefix doubling.

    `sources` indexes into the block's rows followed by the new rows. `heads` holds the indices
    of the block rows that start a chain.
    """
    roots = np.arange(len(heads))
    ancestors = np.concatenate(
        [roots, roots, sources[len(heads) :] - len(keys) + len(heads)]
    )
    min_key = int(keys[0])
    ranks = (np.concatenate([keys[heads], new_keys], dtype=np.int64) - min_key) * (
        len(heads) + 1
    )
    ranks += np.minimum(np.arange(len(ranks)), len(heads))
    ranks = np.unique(ranks, return_inverse=True)[1]
    while ranks.max() < len(ranks) - 1:
        ranks = np.unique(ranks * len(ranks) + ranks[ancestors], return_inverse=True)[1]
        ancestors = ancestors[ancestors]
    return stable_argsort(ranks[len(heads) :])


def _append_final_lcp(blocks: Iterable[Columns]) -> Iterator[Columns]:
    """Complement the keys and append a zero LCP after the last suffix."""
    for keys, positions, *lcp in blocks:
        yield ~keys, positions, *lcp
    yield keys[:0], positions[:0], *(np.zeros(1, column.dtype) for column in lcp)


def _even_key_indices(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(keys & 1 == 0)


def _take_rows(block: Columns, indices: np.ndarray) -> Columns:
    return tuple(column[indices] for column in block)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _smallest_int_dtype(max_value: int) -> type:
    return next(
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if max_value < np.iinfo(dtype).max
    )
