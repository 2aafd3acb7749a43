"""Test external induced suffix sorting and its priority queue against in-memory sorts."""

import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.arrays import concat_blocks
from tallymill.llm.spill import MemoryBudget, PriorityQueue
from tallymill.llm.suffix_sort import sorted_suffixes

MOTIFS = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=6).map(bytes)
REPETITIVE = st.lists(st.tuples(MOTIFS, st.integers(1, 9)), min_size=1, max_size=8).map(
    lambda runs: b"".join(motif * repeats for motif, repeats in runs)
)


def assert_sorted(text, max_lcp, memory):
    positions, lcp = concat_blocks(
        sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, memory)
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + max_lcp] for start in expected]
    assert positions.tolist() == expected
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]


@settings(deadline=None, max_examples=60)
@given(
    REPETITIVE,
    st.sampled_from([1, 7, 400]),
    st.sampled_from([MemoryBudget(), MemoryBudget(24, 8)]),
)
def test_repetitive_texts(text, max_lcp, memory):
    assert_sorted(text, max_lcp, memory)


def test_fibonacci_word_with_worst_case_recursion_depth():
    previous, current = b"b", b"a"
    while len(current) < 4000:
        previous, current = current, current + previous
    assert_sorted(current, 400, MemoryBudget(500, 64))


def test_empty_input():
    assert list(sorted_suffixes(np.empty(0, np.uint8), 400, MemoryBudget())) == []


def test_peak_memory_is_bounded_when_text_exceeds_budget():
    half = np.random.default_rng(5).integers(20, size=500_000, dtype=np.uint8)
    text = np.concatenate([half, half])
    suffix_count = 0
    repeat_count = 0
    tracemalloc.start()
    for positions, lcp in sorted_suffixes(
        text, 400, MemoryBudget(items=16_384, block=2048)
    ):
        suffix_count += len(positions)
        repeat_count += np.count_nonzero(lcp == 400)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (suffix_count, repeat_count) == (len(text), len(half) - 399)
    assert peak_bytes < 2 * len(text), "the positions alone take eight bytes each"


@pytest.mark.parametrize("memory", [MemoryBudget(), MemoryBudget(50, 7)])
def test_priority_queue_preserves_insertion_order_for_equal_keys(memory):
    keys = np.sort(np.random.default_rng(6).integers(30, size=(200, 9)), axis=1)
    queue = PriorityQueue(memory)
    for i, row in enumerate(keys):
        queue.push((row, 9 * i + np.arange(9)))
    popped = [queue.pop_below(10)]
    while block := queue.pop_block(10):
        assert len(block[0]) <= memory.block
        popped.append(block)
    popped.append(queue.pop_below(30))
    np.testing.assert_array_equal(
        concat_blocks(popped)[1], np.argsort(keys.ravel(), kind="stable")
    )
