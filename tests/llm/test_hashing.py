"""Tests for word and shingle hashing and array serialization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.batches import iter_text_blocks
from tallymill.llm.hashing import shingle_hashes, word_hashes
from tallymill.llm.parcels import delta_encode, serialize_arrays, deserialize_arrays
from tests.llm.samples import words_of

PIECES = ["a", "abcdefgh", "é", "\0", " ", "\n", "\v", "\x1c", "\N{NO-BREAK SPACE}"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)
TEXTS = st.lists(st.none() | TEXT, min_size=1)


def assert_one_to_one(hashed, expected):
    assert [len(hashes) for hashes in hashed.per_text()] == [
        len(items) for items in expected
    ]
    pairs = set(
        zip(hashed.values.tolist(), (item for items in expected for item in items))
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(word_hashes(sliced), [words_of(text) for text in texts])


@settings(deadline=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in map(words_of, texts)
    ]
    assert_one_to_one(shingle_hashes(pa.array(texts, pa.string()), 3), expected)


def test_blocks_cover_all_rows_with_byte_and_row_limits():
    texts = pa.array(["", None] * 20 + ["x" * 500] + ["y" * 30] * 20)
    blocks = list(iter_text_blocks(texts, block_bytes=100, block_rows=7))
    assert [row for block in blocks for row in range(block.start, block.stop)] == list(
        range(61)
    )
    assert max(block.stop - block.start for block in blocks) == 7


def test_array_serialization_round_trip():
    keys = np.array([0, 5, 5, 2**63, 2**64 - 1], np.uint64)
    arrays = [
        delta_encode(keys),
        np.empty(0, np.int32),
        np.array([-1.5], np.float32),
        np.arange(9)[::2],
    ]
    deserialized = deserialize_arrays(serialize_arrays(arrays))
    for actual, expected in zip(deserialized, arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
    np.testing.assert_array_equal(np.cumsum(deserialized[0]), keys)
