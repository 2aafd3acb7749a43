"""Tests for sharding by histogram sort: balanced sizes, sort order and contiguous slots."""

import random
import zlib
from collections import Counter

import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.sharding import assign_shards, write_shards
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import data_dir, frame, sort_rows, get_executed_plan, rows


def size_of(text):
    return len((text or "").encode()) + 1


def assert_balanced(assignments, num_shards, tolerance=0.005):
    """Assert that the `(shard, slot, size)` tuples form balanced shards with contiguous slots."""
    counts = Counter(shard for shard, _, _ in assignments)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted(row[:2] for row in assignments) == expected_slots
    sizes = [
        sum(size for row_shard, _, size in assignments if row_shard == shard)
        for shard in range(num_shards)
    ]
    mean = sum(sizes) / num_shards
    max_deviation = max(tolerance * mean, *(size for _, _, size in assignments))
    assert all(abs(size - mean) <= max_deviation for size in sizes)


def test_query_splits_documents_into_eight_balanced_shards(spark):
    folder = data_dir("sf0.1")
    result_df = queries.document_shards(spark, folder)
    texts = rows(read_table(spark, folder, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, size_of(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts
    ]
    assignments = rows(result_df)
    assert [row[:4] for row in assignments] == expected
    assert_balanced(
        [(shard, slot, size) for _, size, _, _, shard, slot, _ in assignments], 8
    )
    assert get_executed_plan(result_df).count("Exchange") == 1


def test_duplicate_texts_and_rows_are_split_to_balance_shards(as_if_large):
    rng = random.Random(4)
    input_rows = [
        (n, random_text(rng, rng.randint(1, 9)), "en", "web") for n in range(1000)
    ]
    input_rows += [
        (1000 + n, "one text under many ids", "en", "web") for n in range(1000)
    ]
    input_rows += [(5, "one row, many times", "en", "web")] * 1000 + edge_case_rows(
        5000
    )
    actual = assign_shards(documents(input_rows), 5).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(input_rows)
    assert {row["key"] for row in actual} == {row["a.b"] for row in actual} == {"mine"}
    assert_balanced([(row.shard, row.slot, size_of(row.text)) for row in actual], 5)


def test_custom_sort_order_is_preserved_in_written_shards(spark, tmp_path):
    keys = [None, -(2**63), *range(-300, 300, 3), 2**63 - 1]
    input_df = frame(
        [(key, 1 + i % 7) for i, key in enumerate(keys)], "at bigint, size int"
    )
    write_shards(
        assign_shards(input_df, 3, size="size", order=["at"], tolerance=0),
        tmp_path / "out",
    )
    assignments = rows(
        spark.read.parquet(str(tmp_path / "out")).select("shard", "slot", "size", "at")
    )
    assert [row[3] for row in assignments] == keys
    assert_balanced([row[:3] for row in assignments], 3, tolerance=0)


@pytest.mark.parametrize("texts", [[], [None], ["x" * 3_000_000, "a", "b"]], ids=len)
def test_fewer_rows_than_shards(texts):
    actual = assign_shards(
        documents((1, text, None, None) for text in texts), 8
    ).collect()
    assert len(actual) == len(texts)
    if texts:
        assert_balanced([(row.shard, row.slot, size_of(row.text)) for row in actual], 8)
