"""Tests for variable-capacity best-fit sequence packing and token counting."""

import random
from collections import defaultdict

import pytest
import tiktoken

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    best_fit,
    pack_sequences,
)
from tallymill.llm.tokens import PRETOKENIZE_PATTERN, read_ranks, token_count, token_ids
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import data_dir, frame, sort_rows, rows

COSTS = {4: 6, 10: 11, 16: 24}


@pytest.fixture(scope="module")
def encode():
    return tiktoken.Encoding(
        "whole",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    ).encode_ordinary


def contiguous_length(chunks):
    """Assert that `(start, length)` chunks are contiguous from 0 and return their total length."""
    end = 0
    for start, length in sorted(chunks):
        assert start == end
        end += length
    return end


def assert_valid_packing(placements, lengths, costs):
    """Assert that every token is placed exactly once and return the fraction of capacity used."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in placements:
        by_document[row.doc_id, row["copy"]].append((row.start, row.length))
        assert (row.sequence_id is None) == (row.length == 0) and row.start % max(
            costs
        ) == 0
        if row.length:
            by_sequence[row.sequence_id, row.capacity].append((row.offset, row.length))
    packed_lengths = [
        (doc_id, contiguous_length(chunks))
        for (doc_id, _), chunks in by_document.items()
    ]
    assert sort_rows(packed_lengths) == sort_rows(lengths)
    assert len(by_sequence) == len({sequence_id for sequence_id, _ in by_sequence})
    for (_, capacity), chunks in by_sequence.items():
        assert capacity == min(
            size for size in costs if size >= contiguous_length(chunks)
        )
    return sum(length for _, length in lengths) / sum(
        capacity for _, capacity in by_sequence
    )


def test_best_fit_picks_tightest_bin_and_shrinks_bins_after_packing():
    # 12 needs the most expensive bin size; 3 fits the first two bins and goes in the fuller one.
    placements = best_fit([12, 7, 6, 6, 3], COSTS)
    assert placements[[0, 1, 4]].tolist() == [[0, 16, 0], [1, 10, 0], [1, 10, 7]]
    # The second 3 opens a bin of size 10 because the remaining items justify it;
    # they then fit in the first bin, so the new bin shrinks to 3.
    costs = {3: 6, 10: 9, 20: 99}
    assert best_fit([15, 3, 3, 1, 1], costs).tolist() == [
        [0, 20, 0],
        [0, 20, 15],
        [1, 3, 0],
        [0, 20, 18],
        [0, 20, 19],
    ]


def test_packed_sequences_query_has_minimal_padding(spark, encode):
    input_dir = data_dir("sf0.01")
    texts = rows(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    lengths = [(doc_id, len(encode(text))) for doc_id, text in texts]
    placements = queries.packed_sequences(spark, input_dir).collect()
    assert assert_valid_packing(placements, lengths, SEQUENCE_COSTS) > 0.99
    assert len({row.capacity for row in placements}) > 2


def test_handles_many_pools_duplicate_rows_and_edge_case_lengths(as_if_large):
    rng = random.Random(14)
    input_rows = [(n, rng.randint(1, 40)) for n in range(2000)] + [(-1, 3)] * 10_500
    input_rows += [
        (None, 5),
        (None, 5),
        (3000, None),
        (3001, 0),
        (3002, -4),
        (3003, 32),
        (3004, 9000),
    ]
    counts_df = frame(input_rows, "doc_id bigint, count int")
    placements = pack_sequences(
        counts_df, "count", costs=COSTS, pool_pieces=1000
    ).collect()
    lengths = [(doc_id, max(length or 0, 0)) for doc_id, length in input_rows]
    assert assert_valid_packing(placements, lengths, COSTS) > 0.9
    assert len({row.sequence_id >> 32 for row in placements if row.doc_id == -1}) > 10
    repacked_df = pack_sequences(
        counts_df.repartition(3), "count", costs=COSTS, pool_pieces=1000
    )
    assert rows(repacked_df) == sort_rows(map(tuple, placements))


def test_assembled_sequences_contain_all_tokens_in_order(encode):
    rng = random.Random(17)
    texts = {n: random_text(rng, rng.randint(0, 25)) for n in range(40)} | {
        None: "no id",
        40: None,
    }
    docs_df = documents(
        (doc_id, text, None, None) for doc_id, text in [*texts.items()] * 2
    )
    placements_df = pack_sequences(docs_df, token_count("text"), costs=COSTS)
    expected = defaultdict(list)
    for chunk in placements_df.dropna(subset="offset").orderBy("offset").collect():
        expected[chunk.sequence_id] += encode(texts[chunk.doc_id])[chunk.start :][
            : chunk.length
        ]
    sequences = assemble_sequences(placements_df, docs_df, token_ids("text")).collect()
    assert {row.sequence_id: row.tokens for row in sequences} == expected
    assert all(sum(row.lengths) == len(row.tokens) <= row.capacity for row in sequences)


def test_empty_table():
    assert pack_sequences(documents([]), token_count("text")).collect() == []


def test_token_counts_match_full_text_encoding(encode, as_if_large):
    rng = random.Random(15)
    fragments = [
        " ",
        " ",
        "\n",
        "\N{EM SPACE}",
        "it",
        "'s",
        "é",
        "да",
        "42",
        "!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)]
    input_rows = [
        (0, text, None, None) for text in [*texts, "word " * 500_000]
    ] + edge_case_rows(1)
    result = documents(input_rows).select("text", token_count("text")).collect()
    assert len(result) == len(input_rows)
    assert all(count == len(encode(text or "")) for text, count in result)


def test_long_whitespace_run_is_tokenized_in_chunks():
    docs_df = documents([(1, " " * 1_500_000 + "x", None, None)])
    count, tokens = docs_df.select(token_count("text"), token_ids("text")).first()
    assert 0 < count == len(tokens) <= 1_500_001
