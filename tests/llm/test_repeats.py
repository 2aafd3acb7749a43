"""Test repeated passage detection against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.repeats import find_repeats, remove_repeats
from tallymill.llm.spill import MemoryBudget
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import data_dir, sort_rows, rows


def reference_repeats(texts, window_size):
    """Yield the repeated byte spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(content[offset : offset + window_size])
            for offset in range(len(content) - window_size + 1)
        ]
        for content in contents
    ]
    counts = Counter(value for hashes in window_hashes for value in hashes)
    for content, hashes in zip(contents, window_hashes):
        repeat_mask = bytearray(len(content))
        for offset in (
            offset for offset, value in enumerate(hashes) if counts[value] > 1
        ):
            repeat_mask[offset : offset + window_size] = b"\1" * window_size
        remaining = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", repeat_mask)
        )
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)], remaining


def reference_remove_spans(text, spans):
    """Remove every character that overlaps one of the byte spans."""
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    char_spans = pairwise(accumulate((len(char.encode()) for char in text), initial=0))
    return "".join(
        char
        for char, span in zip(text, char_spans)
        if removed_offsets.isdisjoint(range(*span))
    )


def assert_matches_reference(table, window_size, **options):
    actual = find_repeats(documents(table), window_size, **options).collect()
    expected = reference_repeats([row[1] for row in table], window_size)
    assert {row.owner for row in actual} <= {"mine"}
    assert sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in actual
    ) == sort_rows((row[0], *result) for row, result in zip(table, expected))


def make_document_rows(texts):
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def test_query_matches_reference_on_generated_documents(spark):
    folder = data_dir("sf0.01")
    doc_ids, texts = zip(
        *rows(read_table(spark, folder, "documents").select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        + (reference_remove_spans(text, spans),)
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, texts, reference_repeats(texts, 400)
        )
    ]
    assert rows(queries.repeated_passages(spark, folder)) == expected


def test_query_removes_repeated_passages(spark, tmp_path):
    rng = random.Random(9)
    passage, short = (random_text(rng, 200)[:size] for size in (400, 399))
    expected_by_input = {
        f"1 <{passage}> 2": "1 <> 2",
        f"3 é{passage}é 4": "3  4",
        f"5 ©{passage}è 6": "5  6",
    }
    unchanged = [f"({short})", f"[{short}]", random_text(rng, 200, "ru"), "", None]
    documents(
        make_document_rows([*expected_by_input, passage, *unchanged])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    _, bytes_removed, texts = zip(
        *rows(result_df.select("doc_id", "n_removed", "text"))
    )
    assert bytes_removed == (400, 402, 402, 400, 0, 0, 0, 0, 0)
    assert texts == (*expected_by_input.values(), "", *unchanged)


def test_boundaries_overlaps_and_edge_cases_with_small_memory_budget(as_if_large):
    rng = random.Random(7)
    exact, short, split, inner = (
        random_text(rng, 200)[:size] for size in (400, 399, 600, 450)
    )
    long_text = random_text(rng, 40_000, "ru")
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (exact, short)
            for delimiter in "<>"
        ),
        *(split, split[:300], split[300:]),
        f"{inner}, and again {inner}",
        *("a" * 400, "b" * 401, "c" * 70_000, "dé" * 133 + "d", "fgh " * 101),
        *(long_text, long_text[65_000:66_000], long_text[-300:]),
    ]
    duplicate_row = (99, random_text(rng, 100, "de"), "de", "web")
    input_rows = [
        *make_document_rows(texts),
        duplicate_row,
        duplicate_row,
        (None, exact, None, None),
    ]
    assert_matches_reference(
        input_rows + edge_case_rows(100), 400, memory=MemoryBudget(1000, 256)
    )


def test_frequent_passage_is_detected_across_shards():
    rng = random.Random(8)
    passage = "0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    assert_matches_reference(
        make_document_rows(
            random_text(rng, 4) + passage + random_text(rng, 4) for _ in range(1500)
        ),
        42,
    )


def test_removal_preserves_character_boundaries_and_all_rows():
    input_rows = make_document_rows(
        ["1 é-shared-é 2", "3 ©-shared-è 4", "-shared-", None, "alone"]
    )
    result_df = remove_repeats(documents(input_rows), 8)
    assert result_df.columns == documents(input_rows).columns
    assert [row[1] for row in rows(result_df)] == ["1  2", "3  4", "", None, "alone"]


def test_empty_table():
    assert_matches_reference([], 400)


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(documents([]), 0)
