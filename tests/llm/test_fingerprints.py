"""Tests comparing bottom-k sketch estimates with exact results from full shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from tallymill.llm import fingerprints
from tests.llm.samples import documents, edge_case_rows, random_text, words_of
from tests.support import frame, rows


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarities(pairs):
    pairs_df = frame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", *(fingerprints.compute_sketch(name).alias(name) for name in "ab")
    )
    estimates_df = sketches_df.select(
        "n",
        fingerprints.estimate_jaccard("a", "b"),
        fingerprints.estimate_containment("a", "b"),
        fingerprints.estimate_distinct_shingles("a"),
    )
    return [row[1:] for row in rows(estimates_df)]


def exact_similarity(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def make_overlapping_texts(rng, size):
    shared = random_text(rng, rng.randint(1, size))
    return (
        f"{shared} {random_text(rng, rng.randint(0, size))}",
        f"{random_text(rng, size // 2)} {shared}",
    )


def test_estimates_are_exact_for_small_sets():
    rng = random.Random(10)
    pairs = [make_overlapping_texts(rng, 60) for _ in range(30)] + [
        ("a b", "a\tb "),
        ("a b", "a b c"),
    ]
    assert estimate_similarities(pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_unbiased_for_large_sets(as_if_large):
    rng = random.Random(11)
    pairs = [make_overlapping_texts(rng, 2000) for _ in range(120)]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            estimate_similarities(pairs), (exact_similarity(*pair) for pair in pairs)
        )
    ]
    for metric_errors in zip(*errors):
        assert abs(sum(metric_errors)) / len(pairs) < 0.025
        assert sum(map(abs, metric_errors)) / len(pairs) < 0.09


def test_null_and_blank_texts():
    pairs = [(None, ""), (" \n", "word"), ("word", None)]
    assert estimate_similarities(pairs) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_chunk_sketches_match_full_text_sketch(as_if_large):
    words = words_of(random_text(random.Random(12), 300_000))
    chunks = [
        ("long", " ".join(words[i : i + 1004])) for i in range(0, len(words), 1000)
    ]
    full_texts = [("long", " ".join(words)), (None, "one short part"), ("blank", None)]

    def compute_sketches(texts):
        df = frame(texts, "key string, text string")
        return df.select("key", fingerprints.compute_sketch("text").alias("hash"))

    merged_df = fingerprints.merge_sketches(
        compute_sketches(chunks + chunks[:9] + full_texts[1:]), ["key"], "hash"
    )
    assert rows(merged_df) == rows(compute_sketches(full_texts))


def test_identical_texts_share_fingerprint_in_edge_case_rows():
    hex_col = fingerprints.sketch_to_hex(fingerprints.compute_sketch("text"))
    result = rows(
        documents(edge_case_rows(0)).select(F.coalesce("text", F.lit("")), hex_col)
    )
    assert len(result) == 10 and len(set(result)) == 8
    assert all(
        (fingerprint == "") == (not words_of(text)) for text, fingerprint in result
    )
    assert documents([]).select(hex_col).collect() == []
