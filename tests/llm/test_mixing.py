"""Tests for capped water-filling budget allocation and the repeat counts that meet its targets."""

import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.mixing import count_repeats, mix_sources, allocate_budget
from tests.llm.samples import documents, edge_case_rows, random_text, words_of
from tests.support import data_dir, frame, rows

SOURCES = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (40, [10, 10, 20, 0, 0]),
        # `b` exceeds its cap only after the excess from `a` is redistributed.
        (1000, [30, 300, 670, 0, 0]),
        (10_000, [30, 300, 3000, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(budget, targets):
    sources = [
        ("a", 10, 1),
        ("b", 100, 1),
        ("c", 1000, 2),
        ("empty", 0, 5),
        ("unwanted", 50, 0),
    ]
    allocation_df = allocate_budget(frame(sources, SOURCES), budget, 3)
    assert [row[3] for row in rows(allocation_df)] == pytest.approx(targets)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        allocate_budget(frame([("a", 1, -1)], SOURCES), None, 3)


def reference_targets(sizes):
    """Compute water-filling targets by bisection, with weights 1, 2, 3, 1, ... in name order."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    low, high = 0, 3 * sum(sizes.values())
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            name: min(level * (n % 3 + 1), 3 * sizes[name])
            for n, name in enumerate(names)
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


def assert_meets_targets(result):
    """Check `(source, size, source_size, target, repeats)` rows against the reference targets."""
    by_source = defaultdict(list)
    for source, *metrics in result:
        by_source[source].append(metrics)
    totals = {
        source: sum(row[0] for row in group) for source, group in by_source.items()
    }
    for source, expected in reference_targets(totals).items():
        sizes, source_sizes, targets, repeats = zip(*by_source[source])
        assert set(source_sizes) == {totals[source]}
        assert targets == pytest.approx([expected] * len(sizes))
        assert max(repeats) <= min(3, min(repeats) + 1)
        assert abs(sum(map(int.__mul__, sizes, repeats)) - expected) <= max(sizes)


def test_source_mixture_query_meets_targets(spark):
    input_dir = data_dir("sf0.01")
    result = queries.source_mixture(spark, input_dir).collect()
    texts = rows(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    assert sorted(row[:2] for row in result) == [
        (doc_id, len(words_of(text))) for doc_id, text in texts
    ]
    assert all(row.taken == row.size * row.repeats for row in result)
    assert_meets_targets(
        [(r.source, r.size, r.source_size, r.target, r.repeats) for r in result]
    )


def test_handles_skewed_sources_and_edge_case_rows(as_if_large):
    rng = random.Random(9)
    sources = ["hot"] * 12 + ["Zed", "ärger", "ärger", ""]
    docs = [
        (n, random_text(rng, rng.randint(0, 30)), "en", rng.choice(sources))
        for n in range(2000)
    ]
    docs = documents(
        [*docs, (2000, "word " * 20_000, "en", "long"), *edge_case_rows(3000)]
    )
    weights_df = queries.rotating_weights(docs)
    result = count_repeats(docs, weights_df).collect()
    assert {row.draw for row in result} == {"mine"}
    assert_meets_targets(
        [
            (r.source, len(words_of(r.text)), r.source_size, r.target, r.repeats)
            for r in result
        ]
    )

    expected_counts = Counter(row[:2] for row in result for _ in range(row.repeats))
    mixed_df = mix_sources(docs.repartition(3), weights_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:2] for row in mixed_df.collect()) == expected_counts
    assert (
        Counter(row[:2] for row in mix_sources(docs, weights_df, seed=1).collect())
        != expected_counts
    )


def test_excludes_source_without_weight():
    docs_df = documents([(1, "a b", "en", "listed"), (2, "c d", "en", "unlisted")])
    weights_df = frame([("listed", 1), ("absent", 9)], "source string, weight int")
    assert rows(mix_sources(docs_df, weights_df).select("doc_id")) == [(1,), (1,)]


def test_empty_table():
    assert (
        mix_sources(documents([]), queries.rotating_weights(documents([]))).collect()
        == []
    )
