"""Tests for the LSH forest similarity join against a brute-force all-pairs reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.forest import LshForest
from tallymill.llm.frames import read_table
from tallymill.llm.near_duplicates import drop_near_duplicates, similarity_join
from tallymill.llm.verification import intersection_sizes
from tests.llm.samples import documents, edge_case_rows, random_text, words_of
from tests.support import data_dir, sort_rows, rows


def reference_similarity_join(table):
    """Return `(doc_id, class_id, links, class_size)` for each `(doc_id, text, ...)` row."""
    shingle_sets = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))}
        for words in (words_of(row[1]) for row in table)
    ]
    link_counts = defaultdict(int)
    classes = [{i} for i in range(len(table))]
    for left, left_set in enumerate(shingle_sets):
        for right, right_set in enumerate(shingle_sets[:left]):
            overlap = (
                len(left_set & right_set)
                if 4 * len(left_set) <= 5 * len(right_set)
                else 0
            )
            if overlap and 5 * overlap >= 4 * (
                len(left_set) + len(right_set) - overlap
            ):
                link_counts[left] += 1
                link_counts[right] += 1
                if classes[left] is not classes[right]:
                    merged = classes[left] | classes[right]
                    for member in merged:
                        classes[member] = merged
    ids = [row[0] for row in table]
    return sort_rows(
        (
            ids[n],
            min({ids[i] for i in members} - {None}, default=None),
            link_counts[n],
            len(members),
        )
        for n, members in enumerate(classes)
    )


def apply_random_edits(rng, text, num_edits):
    words = words_of(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def planted():
    """Return rows with known duplicates.

    Includes exact duplicates, a large near-duplicate cluster, a chain of successive edits,
    pairs at and just below the similarity threshold, and edge-case rows.
    """
    rng = random.Random(13)
    original = random_text(rng, 150)
    long_text = random_text(rng, 60_000, "de")
    texts = [original] * 150 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts.append(random_text(rng, 200))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    for _ in range(25):
        words = words_of(random_text(rng, 104, "ru"))
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 99),
        long_text[:200_000],
        "a b",
        "a\n b",
        "a b c",
    ]
    rng.shuffle(texts)
    input_rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return [*input_rows, *edge_case_rows(1000), (None, original, "en", "web")]


def test_near_duplicate_classes_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    input_rows = rows(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    result = rows(queries.near_duplicate_classes(spark, input_dir))
    assert [row[:4] for row in result] == reference_similarity_join(input_rows)
    assert all(keep == (doc_id == class_id) for doc_id, class_id, _, _, keep in result)


def test_links_are_counted_exactly_once_when_groups_are_split(planted, as_if_large):
    docs_df = documents(planted)
    expected = reference_similarity_join(planted)
    classes_df = similarity_join(docs_df, block_bytes=100_000)
    assert [row[:4] for row in rows(classes_df)] == expected

    deduplicated_df = drop_near_duplicates(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (class_id, size) for doc_id, class_id, _, size in expected if doc_id == class_id
    }
    assert rows(deduplicated_df.select("doc_id")) == sort_rows(
        (class_id,) for class_id, _ in representatives
    )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=9))
def test_intersection_sizes_are_exact(sets):
    left, right = np.triu_indices(len(sets), 1)
    actual = intersection_sizes(
        [np.array(sorted(members)) for members in sets], left, right
    )
    assert actual.tolist() == [len(sets[i] & sets[j]) for i, j in zip(left, right)]


def test_empty_table():
    classes_df = similarity_join(documents([]))
    assert (
        classes_df.collect()
        == drop_near_duplicates(documents([]), classes_df).collect()
        == []
    )


def test_prefix_depth_decreases_only_as_needed_for_observed_links():
    forest = LshForest(threshold=0.8, recall=0.99999, trees=32, shingle_words=5)
    assert (forest.shortest, forest.longest) == (5, 8)
    assert forest.next_depth(8, {99: 10_000}) is None
    assert forest.next_depth(8, {99: 10_000, 85: 5000}) == 7
    assert forest.next_depth(8, {80: 10_000}) == forest.next_depth(8, {}) == 5
    assert forest.next_depth(5, {80: 10_000}) is None


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        similarity_join(documents([]), threshold=0.1)


def test_md5_collision_is_not_treated_as_duplicate():
    # A published MD5 collision: two strings that differ by one character.
    collision_template = (
        "TEXTCOLLBYfGiJUETHQ4h{}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    input_rows = [
        (doc_id, collision_template.format(char), "en", "web")
        for doc_id, char in enumerate("AEE")
    ]
    assert [
        row[:4] for row in rows(similarity_join(documents(input_rows)))
    ] == reference_similarity_join(input_rows)
