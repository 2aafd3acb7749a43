"""Tests for collision-counting nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.neighbours import collision_threshold, nearest_neighbours
from tests.support import data_dir, frame, rows

VECTORS = "vec_id bigint, embedding array<double>, score string, shard string"


def make_vectors_df(vectors):
    return frame(
        [(vec_id, vector, "mine", "mine") for vec_id, vector in vectors], VECTORS
    )


def compute_recall(neighbours, points):
    """Validate ranks and scores and return recall@5. Vector ids must be row indices in `points`."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    query_ids, hits = range(0, len(points), 50), 0
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, _, ids, scores = zip(*neighbours[5 * i : 5 * i + 5])
        assert list(scores) == sorted(scores, reverse=True)
        assert list(scores) == pytest.approx(list(similarities[list(ids)]), abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(neighbours)


def test_embedding_neighbours_query_recall(spark):
    input_dir = data_dir("sf0.1")
    vectors = rows(
        read_table(spark, input_dir, "embeddings").select("vec_id", "embedding")
    )
    points = np.array([vector for _, vector in vectors])
    assert (
        compute_recall(rows(queries.embedding_neighbours(spark, input_dir)), points)
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.05, 10])
def test_recall_holds_over_many_shards(spread, as_if_large):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    points += spread * rng.normal(size=points.shape)
    vectors_df = make_vectors_df(enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_bytes=100_000
    )
    assert compute_recall(rows(neighbours_df), points) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id():
    vectors_df = make_vectors_df((n, [0.1, 0.7, 0.3]) for n in range(600))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), shard_bytes=5000
    )
    assert [row[2] for row in rows(neighbours_df)] == [0, 1, 3, 4, 5]


def test_ignores_invalid_rows():
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-1e200, 0]),
        (2, [1e-200, 1e-200]),
        (2, [0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    ]
    vectors_df = make_vectors_df(
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, start=3)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert rows(neighbours_df) == [(0, 1, 2, pytest.approx(0.5**0.5)), (0, 2, 1, -1)]


def test_empty_tables():
    empty_df = make_vectors_df([])
    single_df = make_vectors_df([(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).collect() == []


def test_higher_recall_lowers_collision_threshold():
    assert 0 < collision_threshold(128, 0.999) < collision_threshold(128, 0.9) < 128
