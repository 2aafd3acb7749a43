"""Approximate nearest neighbour search using LSH collision counting.

Vectors are projected onto random lines and stored in one sorted array per line. A search expands
a window around the query's projection on each line and verifies the vectors that fall within
enough windows (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import Batches, iter_sorted_groups
from tallymill.llm.frames import map_batches
from tallymill.plans.lineage import MaterializedTable, materialize_with_stats
from tallymill.plans.ordering import top_k
from tallymill.plans.tasks import repartition_for_expansion

# Half-width of the search window per unit of search radius.
_BUCKET_HALF_WIDTH = 1.36
# Radii are distances between unit vectors, so they never exceed the unit sphere's diameter.
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH = math.sqrt(2)
_DIAMETER = 2.0
_QUERY_BLOCK_BYTES = 1 << 18
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class _SearchConfig:
    k: int
    lines: int
    collisions: int
    seed: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.97,
    lines: int = 128,
    shard_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Find the top `k` vectors by cosine similarity for each query.

    Both inputs need `vec_id` and `embedding`. Returns `(query_id, rank, vec_id, score)`. All
    vectors are indexed in shards of about `shard_bytes`, and queries are streamed through each
    shard in blocks. For any data, a true neighbour is found with probability at least `recall`.
    Scores are exact, in double precision, and ties are broken by ascending id. If a query has
    fewer than `k` candidates, all are returned.

    Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows that share an id are treated
    as one item, which is returned once with its best score and never matches itself.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive and recall must lie between 0 and 1")
    vector_table = materialize_with_stats(_filter_valid_vectors(vectors))
    query_table = materialize_with_stats(_filter_valid_vectors(queries))
    num_shards = _count_partitions(vector_table, shard_bytes)
    vector_struct = F.struct("id", "vector")
    index_entries = vector_table.frame.select(
        "dimensions",
        F.array(vector_struct).alias("members"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    query_blocks = query_table.frame.withColumn(
        "block", _hash_partition_id(_count_partitions(query_table, _QUERY_BLOCK_BYTES))
    )
    requests = (
        repartition_for_expansion(query_blocks, "block")
        .groupBy("dimensions", "block")
        .agg(F.collect_list(vector_struct).alias("members"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    )
    shard_inputs = (
        index_entries.unionByName(requests, allowMissingColumns=True)
        .select(
            "dimensions",
            F.col("block").isNotNull().alias("is_query"),
            "members",
            "shard",
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("dimensions", "is_query")
    )
    search = _SearchConfig(k, lines, collision_threshold(lines, recall), seed)
    candidates = map_batches(
        shard_inputs, partial(_search_shard, search), _NEIGHBOURS_SCHEMA
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def collision_threshold(lines: int, recall: float) -> int:
    """Return the highest collision count an in-radius vector reaches with probability `recall`."""
    collision_prob = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
    tail_prob = 0.0
    for count in range(lines, 0, -1):
        tail_prob += (
            math.comb(lines, count)
            * collision_prob**count
            * (1 - collision_prob) ** (lines - count)
        )
        if tail_prob >= recall:
            return count
    return 0


class _ShardIndex:
    """LSH index for one shard, with each line's projections offset into a single sorted array."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: _SearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._norms = np.linalg.norm(vectors, axis=1)
        shape = (search.lines, vectors.shape[1])
        self._lines = np.random.default_rng(search.seed).standard_normal(shape)
        spacing = 2 * (
            np.linalg.norm(self._lines, axis=1).max() + _BUCKET_HALF_WIDTH * _DIAMETER
        )
        self._origins = spacing * np.arange(search.lines)
        projections = self._lines @ vectors.T / self._norms + self._origins[:, None]
        self._members = np.argsort(projections, axis=1).astype(np.int32).ravel()
        projections.sort(axis=1)
        self._axis = projections.ravel()

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the radius to cover `k` verified vectors and return their ids and cosine scores."""
        query_norm = np.linalg.norm(query)
        centres = self._lines @ query / query_norm + self._origins
        low = high = np.searchsorted(self._axis, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        ids = self._ids[:0]
        scores = np.empty(0)
        radius = _INITIAL_RADIUS
        while True:
            new_low = np.searchsorted(self._axis, centres - _BUCKET_HALF_WIDTH * radius)
            new_high = np.searchsorted(
                self._axis, centres + _BUCKET_HALF_WIDTH * radius
            )
            collisions += self._count_between(new_low, low) + self._count_between(
                high, new_high
            )
            min_collisions = self._search.collisions if radius < _DIAMETER else 0
            candidates = np.flatnonzero(unverified & (collisions >= min_collisions))
            unverified[candidates] = False
            # Unlike a matrix product, a row-wise sum guarantees equal scores for equal vectors.
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * query_norm
            )
            ids, scores = self._best(
                np.append(ids, self._ids[candidates]), np.append(scores, cosines)
            )
            kth_score = scores[-1] if len(scores) == self._search.k else -1
            kth_distance = math.sqrt(2 - 2 * min(max(kth_score, -1), 1))
            if kth_distance <= radius:
                return ids, scores
            low = new_low
            high = new_high
            radius = min(radius * _RADIUS_GROWTH, kth_distance)

    def _count_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(
            np.concatenate(slices, dtype=np.intp), minlength=len(self._ids)
        )

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ranking = np.lexsort((ids, -scores))
        first_indices = np.unique(ids[ranking], return_index=True)[1]
        top_indices = ranking[np.sort(first_indices)[: self._search.k]]
        return ids[top_indices], scores[top_indices]


def _search_shard(search: _SearchConfig, batches: Batches) -> Batches:
    index, indexed_dimensions = None, None
    for (dimensions, is_query), group_batches in iter_sorted_groups(
        batches, ["dimensions", "is_query"]
    ):
        if not is_query:
            index = _ShardIndex(*_unpack_vectors(group_batches), search)
            indexed_dimensions = dimensions
        elif dimensions == indexed_dimensions:
            for query_ids, queries in (
                _unpack_vectors([batch]) for batch in group_batches
            ):
                ids, scores = zip(*map(index.nearest, query_ids, queries))
                repeated_query_ids = np.repeat(
                    query_ids, [len(neighbours) for neighbours in ids]
                )
                yield pa.record_batch(
                    [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
                    _NEIGHBOURS_SCHEMA,
                )


def _unpack_vectors(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and a scaled vector matrix. Power-of-two scaling is exact and avoids overflow."""
    ids, vectors = pa.concat_arrays(
        [batch["members"].flatten() for batch in batches]
    ).flatten()
    matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
    exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    return ids.to_numpy(), np.ldexp(matrix, -exponents)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    return (
        df.filter(vec_id.isNotNull() & is_finite & is_nonzero)
        .select(vec_id.alias("id"), vector.alias("vector"))
        .distinct()
        .withColumn("dimensions", F.array_size("vector"))
    )


def _count_partitions(table: MaterializedTable, partition_bytes: int) -> int:
    return max(math.ceil(table.size_in_bytes / partition_bytes), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("id", "vector"), F.lit(num_partitions))
