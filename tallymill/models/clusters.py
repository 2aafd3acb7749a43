"""Document clustering with spherical k-means on TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_or_zero
from tallymill.operators.vectors import UnitVectors, unit_vectors
from tallymill.plans.blocks import RowBlocks
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)


def cluster_documents(
    counts: DataFrame, k: int = 12, epochs: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster documents with a non-zero TF-IDF vector, returning `(doc, cluster, similarity)`.

    `similarity` is the exact cosine similarity to the cluster centroid. Centroids are stored in
    a table with one row per word, so they scale with the vocabulary. Each step shuffles the
    centroids rather than the documents.

    Standard k-means stalls on sparse text: a document's own weight in the centroid keeps it in
    its cluster, and common words bias assignments towards large clusters. To avoid this, the
    documents are split into two folds, each fold is assigned using the other's centroids, and
    the component common to all centroids is projected out.
    """
    vectors = unit_vectors(counts)
    folds = [
        vectors.weights.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == n)
        for n in (0, 1)
    ]
    matrices = [
        RowBlocks.of(fold.select("doc_id", "word_id", "weight")) for fold in folds
    ]
    assignments = {0: _assign_clusters(_random_projection_scores(folds[0], k, seed))}
    for step in range(2 * epochs):
        source, target = step % 2, 1 - step % 2
        members = lookup_join(
            folds[source].filter("is_shared"), assignments[source], "doc_id"
        )
        assignments[target] = _assign_clusters(
            _score_against_centroids(
                matrices[target], _compute_centroids(members, k), k
            )
        )
    return _with_centroid_similarity(
        assignments[0].frame.union(assignments[1].frame), vectors, matrices, k
    )


def _assign_clusters(scores: DataFrame) -> MaterializedTable:
    """Assign each document to its highest-scoring cluster, returning `(doc_id, cluster)`."""
    cluster = (F.array_position("scores", F.array_max("scores")) - 1).cast("int")
    return materialize_with_stats(scores.select("doc_id", cluster.alias("cluster")))


def _random_projection_scores(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Project documents onto `k` random directions, returning `(doc_id, scores)`.

    Words unique to one document are ignored because they do not contribute to similarity.
    """
    weight = F.when(F.col("is_shared"), F.col("weight"))
    hashes = (
        F.xxhash64(F.lit(seed), F.lit(f"cluster_{n}"), "word_id") for n in range(k)
    )
    scores = F.array(*(sum_or_zero(weight * (value / 2.0**63)) for value in hashes))
    return weights.groupBy("doc_id").agg(scores.alias("scores"))


def _compute_centroids(members: DataFrame, k: int) -> MaterializedTable:
    """Sum weights per cluster into `(word_id, vector)`, with centroid inner products as stats."""
    sums = (
        sum_or_zero(F.when(F.col("cluster") == n, F.col("weight"))) for n in range(k)
    )
    components = _vector_components(k)
    centroid_sum = sum(components)
    return materialize_with_stats(
        members.groupBy("word_id").agg(F.array(*sums).alias("vector")),
        squared=F.array(*(sum_or_zero(component**2) for component in components)),
        along=F.array(
            *(sum_or_zero(component * centroid_sum) for component in components)
        ),
        common_squared=sum_or_zero(centroid_sum**2),
    )


def _score_against_centroids(
    documents: RowBlocks, centroids: MaterializedTable, k: int
) -> DataFrame:
    """Score documents against each centroid, returning `(doc_id, scores)`.

    Each centroid is normalized, then its projection onto the sum of all centroids is removed.
    """
    components = _vector_components(k)
    totals = centroids.totals
    centroid_sum = sum(components)
    scores = (
        (component - dot_product / (totals.common_squared or 1) * centroid_sum)
        / (squared_norm or 1) ** 0.5
        for component, dot_product, squared_norm in zip(
            components, totals.along, totals.squared
        )
    )
    return (
        documents.times(centroids.frame, k)
        .select("id", F.array(*scores))
        .toDF("doc_id", "scores")
    )


def _vector_components(k: int) -> list[Column]:
    return [F.col("vector")[n] for n in range(k)]


def _with_centroid_similarity(
    assignments: DataFrame, vectors: UnitVectors, matrices: list[RowBlocks], k: int
) -> DataFrame:
    assignment_table = materialize_with_stats(assignments)
    centroids = _compute_centroids(
        lookup_join(vectors.weights, assignment_table, "doc_id"), k
    )
    first, second = (matrix.times(centroids.frame, k) for matrix in matrices)
    dot_products = materialize(first.union(second).toDF("doc_id", "vector"))
    norm = F.sqrt(F.get(F.lit(centroids.totals.squared), "cluster"))
    similarities = lookup_join(dot_products, assignment_table, "doc_id").select(
        "doc_id", "cluster", (F.get("vector", "cluster") / norm).alias("similarity")
    )
    return vectors.named(similarities, "doc_id", "doc").select(
        "doc", "cluster", "similarity"
    )
