"""Iterative graph algorithms on edge-list DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.plans.joins import HotKeySalter, lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.tasks import (
    SHUFFLE_PARTITIONS_SETTING,
    repartition_for_expansion,
    pickle_module_by_value,
    task_count,
)
from tallymill.session import session_settings

pickle_module_by_value(__name__)

_STEPS_PER_CHECKPOINT = 5
_HASH_PREFIX_LENGTH = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each `(source, target)` edge and its reverse, in a single scan."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, *other_columns)


def weighted_page_rank(
    undirected_edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on undirected `(source, target, weight)` edges, each listed once.

    Returns `(node, strength, score)`. Scores start at 1 and sum to the number of nodes.
    Edges are partitioned once, with high-degree nodes salted, so iterations shuffle only scores.
    """
    edges = symmetrize_edges(materialize(undirected_edges))
    nodes = materialize_with_stats(
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    inbound_edges = lookup_join(
        edges.withColumnRenamed("target", "node"), nodes, "node"
    ).select(F.col("source").alias("node"), F.col("id").alias("target_id"), "weight")
    normalized_edges = materialize(
        lookup_join(inbound_edges, nodes, "node").select(
            "id", "target_id", (F.col("weight") / F.col("strength")).alias("share")
        )
    )
    scores = nodes.frame.select("id", F.lit(1.0).alias("score"))
    # Matching partition counts keep each iteration's scores co-partitioned with the edges.
    spark = undirected_edges.sparkSession
    with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(task_count(spark))}):
        scores = _propagate_scores(scores, normalized_edges, iterations, damping)
    return nodes.frame.join(scores, "id").select("node", "strength", "score")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Propagate `(id, score)` along `(id, target_id, share)` edges, cached across iterations."""
    salter = HotKeySalter.for_facts(edges, ["id"])
    cached_edges = (
        repartition_for_expansion(salter.split(edges), *salter.join_keys)
        .sortWithinPartitions("id")
        .persist()
    )
    new_score = (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )
    try:
        # Populate the cache so the planner knows its partitioning and does not reshuffle it.
        cached_edges.count()
        for step in range(1, iterations + 1):
            scores = (
                cached_edges.join(
                    salter.replicate(scores).hint("shuffle_hash"), salter.join_keys
                )
                .groupBy(F.col("target_id").alias("id"))
                .agg(new_score)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                scores = materialize(scores)
    finally:
        cached_edges.unpersist()
    return scores


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label the string nodes of undirected `(source, target)` edges as `(node, component)`.

    Each component is identified by an arbitrary member node. Nodes with only self-loops are
    omitted.

    Each iteration sorts the edges, which co-locates a node's neighbours while letting high-degree
    nodes span many tasks, then contracts each component within an Arrow batch to a single root.
    A node with several roots connects them in the next, smaller graph. This is the contraction of
    Lulli et al., "Fast Connected Components Computation in Large Graphs by Vertex Pruning"
    (2017); the number of iterations is logarithmic in the length of the longest chain.
    """
    edges = undirected_edges.filter(F.col("source") != F.col("target")).select(
        _add_hash_prefix("source").alias("source"),
        _add_hash_prefix("target").alias("target"),
    )
    parent_levels = []
    while True:
        roots = (
            symmetrize_edges(edges)
            .distinct()
            .orderBy("source", "target")
            .mapInArrow(_roots_within_batches, "node string, root string")
            .withColumn("parent", F.min("root").over(Window.partitionBy("node")))
            .distinct()
        )
        is_bridge = F.col("root") != F.col("parent")
        contracted = materialize_with_stats(roots, bridges=F.count_if(is_bridge))
        parent_levels.append(
            contracted.frame.filter(~is_bridge).select("node", "parent")
        )
        if not contracted.totals.bridges:
            break
        edges = contracted.frame.filter(is_bridge).select(
            F.col("root").alias("source"), F.col("parent").alias("target")
        )

    labels = parent_levels.pop()
    for parents in reversed(parent_levels):
        labels = lookup_join(
            parents, labels.toDF("parent", "label"), "parent", "left"
        ).select("node", F.coalesce("label", "parent").alias("parent"))
    return labels.select(
        _strip_hash_prefix("node").alias("node"),
        _strip_hash_prefix("parent").alias("component"),
    )


def _add_hash_prefix(node_column: str) -> Column:
    """Prefix node names with a hash, because chains with ascending names contract slowly."""
    return F.concat(F.left(F.md5(node_column), F.lit(_HASH_PREFIX_LENGTH)), node_column)


def _strip_hash_prefix(node_column: str) -> Column:
    return F.substr(node_column, F.lit(_HASH_PREFIX_LENGTH + 1))


def _roots_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component within the batch."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays([batch["source"], batch["target"]])).sort()
        sources, targets = (
            pc.index_in(column, nodes).to_numpy() for column in batch.columns
        )
        roots = local_connected_components(sources, targets, len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each 0-based node index to the smallest index in its component, within a single task."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left := roots[sources], right := roots[targets]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest of `(node, parent)` rows to `(node, root, hops)`, omitting root nodes.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    paths = materialize_with_stats(
        parents.select("node", F.col("parent").alias("root"), F.lit(1).alias("hops"))
    )
    while True:
        current = paths.frame.select("node", "root", "hops")
        joined = lookup_join(
            current, current.toDF("root", "beyond", "more_hops"), "root", "left"
        )
        paths = materialize_with_stats(
            joined.select(
                "node",
                F.coalesce("beyond", "root").alias("root"),
                (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
                "more_hops",
            ),
            moved=F.count("more_hops"),
        )
        if not paths.totals.moved:
            return paths.frame.drop("more_hops")
