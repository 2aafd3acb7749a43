"""Near-duplicate detection: a Jaccard similarity self-join using a MinHash LSH forest.

The tries of all trees are stored as a single range-sorted table of labels. The search starts with
full labels and shortens the required prefix until the matches found so far imply the target
recall. Every candidate pair is verified against its full word shingle sets.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.forest import LEAVES_SCHEMA, LshForest
from tallymill.llm.frames import (
    map_batches,
    null_safe_key,
    text_digest,
    unnest_columns,
    nest_columns,
)
from tallymill.llm.hashing import SHINGLE_WORDS
from tallymill.llm.verification import (
    VERIFICATION_SCHEMA,
    TILE_KEYS,
    CandidatePairVerifier,
)
from tallymill.plans.graphs import connected_components
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import repartition_for_expansion
from tallymill.plans.workspace import Workspace

# Short texts count as this many bytes, which also caps the number of texts per block.
_MIN_TEXT_BYTES = 4096


def similarity_join(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 1 - 1e-8,
    trees: int = 48,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Assign each `(doc_id, text)` row to a cluster of near-duplicates.

    Returns `(doc_id, class_id, links, class_size, keep, digest)`. Two rows match if their
    similarity is at least `threshold`, and `links` is a row's match count. A cluster is a
    connected component of the match graph. Its `class_id` is its smallest id, and that row has
    `keep` set. There are no false positives, and expected recall is at least `recall`. `digest`
    is the hash of the text.

    Exact duplicates are searched only once. For a large group of near-duplicates, a task holds at
    most two blocks of about `block_bytes`, and candidate pairs are never shuffled.

    A text with too few words forms a single shingle. A null or blank text has no shingles or
    matches and forms a singleton cluster. Duplicate rows match like any other exact duplicates,
    and null ids sort last.
    """
    forest = LshForest(threshold, recall, trees, shingle_words)

    @F.arrow_udf("array<bigint>")
    def compute_labels(texts: pa.Array) -> pa.Array:
        return forest.labels(texts)

    with Workspace(documents.sparkSession, "similarity") as workspace:
        hashed_docs = documents.select("doc_id", text_digest().alias("digest"), "text")
        labelled_docs = workspace.table(
            hashed_docs.withColumn("labels", compute_labels("text")).drop("text")
        )
        distinct_texts = workspace.table(
            labelled_docs.filter(F.col("labels").isNotNull())
            .groupBy("digest", "labels")
            .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
            .withColumn("id", F.monotonically_increasing_id())
        )
        leaves = workspace.table(_find_non_singleton_leaves(distinct_texts, forest))
        text_lookup = hashed_docs.drop("doc_id").dropDuplicates(["digest"])
        candidate_metadata = distinct_texts.join(
            leaves.select("id").distinct(), "id", "left_semi"
        )
        candidates = workspace.table(
            candidate_metadata.join(text_lookup, "digest").withColumn(
                "size", F.octet_length("text")
            )
        )
        matches = _search(leaves, candidates, forest, block_bytes, workspace)
        return materialize(
            _assign_clusters(
                labelled_docs.drop("labels"),
                _build_duplicate_clusters(distinct_texts.drop("labels"), matches),
            )
        )


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `documents`, keeping one unmodified row per `similarity_join` cluster."""
    join_keys = {"id": null_safe_key("doc_id"), "digest": text_digest()}
    duplicates = clusters.filter(~F.col("keep")).select(
        join_keys["id"].alias("id"), F.unhex("digest").alias("digest")
    )
    keyed_docs = nest_columns(documents, **join_keys).dropDuplicates(list(join_keys))
    return unnest_columns(
        keyed_docs.join(duplicates.distinct(), list(join_keys), "left_anti")
    )


def _find_non_singleton_leaves(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return the sorted tries without singleton leaves. Also sorting by id splits skewed nodes."""
    leaves = texts.select("id", F.posexplode("labels").alias("tree", "label"))
    tries = leaves.select("label", "id", "tree").orderBy("label", "id")
    return map_batches(tries, forest.branching_leaves, LEAVES_SCHEMA)


def _search(
    leaves: DataFrame,
    candidates: DataFrame,
    forest: LshForest,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Verify candidate tiles at decreasing prefix lengths and return `(id, root, links)`."""
    pass_results = []
    previous_depth = None
    depth = forest.longest
    while depth:
        tiles = _build_tiles(
            workspace.table(_build_candidate_groups(leaves, forest, depth)),
            candidates,
            block_bytes,
        )
        pass_results.append(
            workspace.table(
                map_batches(
                    tiles,
                    CandidatePairVerifier(forest, depth, previous_depth),
                    VERIFICATION_SCHEMA,
                )
            )
        )
        results = reduce(DataFrame.union, pass_results)
        similarity_histogram = (
            results.filter(F.col("id").isNull())
            .groupBy("percent")
            .sum("pairs")
            .collect()
        )
        previous_depth = depth
        depth = forest.next_depth(depth, dict(similarity_histogram))
    return results.filter(F.col("id").isNotNull())


def _build_candidate_groups(
    leaves: DataFrame, forest: LshForest, depth: int
) -> DataFrame:
    """Group texts that share a trie node at `depth`, returning `(leader, id, led_trees)`.

    `leader` is the node's smallest id. `led_trees` is a bitmask of the trees in which the text
    has that leader.
    """
    node = F.shiftright("label", forest.ignored_bits(depth))
    node_members = leaves.filter(F.col("depth") >= depth).select(
        "id", "tree", node.alias("node")
    )
    leaders = node_members.groupBy("node").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return (
        lookup_join(node_members, leaders.filter("leader < last").drop("last"), "node")
        .groupBy("leader", "id")
        .agg(F.bit_or(F.expr("shiftleft(1L, tree)")).alias("led_trees"))
    )


def _build_tiles(
    groups: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Join each member to its text, replicate it once per block of its group, and sort by tile."""
    effective_size = F.greatest("size", F.lit(_MIN_TEXT_BYTES))
    num_blocks = F.least(F.ceil(F.sum(effective_size) / block_bytes), F.count("*"))
    block_counts = (
        groups.join(candidates, "id").groupBy("leader").agg(num_blocks.alias("blocks"))
    )
    block = F.col("block")
    other_block = F.col("other")
    members = (
        lookup_join(groups, block_counts.filter("blocks > 1"), "leader", "left")
        .fillna({"blocks": 1})
        .join(candidates.select("id", "copies", "labels", "text"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
    )
    return repartition_for_expansion(members, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS
    )


def _build_duplicate_clusters(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `links`, `class_size` and the cluster's `first` row per exact or near-duplicate text."""
    edge_cols = (F.col(name).cast("string") for name in ("id", "root"))
    components = connected_components(
        matches.select(*edge_cols).toDF("source", "target")
    )
    components = components.select(
        *(F.col(name).cast("long") for name in components.columns)
    )
    members = materialize(
        texts.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("links") > 0)
        .join(components.toDF("id", "component"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    sort_key = F.struct(
        F.col("first_doc").isNull().alias("unnamed"), "first_doc", "digest"
    )
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    members = members.select("digest", "links", "component")
    return lookup_join(members, clusters, "component").drop("component")


def _assign_clusters(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    first_doc = F.col("first.first_doc")
    first_digest = F.col("first.digest")
    is_representative = F.col("doc_id").eqNullSafe(first_doc) & (
        F.col("digest") == first_digest
    )
    return lookup_join(documents, clusters, "digest", "left").select(
        "doc_id",
        F.coalesce(first_doc, "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("first").isNull() | is_representative).alias("keep"),
        F.lower(F.hex("digest")).alias("digest"),
    )
