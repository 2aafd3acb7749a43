"""Approximate nearest-neighbour search for documents, avoiding an all-pairs comparison."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.vectors import UnitVectors, unit_vectors
from tallymill.plans.blocks import Block, deal_rows, places_among, ranges, runs
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.ordering import top_k
from tallymill.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

logger = logging.getLogger(__name__)

_INITIAL_AUDIT_SAMPLE_SIZE = 64
_STANDARD_ERRORS = 3
# If the estimate exceeds `min_share` by this margin, grow the audit sample instead of the search.
_AUDIT_MARGIN = 0.02
_CENTRAL_DOCUMENTS = 6
_WEIGHTS_PER_BLOCK = 2_000_000
_LOOKUPS_PER_BATCH = 1_000_000
_BAG_SCHEMA = "doc_id bigint, words array<bigint>, counts array<bigint>"
_SIMILARITY_SCHEMA = "doc_id bigint, other_id bigint, similarity double"


def related_documents(
    term_counts: DataFrame, k: int = 5, *, min_share: float = 0.85, breadth: int = 16
) -> DataFrame:
    """Return each document's `k` nearest neighbours as `(doc, place, other_doc, similarity)`.

    Scores are exact cosine similarities of the full TF-IDF vectors; only neighbour selection is
    approximate. Candidates come from the top `breadth` postings of each of a document's top
    `breadth` terms, plus the few documents most similar to the corpus as a whole.

    The result is audited against an exact search on a sample of documents. `breadth` doubles,
    converging on an exact search, until the neighbours reach `min_share` of the optimal total
    similarity by a margin of three standard errors. No pair is scored twice, and a document is
    searched again only while an unscored candidate could still change its top `k`.
    """
    if not 0 <= min_share < 1:
        raise ValueError("min_share must be at least 0 and below 1")
    vectors = unit_vectors(term_counts)
    shared_weights = vectors.weights.filter("is_shared")
    weights = shared_weights.select("doc_id", "word_id", "weight")
    audit = _SimilarityAudit(vectors, weights, k)
    scored = materialize(_similarities_to(weights, _find_central_documents(weights)))
    searching = weights
    while True:
        pairs, upper_bounds = _candidate_pairs(searching, weights, breadth)
        new_pairs = pairs.join(scored, ["doc_id", "other_id"], "left_anti")
        scored = scored.union(materialize(_cosines(new_pairs, vectors, shared_weights)))
        deduped = scored.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )
        neighbours = materialize(_best(deduped, "doc_id", "other_id", k))
        if audit.confirms(neighbours, min_share):
            break
        kth_neighbours = neighbours.filter(F.col("place") == k).join(
            upper_bounds, "doc_id"
        )
        converged = kth_neighbours.filter(
            F.col("similarity") >= F.col("unseen")
        ).select("doc_id")
        searching = lookup_join(searching, converged, "doc_id", "left_anti")
        breadth = 2 * breadth
    with_names = vectors.named(
        vectors.named(neighbours, "doc_id", "doc"), "other_id", "other_doc"
    )
    return with_names.select("doc", "place", "other_doc", "similarity")


class _SimilarityAudit:
    """Checks search quality against exact results on a sample that grows until conclusive."""

    def __init__(self, vectors: UnitVectors, weights: DataFrame, k: int) -> None:
        self._documents = vectors.documents
        self._weights = weights
        self._k = k
        self._attainable: dict[int, float] = {}
        self._grow_to(_INITIAL_AUDIT_SAMPLE_SIZE)

    def confirms(self, neighbours: DataFrame, min_share: float) -> bool:
        while True:
            share, std_error = self._estimate(neighbours)
            logger.info(
                "%d documents reach %.3f +- %.3f",
                len(self._attainable),
                share,
                std_error,
            )
            if share - _STANDARD_ERRORS * std_error >= min_share:
                return True
            if share < min_share + _AUDIT_MARGIN:
                return False
            self._grow_to(4 * len(self._attainable))

    def _grow_to(self, size: int) -> None:
        sample_ids = _ids(self._documents.frame.orderBy(F.xxhash64("doc")), size)
        new_ids = [doc_id for doc_id in sample_ids if doc_id not in self._attainable]
        exact_top_k = _best(
            _similarities_to(self._weights, new_ids), "other_id", "doc_id", self._k
        )
        sums = dict(exact_top_k.groupBy("other_id").sum("similarity").collect())
        self._attainable |= {doc_id: sums.get(doc_id, 0.0) for doc_id in new_ids}

    def _estimate(self, neighbours: DataFrame) -> tuple[float, float]:
        """Return the achieved share of the optimal total similarity and its standard error.

        The standard error is 0 once the sample covers all documents.
        """
        optimal = np.array(list(self._attainable.values()))
        if not optimal.any():
            return 1.0, float(len(optimal) < self._documents.rows)
        sampled = neighbours.filter(
            f"doc_id IN ({', '.join(map(str, self._attainable))})"
        )
        sums = dict(sampled.groupBy("doc_id").sum("similarity").collect())
        achieved = np.array([sums.get(doc_id, 0.0) for doc_id in self._attainable])
        share = achieved.sum() / optimal.sum()
        unsampled_fraction = 1 - len(achieved) / self._documents.rows
        residual_norm = np.linalg.norm(achieved - share * optimal)
        return share, residual_norm * np.sqrt(unsampled_fraction) / optimal.sum()


def _best(
    pairs: DataFrame, group_column: str, neighbour_column: str, k: int
) -> DataFrame:
    return top_k(pairs, [group_column], [F.desc("similarity"), neighbour_column], k)


def _ids(ordered: DataFrame, limit: int) -> list[int]:
    return [row.doc_id for row in ordered.select("doc_id").take(limit)]


def _alias_as_other(weights: DataFrame) -> DataFrame:
    return weights.select(
        F.col("doc_id").alias("other_id"),
        "word_id",
        F.col("weight").alias("other_weight"),
    )


def _dot_products(joined_weights: DataFrame) -> DataFrame:
    return (
        joined_weights.filter(F.col("doc_id") != F.col("other_id"))
        .groupBy("doc_id", "other_id")
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    )


def _similarities_to(weights: DataFrame, target_ids: list[int]) -> DataFrame:
    """Compute every document's exact cosine similarity to a few target documents (`other_id`)."""
    target_weights = _alias_as_other(weights.filter(F.col("doc_id").isin(target_ids)))
    return _dot_products(lookup_join(weights, target_weights, "word_id"))


def _find_central_documents(weights: DataFrame) -> list[int]:
    """Return the ids of the documents with the highest total similarity to all others.

    These long documents match through many low-weight terms, so a keyword search would miss them.
    """
    word_totals = weights.groupBy("word_id").agg(F.sum("weight").alias("all"))
    centrality = F.sum(F.col("weight") * (F.col("all") - F.col("weight"))).alias(
        "closeness"
    )
    scores = (
        lookup_join(weights, word_totals, "word_id").groupBy("doc_id").agg(centrality)
    )
    return _ids(scores.orderBy(F.desc("closeness")), _CENTRAL_DOCUMENTS)


def _candidate_pairs(
    searching: DataFrame, weights: DataFrame, breadth: int
) -> tuple[DataFrame, DataFrame]:
    """Select up to `breadth` candidates per document, ranked by partial score on top terms.

    Also returns `unseen`, an upper bound on the similarity of any non-candidate: the last
    candidate's partial score plus the L2 norm of the weights of the terms whose posting lists
    were not fully scanned.
    """
    keywords = top_k(
        searching, ["doc_id"], [F.desc("weight"), "word_id"], breadth
    ).drop("place")
    top_postings = materialize_with_stats(
        top_k(weights, ["word_id"], [F.desc("weight"), "doc_id"], breadth)
    )
    other_weights = top_postings.narrowed_to(_alias_as_other(top_postings.frame))
    partial_scores = _dot_products(lookup_join(keywords, other_weights, "word_id"))
    candidates = materialize(_best(partial_scores, "doc_id", "other_id", breadth))

    is_last = F.col("place") == breadth
    truncated_terms = top_postings.narrowed_to(top_postings.frame.filter(is_last))
    fully_scanned = lookup_join(keywords, truncated_terms, "word_id", "left_anti")
    squares = searching.select("doc_id", F.col("weight") ** 2, F.lit(0.0))
    squares = squares.union(
        fully_scanned.select("doc_id", -(F.col("weight") ** 2), F.lit(0.0))
    )
    bound_parts = squares.union(
        candidates.filter(is_last).select("doc_id", F.lit(0.0), "similarity")
    )
    upper_bound = (F.sqrt(F.abs(F.sum("square"))) + F.sum("partial")).alias("unseen")
    bounds = (
        bound_parts.toDF("doc_id", "square", "partial")
        .groupBy("doc_id")
        .agg(upper_bound)
    )
    return candidates.select("doc_id", "other_id"), bounds


def _cosines(pairs: DataFrame, vectors: UnitVectors, weights: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of each pair and return it in both directions.

    The cost per pair is proportional to the shorter document, which is shuffled as a bag of words
    once to each block containing its candidates. Its weight for a word equals the candidate's
    weight times the ratio of their counts, divided by the ratio of their norms.
    """
    pairs = materialize(pairs)
    for id_column in ("doc_id", "other_id"):
        stats = F.struct("words", F.col("doc_id").alias("id"), "norm")
        doc_stats = vectors.documents.frame.select("doc_id", stats).toDF(
            id_column, f"{id_column}_facts"
        )
        pairs = lookup_join(pairs, vectors.documents.narrowed_to(doc_stats), id_column)
    shorter, longer = (
        func("doc_id_facts", "other_id_facts") for func in (F.least, F.greatest)
    )
    oriented = pairs.select(
        shorter["id"], longer["id"], longer["norm"] / shorter["norm"]
    )

    score_per_count = F.col("weight") * F.col("weight") / F.col("count")
    entries, num_blocks = deal_rows(
        weights.select("doc_id", "word_id", score_per_count), _WEIGHTS_PER_BLOCK
    )
    row_blocks = entries.select("row", F.col("block").alias("destination")).distinct()
    routes = (
        lookup_join(
            materialize(oriented.toDF("doc_id", "row", "scale").distinct()),
            row_blocks,
            "row",
        )
        .groupBy("doc_id", "destination")
        .agg(F.collect_list(F.struct("row", "scale")).alias("partners"))
    )
    bags = weights.select("doc_id", "word_id", F.col("count").cast("long")).mapInArrow(
        _build_word_bags, _BAG_SCHEMA
    )
    query_bags = bags.join(routes.hint("merge"), "doc_id").repartitionById(
        num_blocks, "destination"
    )
    similarities = (
        entries.repartitionById(num_blocks, "block")
        .groupBy("block")
        .cogroup(query_bags.groupBy("destination"))
        .applyInArrow(_candidate_dot_products, _SIMILARITY_SCHEMA)
        .groupBy("doc_id", "other_id")
        .agg(F.sum("similarity").alias("similarity"))
    )
    symmetric_pairs = F.stack(F.lit(2), "doc_id", "other_id", "other_id", "doc_id")
    return similarities.select(
        symmetric_pairs.alias("doc_id", "other_id"), "similarity"
    )


def _build_word_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows of the same document into one bag-of-words row.

    A document may span several bags; their partial dot products are summed downstream.
    """
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
        offsets = np.append(starts, len(doc_ids)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column) for column in batch.columns[1:]
        )
        yield pa.record_batch(
            [doc_ids[starts], *list_arrays], ["doc_id", "words", "counts"]
        )


def _candidate_dot_products(entries: pa.Table, visitors: pa.Table) -> pa.Table:
    """Compute the dot product of each query bag in `visitors` with its candidates in the block."""
    block = Block.of(entries)
    cell_keys = (
        np.arange(len(block.rows)).repeat(np.diff(block.offsets)) << 32 | block.places
    )
    other_ids, scales = (
        field.to_numpy() for field in pc.list_flatten(visitors["partners"]).flatten()
    )
    row_indices = places_among(pa.array(other_ids), block.rows).astype(np.int64)
    bag_sizes, candidate_counts = (
        pc.list_value_length(visitors[name]).to_numpy().astype(np.int64)
        for name in ("words", "partners")
    )
    products = np.zeros(len(other_ids))
    pair_offsets = np.append(0, candidate_counts.cumsum())
    for chunk in runs(bag_sizes * candidate_counts, _LOOKUPS_PER_BATCH):
        bags = visitors[chunk]
        pair_slice = slice(pair_offsets[chunk.start], pair_offsets[chunk.stop])
        sizes = bag_sizes[chunk].repeat(candidate_counts[chunk])
        word_indices = ranges(
            (bag_sizes[chunk].cumsum() - bag_sizes[chunk]).repeat(
                candidate_counts[chunk]
            ),
            sizes,
        )
        # Words missing from the block get column index -1, which matches no cell.
        column_indices = places_among(pc.list_flatten(bags["words"]), block.columns)[
            word_indices
        ]
        lookup_keys = row_indices[pair_slice].repeat(sizes) << 32 | column_indices
        positions = np.searchsorted(cell_keys, lookup_keys).clip(max=len(cell_keys) - 1)
        counts = pc.list_flatten(bags["counts"]).to_numpy()[word_indices] * (
            cell_keys[positions] == lookup_keys
        )
        products[pair_slice] = np.add.reduceat(
            counts * block.values[positions], sizes.cumsum() - sizes
        )
    doc_ids = visitors["doc_id"].to_numpy().repeat(candidate_counts)
    return pa.table(
        {"doc_id": doc_ids, "other_id": other_ids, "similarity": products * scales}
    )
