"""Topic modelling with latent Dirichlet allocation (LDA), fitted by expectation maximization.

The model is a table with one row per word, so no process holds the full vocabulary. Each
iteration joins blocks of term counts to their model rows, allocates each count across topics,
and sums by word (Asuncion et al., "On Smoothing and Inference for Topic Models", 2009).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import concat_in_order, sum_or_zero
from tallymill.plans.blocks import Block, RowBlocks, as_lists, runs, sum_vectors
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.ordering import top_k
from tallymill.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Pseudo-count for both the document-topic and topic-word distributions.
_DIRICHLET_PRIOR = 0.1
# Documents with more distinct words than this are split into several bags of words, whose topic
# counts are summed afterwards. Each bag is small enough to fit in a single block.
_WORDS_PER_BAG = 50_000
_MIXTURE_STEPS = 10
_COUNTS_PER_BATCH = 5_000
_TOPIC_COUNTS_SCHEMA = "id bigint, vector array<double>"


@dataclass(frozen=True)
class TopicModel:
    # (topic, place, word, probability): the top words of each topic.
    words: DataFrame
    # (doc, topic, weight): the topic mixture of each document; its weights sum to 1.
    mixtures: DataFrame

    def labelled_mixtures(self) -> DataFrame:
        """Return the mixtures with each topic's top words concatenated in `top_words`."""
        labels = self.words.groupBy("topic").agg(
            concat_in_order("word", "place", separator=" ").alias("top_words")
        )
        labelled = lookup_join(self.mixtures, labels, "topic")
        return labelled.select("doc", "topic", "weight", "top_words")


def fit_topic_model(
    counts: DataFrame,
    k: int = 10,
    *,
    iterations: int = 10,
    leading_words: int = 10,
    seed: int = 0,
) -> TopicModel:
    """Fit `k` topics on the full corpus and vocabulary. Scans the term counts several times."""
    counts = counts.filter(F.col("doc").isNotNull())
    bag_counts = materialize_with_stats(
        counts.groupBy("doc").agg(F.ceil(F.count("*") / _WORDS_PER_BAG).alias("bags"))
    )
    term_id = F.xxhash64("word").alias("id")
    bag_id = F.xxhash64("doc", F.pmod(F.xxhash64("word"), F.coalesce("bags", F.lit(1))))
    with_bag_counts = lookup_join(
        counts, bag_counts.frame.filter(F.col("bags") > 1), "doc", "left"
    )
    matrix = RowBlocks.of(with_bag_counts.select(bag_id, term_id, "count"))

    def random_weight(topic: int) -> Column:
        return (
            1 + F.xxhash64(F.lit(seed), F.lit(f"topic_{topic}"), "id") / 2.0**63
        ) / k

    vocabulary = materialize(
        counts.groupBy("word", term_id).agg(F.sum("count").alias("count"))
    )
    initial_counts = F.array(
        *(F.col("count") * random_weight(topic) for topic in range(k))
    )
    model = _word_probabilities(
        matrix, vocabulary.select("id", initial_counts.alias("vector")), k
    )
    for _ in range(iterations):
        by_term = matrix.apply(
            model, partial(_topic_counts_by_term, k), _TOPIC_COUNTS_SCHEMA
        )
        model = _word_probabilities(matrix, by_term, k)

    doc_bags = bag_counts.frame.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("bags") - 1))
    )
    bag_to_doc = doc_bags.select("doc", F.xxhash64("doc", "part").alias("id"))
    by_bag = matrix.apply(model, partial(_topic_counts_by_bag, k), _TOPIC_COUNTS_SCHEMA)
    partial_counts = by_bag.join(bag_to_doc.hint("merge"), "id").select(
        F.col("doc").alias("id"), "vector"
    )
    by_doc = sum_vectors(partial_counts, k)
    topic_counts = [F.col("vector")[topic] for topic in range(k)]
    normalizer = sum(topic_counts) + k * _DIRICHLET_PRIOR
    weights = F.array(
        *((count + _DIRICHLET_PRIOR) / normalizer for count in topic_counts)
    )
    mixtures = by_doc.select("id", F.posexplode(weights)).toDF("doc", "topic", "weight")

    word_vectors = vocabulary.withColumnRenamed("id", "column").join(
        model.hint("merge"), "column"
    )
    per_topic = word_vectors.select(
        "word", F.posexplode("vector").alias("topic", "probability")
    )
    top_words = top_k(
        per_topic, ["topic"], [F.desc("probability"), "word"], leading_words
    )
    return TopicModel(
        top_words.select("topic", "place", "word", "probability"), mixtures
    )


def _word_probabilities(
    matrix: RowBlocks, topic_counts: DataFrame, k: int
) -> DataFrame:
    """Return smoothed term counts as `(column, vector)`, normalized to sum to 1 per topic."""
    counts = [F.col("vector")[topic] for topic in range(k)]
    model = matrix.column_sums(topic_counts, k)
    totals = model.agg(
        *(sum_or_zero(count) + _DIRICHLET_PRIOR * F.count("*") for count in counts)
    ).first()
    smoothed = F.array(
        *((count + _DIRICHLET_PRIOR) / total for count, total in zip(counts, totals))
    )
    return model.select("id", smoothed).toDF("column", "vector")


def _topic_counts_by_term(k: int, block: Block, model: pa.Table) -> pa.Table:
    sums = np.zeros((k, len(block.columns)))
    for term_indices, _, topic_counts in _allocate_topic_counts(
        block, block.dense(model, k)
    ):
        for topic in range(k):
            np.add.at(sums[topic], term_indices, topic_counts[topic])
    return pa.table({"id": block.columns, "vector": as_lists(sums.T)})


def _topic_counts_by_bag(k: int, block: Block, model: pa.Table) -> pa.Table:
    allocations = _allocate_topic_counts(block, block.dense(model, k))
    sums = np.hstack(
        [np.add.reduceat(counts, offsets, axis=1) for _, offsets, counts in allocations]
    )
    return pa.table({"id": block.rows, "vector": as_lists(sums.T)})


def _allocate_topic_counts(
    block: Block, model: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the term indices, bag offsets and expected topic counts for each batch of bags."""
    lengths = np.diff(block.offsets)
    for batch in runs(lengths, _COUNTS_PER_BATCH):
        entries = slice(block.offsets[batch.start], block.offsets[batch.stop])
        term_indices = block.places[entries]
        offsets = block.offsets[batch] - entries.start
        probabilities = model.take(term_indices, axis=1)
        mixtures = np.ones((1, len(offsets)))
        for _ in range(_MIXTURE_STEPS):
            topic_counts = probabilities * np.repeat(mixtures, lengths[batch], axis=1)
            topic_counts *= block.values[entries] / topic_counts.sum(axis=0)
            mixtures = np.add.reduceat(topic_counts, offsets, axis=1) + _DIRICHLET_PRIOR
        yield term_indices, offsets, topic_counts
