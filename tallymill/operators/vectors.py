"""TF-IDF document vectors, stored as one row per weight to support documents of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from tallymill.plans.tasks import repartition_for_expansion
from tallymill.sinks.tables import write_work_table

_WORDS_PER_CHUNK = 10_000


def with_tfidf(term_counts: DataFrame) -> DataFrame:
    """Add `score = count * ln(N / doc_count)`, `doc_count` and a `word_id` to term counts."""
    num_documents = term_counts.agg(F.count_distinct("doc")).scalar()
    vocab = (
        term_counts.groupBy("word")
        .agg(F.count("*").alias("doc_count"))
        .withColumn("idf", F.ln(num_documents / F.col("doc_count")))
        .withColumn("word_id", F.monotonically_increasing_id())
    )
    scored = lookup_join(term_counts, vocab, "word").withColumn(
        "score", F.col("count") * F.col("idf")
    )
    return scored.drop("idf")


@dataclass(frozen=True)
class UnitVectors:
    """L2-normalized document vectors. Numeric ids keep the join keys compact."""

    # (doc, doc_id, words, norm) for each document with a non-zero vector.
    documents: MaterializedTable
    # (doc_id, word_id, weight, count, is_shared); a shared word occurs in multiple documents.
    weights: DataFrame

    def named(self, df: DataFrame, id_column: str, name_column: str) -> DataFrame:
        """Replace a column of document ids with the document names."""
        names = self.documents.frame.select(
            F.col("doc_id").alias(id_column), F.col("doc").alias(name_column)
        )
        return lookup_join(df, self.documents.narrowed_to(names), id_column).drop(
            id_column
        )


def unit_vectors(term_counts: DataFrame) -> UnitVectors:
    """Build an L2-normalized TF-IDF vector per document. Scans `term_counts` several times."""
    scored = with_tfidf(term_counts).filter(F.col("score") > 0)
    is_shared = (F.col("doc_count") > 1).alias("is_shared")
    scored = write_work_table(
        scored.select("doc", "word_id", "count", "score", is_shared), "tfidf"
    )
    documents = materialize_with_stats(
        scored.groupBy("doc")
        .agg(
            F.count("*").alias("words"),
            F.sqrt(F.sum(F.col("score") ** 2)).alias("norm"),
        )
        .withColumn("doc_id", F.monotonically_increasing_id())
    )
    weights = lookup_join(scored, documents, "doc").select(
        "doc_id",
        "word_id",
        (F.col("score") / F.col("norm")).alias("weight"),
        "count",
        "is_shared",
        F.pmod(F.hash("word_id"), F.ceil(F.col("words") / _WORDS_PER_CHUNK)).alias(
            "piece"
        ),
    )
    # Co-locate each document's weights so later per-document sums are aggregated map-side.
    colocated = (
        repartition_for_expansion(weights, "doc_id", "piece")
        .sortWithinPartitions("doc_id")
        .drop("piece")
    )
    return UnitVectors(documents, materialize(colocated))
