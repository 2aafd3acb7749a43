"""Document genre classification with multinomial naive Bayes.

The model is a table with one row per observed (word, genre) pair, so neither the vocabulary
size nor the number of genres needs a limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.blocks import Block, RowBlocks, places_among, ranges
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_COUNTS_PER_BLOCK = 2_000_000


def classify_genres(
    counts: DataFrame, documents: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Predict a genre for each distinct `doc` in `documents`: `(doc, trained, predicted_genre)`.

    Trains with Laplace smoothing on the documents whose `(doc, genre, holdout)` catalogue
    row has a genre and is not held out. The term counts are scanned several times.
    """
    labels = catalogue.filter(~F.col("holdout")).select("doc", "genre")
    labelled = materialize_with_stats(documents.join(labels, "doc", "left"))
    training_docs = labelled.frame.filter(F.col("genre").isNotNull())
    is_training = F.col("genre").isNotNull().alias("trained")

    model = materialize_with_stats(
        lookup_join(counts, labelled.narrowed_to(training_docs), "doc")
        .groupBy("word", "genre")
        .agg(F.sum("count").alias("uses")),
        words=F.count_distinct("word"),
    )
    # The log denominator is the same for all in-vocabulary words within a genre. The log
    # numerator, ln(1 + uses), is summed separately as `evidence`.
    log_denominator = F.ln(
        F.coalesce("uses", F.lit(0)) + max(model.totals.words, 1)
    ).alias("word_cost")
    genres = materialize_with_stats(
        training_docs.groupBy("genre")
        .agg(F.ln(F.count("*")).alias("prior"))
        .join(
            model.frame.groupBy("genre").agg(F.sum("uses").alias("uses")),
            "genre",
            "left",
        )
        .select("genre", F.struct(log_denominator, "prior", "genre").alias("terms"))
    )
    dtypes = dict(counts.dtypes) | dict(model.frame.dtypes)
    schema = f"doc {dtypes['doc']}, genre {dtypes['genre']}, evidence double"
    scores = materialize(
        RowBlocks.of(counts.select("doc", "word", "count"), _COUNTS_PER_BLOCK)
        .apply(
            model.frame.withColumnRenamed("word", "column"),
            _compute_genre_scores,
            schema,
        )
        .groupBy("doc", "genre")
        .agg(F.sum("evidence").alias("evidence"))
    )
    doc_lengths = scores.filter(F.col("genre").isNull()).select(
        "doc", F.col("evidence").alias("length")
    )
    best_matched = (
        lookup_join(lookup_join(scores, genres, "genre"), doc_lengths, "doc")
        .groupBy("doc", "length")
        .agg(F.max(_posterior(F.col("terms"), F.col("evidence"))).alias("matched"))
    )
    best_unmatched = F.array_max(
        F.transform("contenders", lambda params: _posterior(params, 0))
    )
    return (
        labelled.frame.join(best_matched, "doc", "left")
        .withColumn("contenders", _candidate_genres(genres.frame))
        .select(
            "doc",
            is_training,
            F.greatest("matched", best_unmatched)["genre"].alias("predicted_genre"),
        )
    )


def _compute_genre_scores(block: Block, model: pa.Table) -> pa.Table:
    """Sum `count * ln(1 + uses)` for each document and genre that have a word in common.

    The row with a null genre holds the document's number of in-vocabulary tokens.
    """
    word_order = np.argsort(block.places, kind="stable")
    doc_indices = np.arange(len(block.rows)).repeat(np.diff(block.offsets))[word_order]
    counts = block.values[word_order]
    doc_freqs = np.bincount(block.places)
    offsets = doc_freqs.cumsum() - doc_freqs

    def score_genre(
        genre: pa.Scalar, word_indices: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        entries = ranges(offsets[word_indices], doc_freqs[word_indices])
        totals = np.bincount(
            doc_indices[entries],
            counts[entries] * weights.repeat(doc_freqs[word_indices]),
        )
        matched_docs = np.flatnonzero(totals)
        columns = [block.rows.take(matched_docs), pa.repeat(genre, len(matched_docs))]
        return pa.table(
            [*columns, totals[matched_docs].astype(float)], ["doc", "genre", "evidence"]
        )

    word_indices = places_among(model["column"], block.columns)
    vocabulary = np.unique(word_indices)
    tables = [
        score_genre(
            pa.scalar(None, model["genre"].type), vocabulary, np.ones(len(vocabulary))
        )
    ]
    word_counts = pa.table(
        {"genre": model["genre"], "word": word_indices, "uses": model["uses"]}
    )
    by_genre = word_counts.group_by("genre", use_threads=False)
    grouped = by_genre.aggregate([("word", "list"), ("uses", "list")])
    for genre, words, freqs in zip(
        grouped["genre"], grouped["word_list"], grouped["uses_list"]
    ):
        tables.append(
            score_genre(
                genre, words.values.to_numpy(), np.log1p(freqs.values.to_numpy())
            )
        )
    return pa.concat_tables(tables)


def _posterior(params: Column, evidence: Column | int) -> Column:
    score = (
        params["prior"]
        - F.coalesce("length", F.lit(0)) * params["word_cost"]
        + evidence
    )
    return F.struct(score.alias("score"), params["genre"].alias("genre"))


def _candidate_genres(genres: DataFrame) -> Column:
    """Return the genres that can score highest without matching any of a document's words.

    These have the lowest `word_cost` for each training document count. With `n` documents there
    are fewer than `sqrt(2 * n)` distinct counts, which bounds the size of the array.
    """
    best_per_prior = genres.groupBy("terms.prior").agg(F.min("terms").alias("terms"))
    return best_per_prior.agg(F.collect_list("terms")).scalar()


def holdout_accuracy(predictions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row with the number of labelled holdout documents and the accuracy on them."""
    holdout = catalogue.filter(F.col("holdout") & F.col("genre").isNotNull())
    correct_count = F.count_if(F.col("predicted_genre") == F.col("genre"))
    return predictions.join(holdout, "doc").agg(
        F.count("*").alias("documents"),
        F.try_divide(correct_count, F.count("*")).alias("accuracy"),
    )
