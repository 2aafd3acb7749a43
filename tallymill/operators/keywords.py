"""Keyword extraction by source, document, collection or day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import rounded_sort_key, sum_or_zero
from tallymill.functions.text import Tokenizer, extract_words
from tallymill.operators.vectors import with_tfidf
from tallymill.operators.words import rank_order, remove_stop_words
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.ordering import top_k


def top_words(
    texts: DataFrame, by: str, stop_words: DataFrame | None, k: int = 20
) -> DataFrame:
    """Return each group's most frequent words and how many rows contain each (`doc_count`).

    Each row emits its tokens followed by its distinct words, so a single aggregation computes
    both term frequency and document frequency.
    """
    tokenized = texts.select(by, extract_words("text", Tokenizer.PUNCT).alias("words"))
    tokens = tokenized.withColumn("length", F.size("words")).select(
        by,
        "length",
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias("at", "word"),
    )
    is_occurrence = F.col("at") < F.col("length")
    counts = tokens.groupBy(by, "word").agg(
        F.count_if(is_occurrence).alias("count"),
        F.count_if(~is_occurrence).alias("doc_count"),
    )
    ranked = top_k(remove_stop_words(counts, stop_words), [by], rank_order(), k)
    return ranked.select(by, "place", "word", "count", "doc_count")


def tfidf_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each document's top `k` words by TF-IDF. Scans the term counts several times."""
    ranked = top_k(
        with_tfidf(counts), ["doc"], [rounded_sort_key("score", 9).desc(), "word"], k
    )
    return ranked.select("doc", "place", "word", "count", "score")


def overrepresented_words(counts: DataFrame, by: str, k: int = 25) -> DataFrame:
    """Return the most overrepresented words in each group relative to all other groups.

    The score is the log-likelihood of Rayson and Garside, "Comparing Corpora using Frequency
    Profiling" (2000). `counts` has `(word, by, count)` rows and is scanned several times.
    """
    group_sizes = materialize_with_stats(
        counts.groupBy(by).agg(F.sum("count").alias("size")), words=sum_or_zero("size")
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("overall"))
    with_totals = lookup_join(
        lookup_join(counts, word_totals, "word"), group_sizes, by
    ).withColumn("other_count", F.col("overall") - F.col("count"))

    count = F.col("count")
    other_count = F.col("other_count")
    size = F.col("size")
    other_size = group_sizes.totals.words - F.col("size")
    rate = F.col("overall") / group_sizes.totals.words

    def log_likelihood_term(observed: Column, total: Column) -> Column:
        return F.when(
            observed > 0, observed * F.ln(observed / (total * rate))
        ).otherwise(0.0)

    # Cast to decimal because products of counts can overflow 64 bits in a large corpus.
    is_overrepresented = (
        count.cast("decimal(19,0)") * other_size
        > other_count.cast("decimal(19,0)") * size
    )
    scored = with_totals.filter(is_overrepresented).withColumn(
        "score",
        2
        * (
            log_likelihood_term(count, size)
            + log_likelihood_term(other_count, other_size)
        ),
    )
    ranked = top_k(scored, [by], [rounded_sort_key("score", 6).desc(), "word"], k)
    return ranked.select(by, "place", "word", "count", "other_count", "score")


def trending_words(daily_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` words by increase in count over the previous calendar day.

    `daily_counts` has `(day, word, count)` rows.
    """
    previous_day = (
        Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(F.sum("count").over(previous_day), F.lit(0))
    increase = F.col("count") - F.col("previous_count")
    trending = daily_counts.withColumn("previous_count", previous_count).filter(
        increase > 0
    )
    ranked = top_k(trending, ["day"], [increase.desc(), "word"], k)
    return ranked.select("day", "place", "word", "count", "previous_count")
