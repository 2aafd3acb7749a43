"""Corpus profiling to help choose a tokenizer, threshold or cluster size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_or_zero
from tallymill.functions.text import Tokenizer, letters_only, strip_punctuation
from tallymill.operators.index import term_counts
from tallymill.operators.words import count_words_by_tokenizer, merge_stop_words
from tallymill.plans.groups import split_by_size
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.ordering import running_totals
from tallymill.plans.tasks import repartition_for_expansion

_RANKS_PER_CHUNK = 50_000
_TEXT_BYTES_PER_TASK = 4_000_000


def normalize_lines(lines_df: DataFrame) -> DataFrame:
    """Add the normalized forms of `text`: `lowered`, `no_punctuation` and `letters_only`."""
    return lines_df.withColumn("lowered", F.lower("text")).withColumns(
        {
            "no_punctuation": strip_punctuation("lowered"),
            "letters_only": letters_only("lowered"),
        }
    )


def compare_tokenizers(lines_df: DataFrame) -> DataFrame:
    """Compute word count, distinct word count and maximum word length per document and tokenizer.

    Each task processes a bounded amount of text, so its aggregation state does not grow with
    the corpus.
    """

    def build_metrics(tokenizer: Tokenizer) -> Column:
        count = F.col(tokenizer.value)
        return F.struct(
            F.lit(tokenizer.value).alias("tokenizer"),
            F.sum(count).alias("word_count"),
            F.count_if(count > 0).alias("distinct_words"),
            F.max(F.when(count > 0, F.length("word")).otherwise(0)).alias(
                "longest_word"
            ),
        )

    def profile_docs(df: DataFrame) -> DataFrame:
        return (
            count_words_by_tokenizer(df, list(Tokenizer), by=["doc"])
            .groupBy("doc")
            .agg(F.array(*map(build_metrics, Tokenizer)).alias("figures"))
            .select("doc", F.inline("figures"))
        )

    small_docs_df, large_docs_df = split_by_size(
        lines_df.select("doc", "text"),
        ["doc"],
        F.coalesce(F.octet_length("text"), F.lit(0)) + 1,
        largest=_TEXT_BYTES_PER_TASK // 8,
        per_task=_TEXT_BYTES_PER_TASK,
    )
    return (
        profile_docs(small_docs_df)
        if large_docs_df is None
        else profile_docs(small_docs_df).union(profile_docs(large_docs_df))
    )


def document_statistics(lines_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute file, line and word counts, vocabulary size and stop word ratio per document."""
    sizes_df = lines_df.groupBy("doc").agg(
        F.count_distinct("folder").alias("file_count"), F.count("*").alias("line_count")
    )
    stop_flags_df = merge_stop_words(stop_words).withColumn("is_stop", F.lit(True))
    word_stats_df = (
        term_counts(lines_df)
        .join(stop_flags_df, "word", "left")
        .groupBy("doc")
        .agg(
            F.sum("count").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.count_if(F.col("count") == 1).alias("once_words"),
            sum_or_zero(F.when(F.col("is_stop"), F.col("count"))).alias("stop_count"),
        )
    )
    metrics = ("word_count", "distinct_words", "once_words")
    return sizes_df.join(word_stats_df, "doc", "left").select(
        *sizes_df.columns,
        *(F.coalesce(metric, F.lit(0)).alias(metric) for metric in metrics),
        F.try_divide("stop_count", "word_count").alias("stop_share"),
    )


def min_count_sweep(counts_df: DataFrame) -> DataFrame:
    """Compute retained words, occurrences and coverage with each observed count as the minimum."""
    occurrences = F.col("min_count") * F.col("words_at")
    histogram = materialize_with_stats(
        counts_df.groupBy(F.col("count").alias("min_count")).agg(
            F.count("*").alias("words_at")
        ),
        occurrences=sum_or_zero(occurrences),
    )
    cumulative_df = running_totals(
        histogram.frame,
        [F.desc("min_count")],
        {"words_kept": F.col("words_at"), "occurrences_kept": occurrences},
    )
    coverage = F.try_divide("occurrences_kept", F.lit(histogram.totals.occurrences))
    return cumulative_df.withColumn("coverage", coverage)


def fit_zipf(counts_df: DataFrame, by: str) -> DataFrame:
    """Fit `ln(count) = intercept + slope * ln(rank)` to each group's word counts.

    Ranks are derived from a histogram of counts to avoid sorting the words. N occurrences have
    at most sqrt(2N) distinct counts, so each window partition stays small.
    """
    histogram_df = counts_df.groupBy(by, "count").agg(F.count("*").alias("words"))
    last_rank = F.sum("words").over(Window.partitionBy(by).orderBy(F.desc("count")))
    first_rank = F.col("last_rank") - F.col("words") + 1
    chunks_df = histogram_df.withColumn("last_rank", last_rank).withColumn(
        "start", F.explode(F.sequence(first_rank, "last_rank", F.lit(_RANKS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("start") + _RANKS_PER_CHUNK - 1, "last_rank")
    ranks_df = repartition_for_expansion(chunks_df, by, "start").withColumn(
        "rank", F.explode(F.sequence("start", chunk_end))
    )
    y, x = F.ln("count"), F.ln("rank")
    return (
        ranks_df.groupBy(by)
        .agg(
            F.count("*").alias("distinct_words"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r_squared"),
            (F.min("count") < F.max("count")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
