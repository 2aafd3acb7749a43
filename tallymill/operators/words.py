"""Word counts and rankings for DataFrames with a `text` column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import extract_collection
from tallymill.functions.text import Tokenizer, extract_words
from tallymill.plans.ordering import number_rows


def tokenize(
    lines: DataFrame, tokenizer: Tokenizer, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode `text` into one row per token, as `(*keep_columns, word)`."""
    return lines.select(
        *keep_columns, F.explode(extract_words("text", tokenizer)).alias("word")
    )


def merge_stop_words(*stop_lists: DataFrame) -> DataFrame:
    """Union and deduplicate several stop word lists."""
    return reduce(DataFrame.union, (df.select("word") for df in stop_lists)).distinct()


def remove_stop_words(df: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop rows whose `word` matches a stop word. Stop words are not trimmed or lower-cased."""
    if stop_words is None:
        return df
    return df.join(stop_words.select("word"), "word", "left_anti")


def count_words(
    lines: DataFrame,
    tokenizer: Tokenizer = Tokenizer.RAW,
    stop_words: DataFrame | None = None,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count words as `(word, *by, count)`, with one shuffle of partial counts.

    Stop words are anti-joined after aggregation, without a join hint. Spark broadcasts the list
    only if it is small, and only then may push the join below the aggregate, so frequent words
    cause no skew regardless of the list's size.
    """
    counts = tokenize(lines, tokenizer, by).groupBy("word", *by).count()
    return remove_stop_words(counts, stop_words)


def count_words_by_tokenizer(
    lines: DataFrame, tokenizers: Sequence[Tokenizer], *, by: Sequence[str] = ()
) -> DataFrame:
    """Count words with several tokenizers in a single scan.

    Returns `word`, the `by` columns and a count column named after each tokenizer. If a tokenizer
    finds no tokens in a line, the result includes a row with a null `word` and zero counts.
    """
    stack_args = [
        arg
        for i, tokenizer in enumerate(tokenizers)
        for arg in (F.lit(i), extract_words("text", tokenizer))
    ]
    count_columns = [
        F.count(F.when(F.col("way") == i, F.col("word"))).alias(tokenizer.value)
        for i, tokenizer in enumerate(tokenizers)
    ]
    return (
        lines.select(
            *by, F.stack(F.lit(len(tokenizers)), *stack_args).alias("way", "words")
        )
        .select(*by, "way", F.explode_outer("words").alias("word"))
        .groupBy("word", *by)
        .agg(*count_columns)
    )


def count_words_by_collection(lines: DataFrame) -> DataFrame:
    """Count alphabetic words per top-level folder, as `(word, collection, count)`."""
    lines = lines.withColumn("collection", extract_collection("folder"))
    return count_words(lines, Tokenizer.ALPHA, by=["collection"])


def filter_by_min_count(counts: DataFrame, min_count: int) -> DataFrame:
    """Return the rows whose `count` is at least `min_count`."""
    return counts.filter(F.col("count") >= min_count)


def word_frequencies(
    lines: DataFrame, stop_words: DataFrame | None = None, min_count: int = 0
) -> DataFrame:
    """Count words, ignoring case and punctuation and excluding stop words and rare words."""
    return filter_by_min_count(
        count_words(lines, Tokenizer.PUNCT, stop_words), min_count
    )


def rank_order() -> list[Column]:
    """Return the sort keys for ranking: `count` descending, then `word` in UTF-8 byte order."""
    return [F.desc("count"), F.asc("word")]


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Return `(count, word)` in rank order, using a distributed sort."""
    # The partition id salts the sort key so heavily duplicated rows can be split across tasks.
    salted = counts.select("count", "word", F.spark_partition_id().alias("origin"))
    return salted.orderBy(*rank_order(), "origin").drop("origin")


def ranked_word_frequency(
    lines: DataFrame, stop_words: DataFrame | None = None, min_count: int = 0
) -> DataFrame:
    """Return `word_frequencies` as `(place, count, word)`, where `place` is the 1-based rank."""
    counts = word_frequencies(lines, stop_words, min_count)
    return number_rows(counts, rank_order(), "place").select("place", "count", "word")
