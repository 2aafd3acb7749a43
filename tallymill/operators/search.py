"""Evaluate a batch of `(request_id, terms, excluded)` search requests with a single join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import rounded_sort_key
from tallymill.functions.text import extract_words
from tallymill.operators.words import remove_stop_words
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.ordering import top_k


def _distinct_words(col_name: str) -> Column:
    return F.array_distinct(extract_words(col_name))


def request_words(requests_df: DataFrame) -> DataFrame:
    """Return one `(request_id, word)` row for each distinct word in a request's `terms`."""
    return requests_df.select(
        "request_id", F.explode(_distinct_words("terms")).alias("word")
    )


def requested_vocabulary(requests_df: DataFrame) -> DataFrame:
    """Return the distinct `word` values across the `terms` of all requests."""
    return request_words(requests_df).select("word").distinct()


def boolean_search(
    counts_df: DataFrame, requests_df: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return `(request_id, doc, hits)` for documents with all required and no excluded words.

    `stop_words` must be the list used to build the term counts; it is also applied to requests.
    """
    term_lists = F.stack(
        F.lit(2),
        F.lit(True),
        _distinct_words("terms"),
        F.lit(False),
        _distinct_words("excluded"),
    )
    query_terms_df = remove_stop_words(
        requests_df.select("request_id", term_lists.alias("is_wanted", "words")).select(
            "request_id", "is_wanted", F.explode("words").alias("word")
        ),
        stop_words,
    )
    required_counts_df = query_terms_df.groupBy("request_id").agg(
        F.count_if("is_wanted").alias("needed")
    )
    clauses = materialize_with_stats(
        query_terms_df.join(
            required_counts_df.filter(F.col("needed") > 0), "request_id"
        )
    )
    # The semi-join does not affect results, but Catalyst can push it below the count aggregation.
    postings_df = lookup_join(counts_df, clauses, "word", "left_semi")
    return (
        lookup_join(postings_df, clauses, "word")
        .groupBy("request_id", "doc", "needed")
        .agg(
            F.count("*").alias("found"),
            F.bool_and("is_wanted").alias("all_wanted"),
            F.sum("count").alias("hits"),
        )
        .filter(F.col("all_wanted") & (F.col("found") == F.col("needed")))
        .select("request_id", "doc", "hits")
    )


def bm25_search(
    counts_df: DataFrame,
    requests_df: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each request's top `k` documents by BM25, as `(request_id, place, doc, score)`.

    The term counts are scanned several times, so pass a stored or materialized table.
    """
    doc_lengths = materialize_with_stats(
        counts_df.groupBy("doc").agg(F.sum("count").alias("length")),
        mean=F.avg("length"),
    )
    doc_freq = F.col("doc_count")
    idf = F.ln(1 + (doc_lengths.rows - doc_freq + 0.5) / (doc_freq + 0.5))
    query_terms = materialize_with_stats(request_words(requests_df))
    idf_df = (
        lookup_join(counts_df, query_terms, "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("doc_count"))
        .select("word", idf.alias("idf"))
    )
    term_freq = F.col("count")
    saturation = k1 * (1 - b + b * F.col("length") / (doc_lengths.totals.mean or 1))
    # Score each posting once, before the join with requests fans it out.
    postings_df = lookup_join(
        lookup_join(counts_df, idf_df, "word"), doc_lengths, "doc"
    ).select(
        "word",
        "doc",
        (F.col("idf") * (k1 + 1) * term_freq / (term_freq + saturation)).alias("score"),
    )
    matches_df = lookup_join(postings_df, query_terms, "word")
    scores_df = matches_df.groupBy("request_id", "doc").agg(
        F.sum("score").alias("score")
    )
    top_docs_df = top_k(
        scores_df, ["request_id"], [rounded_sort_key("score", 9).desc(), "doc"], k
    )
    return top_docs_df.select("request_id", "place", "doc", "score")


def keyword_in_context(
    lines_df: DataFrame,
    requests_df: DataFrame,
    stop_words: DataFrame | None = None,
    width: int = 5,
) -> DataFrame:
    """Find every occurrence of each single-word request, with up to `width` words on each side."""
    keywords_df = (
        requests_df.select("request_id", extract_words("terms").alias("words"))
        .filter(F.size("words") == 1)
        .select("request_id", F.get("words", 0).alias("word"))
    )
    word_index = F.col("at")
    left_width = F.least(word_index, F.lit(width))
    # Codegen builds the context only for matching words. Slicing it before the join keeps full
    # lines out of the shuffle when the requests table is too large to broadcast.
    occurrences_df = (
        lines_df.select("line_id", "doc", extract_words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select(
            "word",
            "line_id",
            (word_index + 1).alias("word_no"),
            "doc",
            F.concat_ws(
                " ", F.slice("words", word_index - left_width + 1, left_width)
            ).alias("left_words"),
            F.concat_ws(" ", F.slice("words", word_index + 2, width)).alias(
                "right_words"
            ),
        )
    )
    matches_df = lookup_join(
        occurrences_df, remove_stop_words(keywords_df, stop_words), "word"
    )
    return matches_df.select("request_id", *occurrences_df.columns[1:])
