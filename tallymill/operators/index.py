"""The inverted index: term counts, postings lists and the tables derived from them.

The index is processed in long format, `(word, doc, count)`, so row size does not grow with the
corpus. Every search in this library reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.columns import concat_in_order, floor_div
from tallymill.functions.layouts import ARROW, after_last, before_last, format_posting
from tallymill.functions.text import Tokenizer
from tallymill.operators.words import count_words, rank_order
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.ordering import number_rows, top_k
from tallymill.plans.tasks import shuffle_partitions

POSTINGS_PER_CHUNK = 50_000


def term_counts(lines: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """Count the alphabetic words in `(doc, text)` rows, returning `(word, doc, count)`."""
    return count_words(lines, Tokenizer.ALPHA, stop_words, by=["doc"])


def build_posting_chunks(
    counts: DataFrame,
    piece_size: int = POSTINGS_PER_CHUNK,
    *,
    streamed: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Build `(word, doc, count, text)` chunks of postings lists, range-partitioned by word.

    Concatenating a word's `text` values in `(doc, count)` order gives its postings list.
    Duplicate `(word, doc)` pairs remain separate postings. Lists longer than `piece_size` are
    sorted and formatted in blocks across tasks, and only the formatted text is sent downstream.

    With `streamed`, the chunks are sorted. Streamed lists are never fully held in memory, so
    only those large enough to also skew a task are split into blocks. With `distinct`, the pairs
    are assumed unique, so the document count bounds the list length and the scan for long lists
    can sometimes be skipped. Neither option changes the resulting lists.
    """
    observation = Observation()
    metrics = F.count("*").alias("postings"), F.approx_count_distinct("doc").alias(
        "docs"
    )
    counts = materialize(
        counts.select("word", "doc", "count").observe(observation, *metrics)
    )
    postings_per_task = observation.get["postings"] // shuffle_partitions(
        counts.sparkSession
    )
    split_threshold = (
        max(piece_size, postings_per_task // 2) if streamed else piece_size
    )

    chunks = counts.withColumn("text", F.lit(None).cast("string"))
    if not distinct or observation.get["docs"] > split_threshold:
        lengths = counts.groupBy("word").agg(F.count("*").alias("postings"))
        skewed_words = materialize_with_stats(
            lengths.filter(F.col("postings") > split_threshold).select("word")
        )
        if skewed_words.rows:
            skewed_counts = lookup_join(counts, skewed_words, "word", "left_semi")
            blocks = posting_blocks(skewed_counts, piece_size)
            # Map `first_doc` to `doc` and `block_no` to `count` so blocks sort like postings.
            chunks = lookup_join(chunks, skewed_words, "word", "left_anti").union(
                blocks.select("word", "first_doc", "block_no", "postings")
            )
    # Range partitioning costs the same shuffle as hash partitioning and avoids another in the sink.
    chunks = chunks.repartitionByRange("word")
    if streamed:
        # Sort before formatting, while each row holds the document name once instead of twice.
        chunks = chunks.sortWithinPartitions("word", "doc", "count")
    return chunks.withColumn("text", F.coalesce("text", format_posting()))


def build_postings(
    counts: DataFrame, *, piece_size: int = POSTINGS_PER_CHUNK
) -> DataFrame:
    """Aggregate term counts into `(word, postings)`, with postings sorted by document and count.

    Each list is a single value and cannot exceed 2 GB; `build_posting_chunks` has no such limit.
    """
    chunks = build_posting_chunks(counts, piece_size)
    return chunks.groupBy("word").agg(
        concat_in_order("text", "doc", "count").alias("postings")
    )


def posting_blocks(counts: DataFrame, block_size: int = 128) -> DataFrame:
    """Split each word's postings into blocks of `block_size`, with min/max stats for skipping.

    Returns `(word, block_no, first_doc, last_doc, doc_count, max_count, postings)`. Postings
    are numbered by a range sort on word and document, so a single word can span multiple tasks.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    with_partition_id = counts.withColumn("origin", F.spark_partition_id())
    numbered = number_rows(
        with_partition_id, ["word", "doc", "count", "origin"], "serial"
    )
    word_offsets = numbered.groupBy("word").agg(F.min("serial").alias("start"))
    block_no = floor_div(F.col("serial") - F.col("start"), block_size).cast("int")
    return (
        lookup_join(numbered, word_offsets, "word")
        .groupBy("word", block_no.alias("block_no"))
        .agg(
            F.min("doc").alias("first_doc"),
            F.max("doc").alias("last_doc"),
            F.count("*").cast("int").alias("doc_count"),
            F.max("count").alias("max_count"),
            concat_in_order(format_posting(), "serial").alias("postings"),
        )
    )


def explode_postings(index: DataFrame) -> DataFrame:
    """Parse `(word, postings)` rows back into `(word, doc, count)`.

    The format has no escaping, so a document name containing an arrow followed by a number and
    a space cannot be recovered.
    """
    postings = F.regexp_extract_all(
        "postings", F.lit(rf"(?s)\G(.*?{ARROW}-?[0-9]+) "), 1
    )
    return index.select("word", F.explode(postings).alias("posting")).select(
        "word",
        before_last("posting", ARROW).alias("doc"),
        after_last("posting", ARROW).cast("long").alias("count"),
    )


def term_dictionary(counts: DataFrame) -> DataFrame:
    """Return each word's consecutive ID in byte order, frequencies and top document by count."""
    top_posting = F.min(F.struct((-F.col("count")).alias("rank"), "doc"))
    terms = counts.groupBy("word").agg(
        F.count("*").alias("doc_count"),
        F.sum("count").alias("count"),
        top_posting["doc"].alias("top_doc"),
    )
    numbered = number_rows(terms, ["word"], "term_no")
    return numbered.select("word", "term_no", "doc_count", "count", "top_doc")


def prefix_completions(
    word_counts: DataFrame, max_length: int = 4, per_prefix: int = 5
) -> DataFrame:
    """Return the most frequent words for each prefix as `(prefix, place, word, count)`."""
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_length)))
    candidates = word_counts.withColumn("length", F.explode(lengths)).select(
        F.left("word", "length").alias("prefix"), "word", "count"
    )
    ranked = top_k(candidates, ["prefix"], rank_order(), per_prefix)
    return ranked.select("prefix", "place", "word", "count")
