"""Positional indexing, phrase search and proximity search.

Input rows are `(line_id, folder, doc, text)`, with unique ids; only `text` may be null.
Searches shuffle only their hits and each line's word count and boundary words, not the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import concat_in_order, evaluate_once, floor_div
from tallymill.functions.text import extract_words
from tallymill.operators.search import request_words
from tallymill.operators.words import remove_stop_words
from tallymill.plans.groups import split_by_size
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.sinks.tables import write_work_table

FILE_KEYS = ("folder", "doc")
SECTION_LINES = 32_768
_WORDS_PER_TASK = 1_000_000


def with_line_offsets(
    lines: DataFrame, section_lines: int = SECTION_LINES
) -> DataFrame:
    """Add `section`, `words_before` and `word_before` to lines with a `length` and `last` word.

    Each file is split by `line_id` into sections of at most `section_lines` lines. Offsets are
    computed per section and only the section totals go to a single task, so a large file is
    processed in parallel. The lines are written to a work table first to avoid re-tokenizing.
    """
    section_keys = [*FILE_KEYS, "section"]
    lines = lines.withColumn("section", floor_div("line_id", section_lines))
    lines = write_work_table(lines, "tokenized-lines")
    offset_in_file, prev_word_in_file = _preceding_count_and_word(FILE_KEYS, "section")
    section_offsets_df = (
        lines.groupBy(*section_keys)
        .agg(F.sum("length").alias("length"), F.max_by("last", "line_id").alias("last"))
        .select(
            *section_keys,
            offset_in_file.alias("opening_count"),
            prev_word_in_file.alias("opening_word"),
        )
        .filter(F.col("opening_count") > 0)
    )
    offset_in_section, prev_word_in_section = _preceding_count_and_word(
        section_keys, "line_id"
    )
    return (
        lines.repartition(*section_keys)
        .join(section_offsets_df, section_keys, "left")
        .select(
            *lines.columns,
            (offset_in_section + F.coalesce("opening_count", F.lit(0))).alias(
                "words_before"
            ),
            F.coalesce(prev_word_in_section, "opening_word").alias("word_before"),
        )
    )


def _get_line_boundaries(lines: DataFrame, section_lines: int) -> DataFrame:
    """Apply `with_line_offsets` to just the word count and `first` and `last` word of each line."""
    first_word = F.get("words", 0).alias("first")
    boundaries_df = _with_words(lines).select(
        *FILE_KEYS, "line_id", "length", first_word, "last"
    )
    return with_line_offsets(boundaries_df, section_lines)


def _resolve_hit_positions(hits_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Replace each hit's `line_id` and word index `at` with its file keys and `position`."""
    offsets_df = boundaries_df.select(*FILE_KEYS, "line_id", "words_before")
    resolved_df = hits_df.join(offsets_df, "line_id").withColumn(
        "position", _word_position()
    )
    return resolved_df.drop("line_id", "at", "words_before")


def _word_position() -> Column:
    return F.col("words_before") + F.col("at") + 1


def _with_words(lines: DataFrame) -> DataFrame:
    """Add `words`, the word count (`length`) and the `last` word, dropping lines with no words."""
    return (
        lines.withColumn("words", evaluate_once(extract_words("text")))
        .withColumn("length", F.array_size("words"))
        .withColumn("last", F.try_element_at("words", F.lit(-1)))
        .filter(F.col("length") > 0)
    )


def _preceding_count_and_word(
    partition_keys: Sequence[str], order_by: str
) -> tuple[Column, Column]:
    """Return window expressions for the total word count and last word of the preceding rows."""
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("length").over(preceding_window), F.lit(0)), F.last(
        "last"
    ).over(preceding_window)


def word_positions(lines: DataFrame, section_lines: int = SECTION_LINES) -> DataFrame:
    """Return one `(folder, doc, section, word, position)` row per word occurrence.

    Positions are 1-based within each file and continue across line breaks.
    """
    tokenized_df = _with_words(lines).select(
        *FILE_KEYS, "line_id", "words", "length", "last"
    )
    return (
        with_line_offsets(tokenized_df, section_lines)
        .select(
            *FILE_KEYS,
            "section",
            "words_before",
            F.posexplode("words").alias("at", "word"),
        )
        .select(*FILE_KEYS, "section", "word", _word_position().alias("position"))
    )


def positional_index(
    lines: DataFrame,
    stop_words: DataFrame | None = None,
    *,
    section_lines: int = SECTION_LINES,
) -> DataFrame:
    """List each word's positions per file, as `(word, folder, doc, count, positions)`.

    Stop words are omitted but still occupy positions. A file of at most `section_lines` words is
    indexed by one task, so only its lines are shuffled. For larger files, position lists are
    sorted and serialized per section, then concatenated as strings.
    """
    joined_words = F.array_join("words", " ").alias("text")
    tokenized_df = _with_words(lines).select(
        *FILE_KEYS, "line_id", "length", joined_words
    )
    small_files_df, large_files_df = split_by_size(
        write_work_table(tokenized_df, "tokenized-lines"),
        FILE_KEYS,
        F.col("length"),
        largest=section_lines,
        per_task=_WORDS_PER_TASK,
    )
    positions_df = (
        small_files_df.withColumn(
            "words_before", _preceding_count_and_word(FILE_KEYS, "line_id")[0]
        )
        .select(
            *FILE_KEYS,
            "words_before",
            F.posexplode(F.split("text", " ")).alias("at", "word"),
        )
        .withColumn("position", _word_position())
    )
    index_df = _build_position_lists(positions_df, FILE_KEYS, stop_words)
    if large_files_df is None:
        return index_df
    section_index_df = _build_position_lists(
        word_positions(large_files_df, section_lines),
        [*FILE_KEYS, "section"],
        stop_words,
    )
    return index_df.union(
        section_index_df.groupBy("word", *FILE_KEYS).agg(
            F.sum("count").alias("count"),
            concat_in_order("positions", "section", separator=",").alias("positions"),
        )
    )


def _build_position_lists(
    positions_df: DataFrame, group_keys: Sequence[str], stop_words: DataFrame | None
) -> DataFrame:
    sorted_positions = F.sort_array(F.collect_list("position")).cast("array<string>")
    postings_df = positions_df.groupBy(*group_keys, "word").agg(
        F.count("*").alias("count"),
        F.array_join(sorted_positions, ",").alias("positions"),
    )
    return remove_stop_words(postings_df, stop_words).select(
        "word", *group_keys, "count", "positions"
    )


def phrase_search(
    lines: DataFrame, requests: DataFrame, *, section_lines: int = SECTION_LINES
) -> DataFrame:
    """Find exact phrase matches for each request whose `terms` has two or more words.

    Returns `(request_id, folder, doc, match_count, first_position)`. Text and requests are
    joined on bigrams, which are far more selective than common words. Matching bigrams are
    grouped by their implied phrase start, and a phrase matches if all its bigrams are present.
    """
    phrases_df = requests.select("request_id", extract_words("terms").alias("words"))
    query_bigrams = phrases_df.select(
        "request_id", "words", F.posexplode("words").alias("offset", "word")
    ).select(
        "request_id",
        "offset",
        (F.size("words") - 1).alias("votes_needed"),
        F.get("words", F.col("offset") - 1).alias("previous"),
        "word",
    )
    query_bigrams = materialize_with_stats(query_bigrams.filter(F.col("offset") > 0))
    boundaries_df = _get_line_boundaries(lines, section_lines)
    line_bigrams_df = (
        _with_words(lines)
        .select("line_id", "words", F.posexplode("words").alias("at", "word"))
        .select(
            "line_id", "at", F.get("words", F.col("at") - 1).alias("previous"), "word"
        )
    )
    cross_line_bigrams_df = boundaries_df.select(
        *FILE_KEYS, F.col("words_before") + 1, "word_before", "first"
    ).toDF(*FILE_KEYS, "position", "previous", "word")
    return (
        _resolve_hit_positions(
            lookup_join(line_bigrams_df, query_bigrams, ["previous", "word"]),
            boundaries_df,
        )
        .unionByName(
            lookup_join(cross_line_bigrams_df, query_bigrams, ["previous", "word"])
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .groupBy("request_id", *FILE_KEYS, "start", "votes_needed")
        .count()
        .filter(F.col("count") == F.col("votes_needed"))
        .groupBy("request_id", *FILE_KEYS)
        .agg(F.count("*").alias("match_count"), F.min("start").alias("first_position"))
    )


def proximity_search(
    lines: DataFrame,
    requests: DataFrame,
    stop_words: DataFrame | None = None,
    max_span: int = 20,
) -> DataFrame:
    """Find each file's shortest passage containing all of a request's words, in any order.

    Returns `(request_id, folder, doc, span, first_position)` for passages of at most `max_span`
    words, breaking ties by earliest position. Requests with fewer than two distinct words after
    stop word removal return no rows. Hits are compared only within overlapping blocks of
    `2 * max_span` positions.
    """
    query_terms_df = (
        remove_stop_words(request_words(requests), stop_words)
        .withColumn("needed", F.count("*").over(Window.partitionBy("request_id")))
        .filter(F.col("needed").between(2, max_span))
    )
    position = F.col("position")
    block_id = floor_div("position", max_span)
    words_df = lines.select(
        "line_id", F.posexplode(extract_words("text")).alias("at", "word")
    )
    hits_df = _resolve_hit_positions(
        lookup_join(words_df, query_terms_df, "word"),
        _get_line_boundaries(lines, SECTION_LINES),
    )
    hits_df = hits_df.withColumn("block", F.stack(F.lit(2), block_id, block_id - 1))
    block_window = Window.partitionBy("request_id", *FILE_KEYS, "block").orderBy(
        position
    )
    lookahead_hits = F.collect_list(F.struct(position, "word")).over(
        block_window.rangeBetween(0, max_span - 1)
    )
    # A passage ends at the first occurrence of the last distinct word.
    distinct_words = F.array_distinct("ahead.word")
    end_index = F.array_position("ahead.word", F.element_at(distinct_words, -1)).cast(
        "int"
    )
    span = (F.element_at("ahead.position", end_index) - position + 1).cast("int")
    return (
        hits_df.withColumn("ahead", F.sort_array(lookahead_hits))
        .filter(
            (F.col("block") == block_id) & (F.size(distinct_words) == F.col("needed"))
        )
        .groupBy("request_id", *FILE_KEYS)
        .agg(
            F.min(F.struct(span.alias("span"), position.alias("first_position"))).alias(
                "best"
            )
        )
        .select("request_id", *FILE_KEYS, "best.*")
    )
