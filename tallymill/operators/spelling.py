"""Fuzzy word matching that joins on blocking keys to avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once, floor_div
from tallymill.plans.graphs import resolve_roots
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize
from tallymill.plans.ordering import number_rows, top_k
from tallymill.plans.tasks import repartition_for_expansion

MAX_DISTANCE = 2
# The number of deletion keys is quadratic in word length, so longer words use segment keys.
_SHORT_WORD_LENGTH = 8
_NUM_SEGMENTS = MAX_DISTANCE + 1


def spelling_suggestions(
    words: DataFrame, word_counts: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest up to `k` more frequent corpus words within two edits of each distinct `word`.

    Returns `(word, place, suggestion, distance, count)`. The join keys produce no false negatives,
    and every match is verified by its Levenshtein distance.
    """
    word_counts = materialize(word_counts)
    queries = materialize(
        words.join(word_counts, "word", "left").select(
            "word", F.coalesce("count", F.lit(0)).alias("own_count")
        )
    )
    length = F.length("word")
    query_keys = _deletion_keys(queries.filter(length <= _SHORT_WORD_LENGTH)).union(
        _segment_keys(queries.filter(length > _SHORT_WORD_LENGTH), slack=0)
    )
    vocab = repartition_for_expansion(word_counts, "word")
    vocab_keys = _deletion_keys(
        vocab.filter(length <= _SHORT_WORD_LENGTH + MAX_DISTANCE)
    ).union(
        _segment_keys(
            vocab.filter(length > _SHORT_WORD_LENGTH - MAX_DISTANCE), slack=MAX_DISTANCE
        )
    )
    candidates = (
        lookup_join(
            vocab_keys.withColumnRenamed("word", "suggestion"), query_keys, "key"
        )
        .filter(F.col("count") > F.col("own_count"))
        .withColumn("distance", F.levenshtein("word", "suggestion", MAX_DISTANCE))
        .filter(F.col("distance") > 0)
        .select("word", "suggestion", "distance", "count")
        .distinct()
    )
    suggestions = top_k(
        candidates, ["word"], ["distance", F.desc("count"), "suggestion"], k
    )
    return suggestions.select("word", "place", "suggestion", "distance", "count")


def _delete_letter(word_column: str, index_column: str) -> Column:
    """Remove the character at the 0-based index given by `index_column`."""
    return F.concat(
        F.left(word_column, index_column),
        F.substr(word_column, F.col(index_column) + 2),
    )


def _numbers(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _deletion_keys(words: DataFrame) -> DataFrame:
    """Generate a join key for every variant of a word with up to two characters deleted.

    Words within two edits of each other always share at least one variant.
    """
    return (
        words.withColumn("first", _numbers(0, F.length("word")))
        .withColumn("shorter", _delete_letter("word", "first"))
        .withColumn("second", _numbers(F.col("first"), F.length("shorter")))
        .select(
            *words.columns, F.xxhash64(_delete_letter("shorter", "second")).alias("key")
        )
    )


def _segment_keys(words: DataFrame, slack: int) -> DataFrame:
    """Generate join keys from three segments, for every length within `slack` of the word's own.

    Two edits leave at least one segment intact. The first segment is anchored at the start and
    the last at the end, and the middle one can shift by at most one character; see Li et al.,
    "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
    """
    segment_index = F.col("part")
    length_delta = F.col("growth")
    target_length = F.length("word") - length_delta
    start, end = (
        floor_div(target_length * n, _NUM_SEGMENTS).cast("int")
        for n in (segment_index, segment_index + 1)
    )
    shifts = (
        F.when(segment_index == 0, F.array(F.lit(0)))
        .when(segment_index == _NUM_SEGMENTS - 1, F.array(length_delta))
        .otherwise(F.sequence(F.lit(-min(slack, 1)), F.lit(min(slack, 1))))
    )
    segment = F.substr("word", start + F.col("shift") + 1, end - start)
    return (
        words.withColumn("growth", _numbers(-slack, slack))
        .filter(target_length > _SHORT_WORD_LENGTH)
        .withColumn("part", _numbers(0, _NUM_SEGMENTS - 1))
        .withColumn("shift", F.explode(shifts))
        .select(
            *words.columns,
            F.xxhash64(target_length, segment_index, segment).alias("key"),
        )
    )


def merge_spelling_variants(
    word_counts: DataFrame, min_length: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Map each word to its canonical spelling and sum the counts of all variants.

    A word's parent is the most frequent word one edit away that occurs at least `min_ratio`
    times as often. Returns `(word, count, root, hops, folded_count)`.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or parents could form a cycle")
    words = materialize(word_counts.filter(F.length("word") >= min_length))
    roots = resolve_roots(_find_parent_words(words, min_ratio)).withColumnRenamed(
        "node", "word"
    )
    with_roots = materialize(
        words.join(roots, "word", "left").select(
            "word",
            "count",
            F.coalesce("root", "word").alias("root"),
            F.coalesce("hops", F.lit(0)).alias("hops"),
        )
    )
    totals = with_roots.groupBy("root").agg(F.sum("count").alias("folded_count"))
    return lookup_join(with_roots, totals, "root").select(
        *with_roots.columns, "folded_count"
    )


def _find_parent_words(words: DataFrame, min_ratio: int) -> DataFrame:
    """Return `(node, parent)` rows linking spelling variants to their parents.

    Only the top-ranked word per wildcard pattern is a candidate, which avoids enumerating pairs.
    """
    ranked = number_rows(words, [F.desc("count"), "word"], "rank").select(
        "rank", "word", "count"
    )
    best_matches = (
        _wildcard_patterns(ranked)
        .withColumn("offer", F.min("rank").over(Window.partitionBy("before", "after")))
        .filter(F.col("offer") < F.col("rank"))
        .groupBy("rank")
        .agg(F.min("offer").alias("offer"))
    )
    parent_lookup = ranked.toDF("offer", "parent", "parent_count")
    return (
        lookup_join(ranked.join(best_matches, "rank"), parent_lookup, "offer")
        .filter(F.col("parent_count") >= F.col("count") * min_ratio)
        .filter(F.levenshtein("word", "parent", 1) == 1)
        .select(F.col("word").alias("node"), "parent")
    )


def _wildcard_patterns(words: DataFrame) -> DataFrame:
    """Generate patterns by substituting or inserting a wildcard at each position of a word.

    Words one edit apart share a pattern. A pattern matches at most one word per letter of the
    alphabet, plus one, so there are no hot keys. Patterns are encoded as cumulative hashes of the
    characters `before` and `after` the wildcard, which keeps the cost linear in word length.
    """
    position, letter = F.col("at"), F.col("letter")
    letters = F.posexplode(F.array_append(F.split("word", ""), "")).alias(
        "at", "letter"
    )
    hashed = (
        repartition_for_expansion(words, "rank")
        .select("rank", evaluate_once(F.length("word")).alias("length"), "word")
        .select("rank", "length", letters)
        .withColumn("from_start", F.xxhash64(position, letter))
        .withColumn("from_end", F.xxhash64(F.col("length") - position, letter))
    )
    word_window = Window.partitionBy("rank")
    prefix_window = word_window.orderBy(position)
    from_end_xor = F.bit_xor("from_end")
    affix_hashes = hashed.select(
        "rank",
        F.bit_xor("from_start")
        .over(prefix_window)
        .bitwiseXOR(F.col("from_start"))
        .alias("before"),
        from_end_xor.over(word_window)
        .bitwiseXOR(from_end_xor.over(prefix_window))
        .alias("rest"),
        "from_end",
    )
    suffix_hashes = F.array("rest", F.col("rest").bitwiseXOR(F.col("from_end")))
    return affix_hashes.select(
        "rank", "before", F.explode(suffix_hashes).alias("after")
    )
