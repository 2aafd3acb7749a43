"""Find maximal phrases that recur across documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import floor_div
from tallymill.functions.text import word_windows, extract_words
from tallymill.plans.joins import fits_broadcast, lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.rare_keys import Transform, aggregate_rare_keys
from tallymill.plans.tasks import repartition_for_expansion

MIN_WORDS = 3
# N-grams up to this length are counted exhaustively; longer phrases use an iterative search.
_NGRAM_WORD_LIMIT = 12
# Number of longer candidate lengths to probe per start position in each iteration.
_PROBES_PER_ROUND = 16
_MAX_UNHASHED_KEY_LENGTH = 128
_TRIGRAM_COLUMNS = [f"w{n}" for n in range(MIN_WORDS)]


def recurring_phrases(lines: DataFrame, min_docs: int = 5) -> DataFrame:
    """Find maximal phrases of three or more words that occur in at least `min_docs` documents.

    Returns `(phrase, word_count, doc_count)` from `(line_id, doc, text)` rows, in four steps:

    1. Keep only the spans of each line in which every trigram recurs.
    2. Count their short n-grams exhaustively, which resolves nearly all spans in one shuffle.
    3. From each word of a long span, search for the longest recurring phrase. Strides grow and
       shrink by a factor of 16, so the iteration count is logarithmic in the maximum phrase length.
    4. Drop phrases contained in a longer recurring phrase.
    """
    is_long = F.size("from_bytes") + MIN_WORDS - 1 >= _NGRAM_WORD_LIMIT
    spans = materialize_with_stats(
        _find_recurring_spans(lines, min_docs), long=F.count_if(is_long)
    )
    short_phrases_df = _find_short_phrases(spans.frame, min_docs)
    if not spans.totals.long:
        return short_phrases_df
    maximal_phrases_df = _search_maximal_phrases(
        materialize(spans.frame.filter(is_long)), min_docs
    )
    return short_phrases_df.union(
        maximal_phrases_df.filter(F.col("word_count") >= _NGRAM_WORD_LIMIT)
    )


def _find_short_phrases(spans_df: DataFrame, min_docs: int) -> DataFrame:
    """Find maximal recurring phrases with fewer than `_NGRAM_WORD_LIMIT` words."""
    start = F.col("start")
    length = F.col("word_count")
    max_length = F.least(
        F.size("from_bytes") + MIN_WORDS - 1 - start, F.lit(_NGRAM_WORD_LIMIT)
    )

    def extract_ngrams(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "start", F.explode(F.sequence(F.lit(0), F.size("from_bytes") - 1))
            )
            .withColumn(
                "word_count", F.explode(F.sequence(F.lit(MIN_WORDS), max_length))
            )
            .select("doc", _slice_phrase(start, length).cast("string").alias("phrase"))
        )

    recurring_df = materialize(
        _find_recurring_keys(spans_df, extract_ngrams, "phrase", min_docs)
    )
    subphrase_exprs = (
        F.regexp_replace("phrase", pattern, "") for pattern in ("^[a-z]+ ", " [a-z]+$")
    )
    subphrases_df = recurring_df.select(
        F.stack(F.lit(2), *subphrase_exprs).alias("phrase")
    ).distinct()
    return (
        recurring_df.join(subphrases_df.hint("merge"), "phrase", "left_anti")
        .select(
            "phrase", F.size(F.split("phrase", " ")).alias("word_count"), "doc_count"
        )
        .filter(length < _NGRAM_WORD_LIMIT)
    )


def _find_recurring_keys(
    source_df: DataFrame, extract_keys: Transform, key: str, min_docs: int
) -> DataFrame:
    """Return `(key, doc_count)` for keys that occur in at least `min_docs` documents."""

    def count_docs(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.count_distinct("doc").alias("doc_count"))

    counts_df = aggregate_rare_keys(source_df, extract_keys, key, count_docs)
    return counts_df.filter(F.col("doc_count") >= min_docs)


def _search_maximal_phrases(spans_df: DataFrame, min_docs: int) -> DataFrame:
    """Search the spans for recurring phrases of any length that are not part of a longer one."""
    starts_df = spans_df.select(
        "stretch_id",
        F.explode(F.sequence(F.lit(0), F.size("from_bytes") - 1)).alias("start"),
        F.lit(MIN_WORDS).alias("length"),
        F.lit(1).alias("stride"),
    )
    is_active, converged_dfs = F.col("stride") > 0, []
    while True:
        extended = materialize_with_stats(
            _extend_matches(starts_df, spans_df, min_docs),
            searching=F.count_if(is_active),
        )
        converged_dfs.append(extended.frame.filter(~is_active))
        if not extended.totals.searching:
            break
        starts_df = extended.frame.filter(is_active).select(starts_df.columns)

    phrase = _slice_phrase(F.col("start"), F.col("length"))
    candidates_df = materialize(
        _with_span_text(reduce(DataFrame.union, converged_dfs), spans_df)
        .groupBy(_phrase_key(phrase).alias("key"))
        .agg(
            F.max(F.struct("doc_count", "stretch_id", "start", "length")).alias(
                "example"
            )
        )
        .select("key", "example.*")
    )
    maximal_df = candidates_df.join(
        _subphrase_keys(candidates_df, spans_df), "key", "left_anti"
    )
    return _with_span_text(maximal_df, spans_df).select(
        phrase.cast("string").alias("phrase"),
        F.col("length").alias("word_count"),
        "doc_count",
    )


def _extract_trigrams(lines: DataFrame) -> DataFrame:
    """Return every word trigram with its index `at` in the line and its `hash`."""
    return (
        lines.select("line_id", "doc", extract_words("text").alias("words"))
        .select(
            "line_id",
            "doc",
            F.posexplode(word_windows("words", MIN_WORDS)).alias("at", "w"),
        )
        .select("line_id", "doc", "at", "w.*")
        .filter(F.col(_TRIGRAM_COLUMNS[-1]).isNotNull())
        .withColumn("hash", F.xxhash64(*_TRIGRAM_COLUMNS))
    )


def _find_recurring_trigrams(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the trigrams that occur in at least `min_docs` documents, partitioned by line.

    A hash collision can only lengthen a candidate span; the phrase search itself compares text.
    """
    recurring_hashes = materialize_with_stats(
        _find_recurring_keys(lines, _extract_trigrams, "hash", min_docs).select("hash")
    )
    matches_df = lookup_join(
        _extract_trigrams(lines), recurring_hashes, "hash", "left_semi"
    )
    if fits_broadcast(recurring_hashes):
        return repartition_for_expansion(matches_df, "line_id")
    # Re-tokenizing the lines is cheaper than shuffling the words of every trigram.
    positions_df = repartition_for_expansion(
        matches_df.select("line_id", "at"), "line_id"
    )
    positions_df = positions_df.groupBy("line_id").agg(
        F.collect_set("at").alias("places")
    )
    word_columns = (
        F.get("words", F.col("at") + n).alias(name)
        for n, name in enumerate(_TRIGRAM_COLUMNS)
    )
    return (
        repartition_for_expansion(lines, "line_id")
        .join(positions_df.hint("merge"), "line_id")
        .withColumn("words", extract_words("text"))
        .withColumn("at", F.explode("places"))
        .select("line_id", "doc", "at", *word_columns)
    )


def _find_recurring_spans(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return one row per span of consecutive recurring trigrams.

    `text` is the span as bytes. `from_bytes` and `to_bytes` hold each trigram's byte offsets, so
    a phrase can be sliced out without scanning for word boundaries.
    """
    line_window = Window.partitionBy("line_id").orderBy("at")
    trigram = F.concat_ws(" ", *_TRIGRAM_COLUMNS)
    step = F.length(_TRIGRAM_COLUMNS[0]) + 1
    is_consecutive = F.lag("at").over(line_window) == F.col("at") - 1
    offset = (F.sum(step).over(line_window) - step).cast("int")
    segment = F.struct(
        offset.alias("from"),
        (offset + F.length(trigram)).alias("to"),
        F.when(is_consecutive, F.col(_TRIGRAM_COLUMNS[-1]))
        .otherwise(trigram)
        .alias("new_words"),
    )
    return (
        _find_recurring_trigrams(lines, min_docs)
        .withColumns(
            {"run": F.col("at") - F.row_number().over(line_window), "piece": segment}
        )
        .groupBy("line_id", "doc", "run")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .select(
            F.monotonically_increasing_id().alias("stretch_id"),
            "doc",
            F.array_join("pieces.new_words", " ").cast("binary").alias("text"),
            F.col("pieces.from").alias("from_bytes"),
            F.col("pieces.to").alias("to_bytes"),
        )
    )


def _with_span_text(positions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    return repartition_for_expansion(positions_df, "stretch_id").join(
        spans_df, "stretch_id"
    )


def _slice_phrase(start: Column, length: Column | int) -> Column:
    """Extract `length` words from a span, beginning at the 0-based word index `start`."""
    start_byte = F.get("from_bytes", start)
    end_byte = F.get("to_bytes", start + length - MIN_WORDS)
    return F.substr(
        "text", start_byte - F.get("from_bytes", 0) + 1, end_byte - start_byte
    )


def _phrase_key(phrase: Column) -> Column:
    """Return a short phrase as is and hash a long one, to keep shuffled rows small."""
    is_short = F.octet_length(phrase) <= _MAX_UNHASHED_KEY_LENGTH
    return F.when(is_short, phrase.cast("string")).otherwise(F.sha2(phrase, 256))


def _extend_matches(
    starts_df: DataFrame, spans_df: DataFrame, min_docs: int
) -> DataFrame:
    """Extend the match at each start position to the longest probed length that still recurs.

    The new `stride` is 0 once that length is final. All occurrences of a maximal phrase follow
    the same probe sequence, so its `doc_count` is exact; a search that converges too early
    yields a subphrase of another result.
    """
    start, length, stride, probe = map(F.col, ("start", "length", "stride", "probe"))
    max_probe = length + _PROBES_PER_ROUND * stride
    remaining_words = F.size("from_bytes") + MIN_WORDS - 1 - start
    next_stride = F.when(probe == max_probe, stride * _PROBES_PER_ROUND).otherwise(
        floor_div(stride, _PROBES_PER_ROUND)
    )
    probes_df = materialize(
        _with_span_text(starts_df, spans_df)
        .withColumn(
            "probe",
            F.explode(F.sequence(length, F.least(max_probe, remaining_words), stride)),
        )
        .select(
            "stretch_id",
            "start",
            "doc",
            F.when(start > 0, F.xxhash64(_slice_phrase(start - 1, MIN_WORDS))).alias(
                "context"
            ),
            _phrase_key(_slice_phrase(start, probe)).alias("key"),
            probe.alias("length"),
            next_stride.cast("int").alias("stride"),
        )
    )
    # A phrase always preceded by the same word is part of a longer one found from an earlier start.
    has_same_left_context = F.bool_and(start > 0) & (
        F.min("context") == F.max("context")
    )
    recurring_df = (
        probes_df.groupBy("key")
        .agg(
            F.count_distinct("doc").alias("doc_count"),
            has_same_left_context.alias("extends_left"),
        )
        .filter(F.col("doc_count") >= min_docs)
    )
    state_columns = ("stride", "doc_count", "extends_left")
    return (
        lookup_join(probes_df, recurring_df, "key")
        .groupBy("stretch_id", "start")
        .agg(
            F.max(length).alias("length"),
            *(F.max_by(c, length).alias(c) for c in state_columns),
        )
        .filter(~F.col("extends_left"))
        .drop("extends_left")
    )


def _subphrase_keys(candidates_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return keys of proper subphrases that share a candidate's leading trigram and length."""
    start = F.col("start")
    length = F.col("length")
    subphrase_length = F.col("inner")
    word_index, end = F.col("at"), start + length
    positions_df = materialize(
        _with_span_text(candidates_df, spans_df)
        .withColumn("at", F.explode(F.sequence(start, end - MIN_WORDS)))
        .select(
            "stretch_id",
            start,
            length,
            word_index,
            _slice_phrase(word_index, MIN_WORDS).alias("opening"),
        )
    )
    prefixes_df = (
        positions_df.filter(word_index == start)
        .select("opening", length.alias("inner"))
        .distinct()
    )
    subphrases_df = lookup_join(positions_df, prefixes_df, "opening").filter(
        (word_index + subphrase_length <= end) & (subphrase_length < length)
    )
    return (
        _with_span_text(subphrases_df, spans_df)
        .select(_phrase_key(_slice_phrase(word_index, subphrase_length)).alias("key"))
        .distinct()
    )
