"""Read saved job output. See `functions.layouts` for the line formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike, Paths, to_path_list
from tallymill.functions.columns import evaluate_once
from tallymill.functions.layouts import (
    ARROW,
    TAB,
    after_first,
    after_last,
    before_first,
    before_last,
)
from tallymill.functions.numbers import parse_long
from tallymill.operators.saved_counts import parse_term_lines
from tallymill.operators.validation import filter_valid_rows
from tallymill.sources.text import text_scan_to_lines, number_lines, scan_text
from tallymill.sources.trees import read_tree_lines


def read_word_counts(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read `(word, count)` rows, splitting on the last tab because words may contain tabs.

    Preserves a leading U+FEFF (BOM), which Spark's text reader would strip from a file's first word.
    """
    return read_tree_lines(spark, path, numbered=False, keep_mark=True).select(
        before_last("text", TAB).alias("word"),
        _parse_long_or_raise(after_last("text", TAB)).alias("count"),
    )


def read_ranking(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `(place, count, word)` rows, where `place` is the global line number in the ranking."""
    return number_lines(scan_text(spark, paths)).select(
        F.col("line_no").alias("place"),
        _parse_long_or_raise(before_first("text", TAB)).alias("count"),
        after_first("text", TAB).alias("word"),
    )


def read_term_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `(word, doc, count)` rows written by this library. `doc` may contain tabs and arrows."""
    key = before_last("text", TAB)
    return _lines(spark, paths).select(
        before_first(key, ARROW).alias("word"),
        after_first(key, ARROW).alias("doc"),
        _parse_long_or_raise(after_last("text", TAB)).alias("count"),
    )


def read_saved_runs(
    spark: SparkSession, paths: Paths, *, lenient: bool = False
) -> DataFrame:
    """Read `(word, doc, count)` rows from any previous run, allowing extra fields.

    Malformed lines fail the job, or are dropped if `lenient=True`.
    """
    lines = _lines(spark, paths).select(F.col("text").alias("line"))
    return filter_valid_rows(parse_term_lines(lines), lenient=lenient).select(
        "word", "doc", "count"
    )


def read_index(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `(word, postings)` rows, leaving the postings as unparsed text."""
    return _lines(spark, paths).select(
        before_first("text", TAB).alias("word"),
        after_first("text", TAB).alias("postings"),
    )


def read_flow_summary(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `(phone, up_flow, down_flow, total_flow)` rows."""
    lines = _lines(spark, paths).select(
        "text", evaluate_once(F.split("text", TAB)).alias("f")
    )
    flow_fields = enumerate(["up_flow", "down_flow", "total_flow"], start=1)
    return lines.select(
        F.get("f", 0).alias("phone"),
        *(_parse_long_or_raise(F.get("f", i)).alias(name) for i, name in flow_fields),
    )


def read_sequence_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `(word, count)` rows from SequenceFiles with text keys and integer values.

    Spark supports this format only through the RDD API.
    """
    records = spark.sparkContext.sequenceFile(",".join(to_path_list(paths)))
    return spark.createDataFrame(
        records, "word string, count bigint", verifySchema=False
    )


def _lines(spark: SparkSession, paths: Paths) -> DataFrame:
    return text_scan_to_lines(scan_text(spark, paths))


def _parse_long_or_raise(field: Column) -> Column:
    error_message = F.concat(F.lit("bad number in saved line: "), "text")
    return F.coalesce(parse_long(field), F.raise_error(error_message))
