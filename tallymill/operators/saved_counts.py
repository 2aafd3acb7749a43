"""Parse and compact term counts and word counts saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once
from tallymill.functions.layouts import ARROW, TAB, after_first, before_first
from tallymill.functions.numbers import parse_long
from tallymill.functions.text import split_nonempty


def parse_term_lines(lines_df: DataFrame) -> DataFrame:
    """Add `word`, `doc`, `count` and `reason` to rows whose `line` is `word-->doc<TAB>count`.

    The key is split on the first `-->` only, preserving hyphens and later arrows in names.
    Empty and extra fields are ignored. `reason` is `blank`, `bad_key`, `bad_count` or null.
    """
    key = F.get("fields", 0)
    reason = (
        F.when(key.isNull(), "blank")
        .when((F.col("word") == "") | (F.col("doc") == ""), "bad_key")
        .when(F.col("count").isNull(), "bad_count")
    )
    return (
        lines_df.withColumn("fields", evaluate_once(split_nonempty("line", TAB)))
        .withColumns(
            {
                "word": before_first(key, ARROW),
                "doc": after_first(key, ARROW),
                "count": parse_long(F.get("fields", 1)),
            }
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def compact_term_counts(counts_df: DataFrame) -> DataFrame:
    """Sum `(run_id, word, doc, count)` rows per word and document, with line and run counts."""
    return counts_df.groupBy("word", "doc").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("line_count"),
        F.count_distinct("run_id").alias("run_count"),
    )
