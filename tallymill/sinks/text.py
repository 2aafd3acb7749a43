"""Write results as text. See `functions.layouts` for the line formats.

Sorted output is range-partitioned: the part files, read in filename order, are globally sorted in
UTF-8 byte order. Before overwriting, writers check the output path for overlap with every input
file of the DataFrame, unless `checked` indicates that the caller has already validated it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.layouts import join_with_tabs, format_term_key
from tallymill.operators.index import (
    POSTINGS_PER_CHUNK,
    posting_blocks,
    build_posting_chunks,
)
from tallymill.operators.words import sort_by_frequency
from tallymill.plans.workspace import Workspace, temporary_checkpoints
from tallymill.sinks.destinations import check_destination, create_safe_writer
from tallymill.sinks.streamed import joined_by_key, parts_of, write_streamed


def write_lines(
    df: DataFrame, line: Column, path: PathLike, *, overwrite: bool = False
) -> None:
    """Write one uncompressed line per row, preserving row order."""
    create_safe_writer(df.select(line), path, overwrite=overwrite).text(
        str(path), compression="none"
    )


def write_word_counts(
    counts: DataFrame, path: PathLike, *, overwrite: bool = False
) -> None:
    write_lines(
        counts.orderBy("word"),
        join_with_tabs("word", "count"),
        path,
        overwrite=overwrite,
    )


def write_ranking(
    counts: DataFrame,
    path: PathLike,
    *,
    single_file: bool = False,
    overwrite: bool = False,
    checked: bool = False,
) -> None:
    """Write word counts in descending order of frequency.

    The sort always runs in parallel. With `single_file=True`, one task then concatenates the
    sorted part files.
    """
    ranked = sort_by_frequency(counts)
    line = join_with_tabs("count", "word")
    spark = counts.sparkSession
    check_destination(spark, path, [] if checked else [counts], overwrite=overwrite)
    if not single_file:
        ranked.select(line).write.mode("overwrite").text(str(path), compression="none")
        return
    with Workspace(spark, "ranking") as workspace:
        parts_dir = workspace.new_path()
        write_lines(ranked, line, parts_dir)
        write_streamed(
            spark.range(1, numPartitions=1), partial(parts_of, parts_dir), path
        )


def write_term_counts(
    counts: DataFrame, path: PathLike, *, ordered: bool = True, overwrite: bool = False
) -> None:
    """Write term counts sorted by key; use `ordered=False` if no reader needs the sort."""
    keyed_counts = counts.select(format_term_key().alias("key"), "count")
    keyed_counts = keyed_counts.orderBy("key") if ordered else keyed_counts
    write_lines(keyed_counts, join_with_tabs("key", "count"), path, overwrite=overwrite)


def write_index(
    counts: DataFrame,
    path: PathLike,
    *,
    postings_per_line: int | None = None,
    piece_size: int = POSTINGS_PER_CHUNK,
    distinct: bool = False,
    overwrite: bool = False,
    checked: bool = False,
) -> None:
    """Write each word's posting list as one line, after all term counts have been computed.

    Long posting lists are sorted and formatted in chunks across tasks. The writing task streams
    the chunks, so no list is held fully in memory and line length is unbounded. With
    `postings_per_line`, a list is instead split across multiple lines for the same word. Setting
    `distinct=True` when `counts` is unique on `(word, doc)` may save one scan.
    """
    spark = counts.sparkSession
    check_destination(spark, path, [] if checked else [counts], overwrite=overwrite)
    with temporary_checkpoints(spark, "index"):
        if postings_per_line is None:
            chunks = build_posting_chunks(
                counts, piece_size, streamed=True, distinct=distinct
            )
            write_streamed(chunks.select("word", "text"), joined_by_key, path)
        else:
            blocks = posting_blocks(counts, postings_per_line).orderBy(
                "word", "block_no"
            )
            write_lines(
                blocks, join_with_tabs("word", "postings"), path, overwrite=overwrite
            )


def write_flow_summary(
    summary: DataFrame, path: PathLike, *, overwrite: bool = False
) -> None:
    line = join_with_tabs("phone", "up_flow", "down_flow", "total_flow")
    write_lines(summary.orderBy("phone"), line, path, overwrite=overwrite)


def write_stop_words(
    words: DataFrame, path: PathLike, *, overwrite: bool = False
) -> None:
    write_lines(words.orderBy("word"), F.col("word"), path, overwrite=overwrite)


def write_text_by_key(
    table: DataFrame,
    key_col: str,
    text_col: str,
    path: PathLike,
    *,
    overwrite: bool = False,
) -> None:
    """Write each non-null text value as a line in the partition directory `<key_col>=<value>`.

    There is no shuffle: each task writes its own files, so skewed keys do not cause stragglers.
    Spark writes null and empty keys to the same default partition.
    """
    lines = table.filter(F.col(text_col).isNotNull()).select(key_col, text_col)
    writer = create_safe_writer(lines, path, overwrite=overwrite)
    writer.partitionBy(key_col).text(str(path), compression="none")
