"""Idempotent jobs that apply an incremental load to the store at `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import PathLike, Paths, to_path_list
from tallymill.functions.layouts import before_last
from tallymill.incremental import (
    daily_totals,
    flow_table,
    flow_totals,
    index,
    word_counts,
)
from tallymill.incremental.log_files import read_new_logs
from tallymill.operators.logs import STANDARD_LAYOUT, LogLayout
from tallymill.sinks.destinations import check_no_overlap
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import read_lines, read_stop_words
from tallymill.sources.trees import read_tree_lines


def load_logs(
    spark: SparkSession,
    logs: Paths,
    root: PathLike,
    layout: LogLayout = STANDARD_LAYOUT,
) -> None:
    """Load new log files into a typed table partitioned by day."""
    check_no_overlap(spark, root, [logs])
    flow_table.load_logs(
        read_new_logs(spark, logs, root, flow_table.RECORDS), root, layout
    )


def add_logs_to_totals(
    spark: SparkSession,
    logs: Paths,
    root: PathLike,
    layout: LogLayout = STANDARD_LAYOUT,
) -> None:
    """Aggregate new log files into the lifetime totals per subscriber."""
    check_no_overlap(spark, root, [logs])
    flow_totals.add_logs(
        read_new_logs(spark, logs, root, flow_totals.TOTALS), root, layout
    )


def add_daily_records(
    spark: SparkSession, records: Paths, root: PathLike, load: str
) -> None:
    """Aggregate Parquet traffic records into the daily totals, once per `load` ID."""
    check_no_overlap(spark, root, [records])
    daily_totals.add_records(_read_parquet(spark, records, "flow_records"), root, load)


def add_word_counts(
    spark: SparkSession, corpus: Paths, root: PathLike, load: str
) -> None:
    """Add word counts from text files to a frequency table, once per `load` ID."""
    check_no_overlap(spark, root, [corpus])
    word_counts.add_text(read_lines(spark, corpus), root, load)


def start_index(
    spark: SparkSession, tree: PathLike, root: PathLike, stop_files: Paths = ()
) -> None:
    """Initialize an index of a directory tree that supports incremental uploads and deletions."""
    check_no_overlap(spark, root, [tree, stop_files])
    lines = read_tree_lines(spark, tree, numbered=False)
    lines = lines.withColumn("folder", before_last("path", "/"))
    index.initialize_index(lines, root, read_stop_words(spark, stop_files))


def apply_index_changes(
    spark: SparkSession, changes: Paths, root: PathLike, stop_files: Paths = ()
) -> None:
    """Apply a Parquet change feed of uploads and deletions to a stored index."""
    check_no_overlap(spark, root, [changes, stop_files])
    change_feed = _read_parquet(spark, changes, "corpus_changes")
    index.apply_changes(change_feed, root, read_stop_words(spark, stop_files))


def _read_parquet(spark: SparkSession, paths: Paths, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(*to_path_list(paths))
