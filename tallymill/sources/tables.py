"""Schemas and readers for the Parquet tables used by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike

SCHEMAS = {
    "corpus_lines": "line_id bigint, folder string, doc string, text string",
    "corpus_changes": (
        "change_id bigint, changed_at timestamp_ntz, action string, folder string, doc string, "
        "content string"
    ),
    "documents": "doc_id bigint, text string, source string",
    "doc_genres": "doc string, genre string, holdout boolean",
    "stop_lists": "list_name string, line_no int, entry string",
    "search_requests": "request_id bigint, terms string, excluded string",
    "stored_files": "path string, modified_at timestamp_ntz, content binary",
    "flow_log": "line_id bigint, log_file string, line string",
    "flow_records": (
        "record_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, phone string, "
        "device string, cell string, host string, up_flow bigint, down_flow bigint, status int"
    ),
    "archive_term_lines": "line_id bigint, run_id bigint, line string",
    "archive_word_counts": "run_id bigint, word string, count int",
    "archive_flow_totals": "phone string, month_start date, up_flow bigint, down_flow bigint",
}

# The list in `stop_lists` that applies to the inverted index.
INDEX_STOP_LIST = "stopword.txt"


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stop_list(
    spark: SparkSession, data_dir: PathLike, list_name: str | None = None
) -> DataFrame:
    """Read the `stop_lists` entries as a `word` column, optionally filtered by `list_name`."""
    entries = read_table(spark, data_dir, "stop_lists")
    if list_name is not None:
        entries = entries.filter(F.col("list_name") == list_name)
    return entries.select(F.col("entry").alias("word"))


def read_index_stop_list(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return read_stop_list(spark, data_dir, INDEX_STOP_LIST)
