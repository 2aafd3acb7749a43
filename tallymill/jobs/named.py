"""Jobs that run a query or stream, or snapshot a stored result, by its registered name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from types import ModuleType
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import PathLike, Paths
from tallymill.incremental import daily_totals, flow_table, flow_totals, word_counts
from tallymill.incremental import index as stored_index
from tallymill.incremental.store import Store
from tallymill.queries import (
    estimates,
    files,
    index,
    models,
    phrases,
    search,
    traffic,
    words,
)
from tallymill.sinks.destinations import check_destination, check_no_overlap
from tallymill.sinks.tables import write_table
from tallymill.sources.text import read_stop_words
from tallymill.streaming import billing
from tallymill.streaming import traffic as live_traffic
from tallymill.streaming import words as live_words
from tallymill.streaming.sources import stream_lines, stream_log_lines, stream_table

Choice = TypeVar("Choice")


def public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = public_functions(
    [estimates, files, index, models, phrases, search, traffic, words]
)

_stream_flow_records = partial(stream_table, table="flow_records")
_stream_corpus_changes = partial(stream_table, table="corpus_changes")
# Maps each stream name to its source reader and the function that starts its query.
STREAMS = {
    "word_frequency": (stream_lines, live_words.start_word_frequency),
    "index_updates": (_stream_corpus_changes, live_words.start_index_updates),
    "trending_words": (_stream_corpus_changes, live_words.start_trending_words),
    "flow_summary": (stream_log_lines, live_traffic.start_flow_summary),
    "hourly_traffic": (_stream_flow_records, live_traffic.start_hourly_traffic),
    "sessions": (_stream_flow_records, live_traffic.start_sessions),
    "first_deliveries": (_stream_flow_records, billing.start_first_deliveries),
    "quota_alerts": (_stream_flow_records, billing.start_quota_alerts),
}
# Readers for the results stored by incremental loads and streams.
STORED_RESULTS = {
    "log_records": flow_table.read_records,
    "lifetime_totals": flow_totals.read_totals,
    "daily_totals": daily_totals.read_totals,
    "word_counts": word_counts.read_counts,
    "index": stored_index.read_term_counts,
    "word_frequency": live_words.read_word_frequency,
    "index_updates": stored_index.read_file_counts,
    "trending_words": live_words.read_trending_words,
    "flow_summary": live_traffic.read_flow_summary,
    "hourly_traffic": live_traffic.read_hourly_traffic,
    "sessions": live_traffic.read_sessions,
    "first_deliveries": billing.FIRST_DELIVERIES.read,
    "quota_alerts": billing.QUOTA_ALERTS.read,
}


def run_query(
    spark: SparkSession, name: str, data_dir: PathLike, output: PathLike
) -> DataFrame:
    """Run a named query on the Parquet tables in `data_dir` and write to a new directory."""
    query_fn = _get_by_name(QUERIES, name)
    check_destination(spark, output, [f"{data_dir}/*.parquet"], overwrite=False)
    return write_table(query_fn(spark, str(data_dir)), output)


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: PathLike,
    root: PathLike,
    stop_files: Paths = (),
    *,
    every: str | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Run a named streaming query on files arriving in `inbox` and store its results in `root`."""
    read_source, start_query = _get_by_name(STREAMS, name)
    check_no_overlap(spark, root, [inbox, stop_files])
    stop_words = read_stop_words(spark, stop_files)
    if stop_words is not None:
        if "stop_words" not in inspect.signature(start_query).parameters:
            raise ValueError(f"the stream {name} takes no stop files")
        start_query = partial(start_query, stop_words=stop_words)
    stream = read_source(spark, inbox, max_batch_bytes=max_batch_bytes)
    start_query(stream, root, every=every).awaitTermination()


def save_snapshot(
    spark: SparkSession, name: str, root: PathLike, output: PathLike
) -> DataFrame:
    """Save the current state of a named stored result as a plain Parquet table."""
    read_result = _get_by_name(STORED_RESULTS, name)
    check_destination(spark, output, [root], overwrite=False)
    if not Store(spark, root).state.version:
        raise FileNotFoundError(f"nothing is stored in {root}")
    return write_table(read_result(spark, root), output)


def _get_by_name(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(
            f"unknown name {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]
