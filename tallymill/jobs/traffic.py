"""Jobs that summarize and validate raw traffic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import PathLike, Paths
from tallymill.operators.logs import (
    STANDARD_LAYOUT,
    LogLayout,
    bad_log_lines,
    summarize_log,
)
from tallymill.sinks.destinations import check_destination
from tallymill.sinks.tables import write_table
from tallymill.sinks.text import write_flow_summary
from tallymill.sources.text import read_log_lines

# Log files, directories or globs, or a `(log_file, line)` DataFrame.
Logs = Paths | DataFrame


def flow_summary(
    spark: SparkSession,
    logs: Logs,
    output: PathLike,
    layout: LogLayout = STANDARD_LAYOUT,
    *,
    lenient: bool = False,
    keep_empty: bool = False,
) -> None:
    """Write upload, download and total traffic per subscriber to a new directory, sorted by phone.

    A malformed line fails the job unless `lenient` is set. Empty fields are dropped, shifting
    subsequent fields left, unless `keep_empty` is set.
    """
    check_destination(spark, output, [logs], overwrite=False)
    summary = summarize_log(
        _load_log_lines(spark, logs), layout, lenient=lenient, keep_empty=keep_empty
    )
    write_flow_summary(summary, output)


def validate_logs(
    spark: SparkSession,
    logs: Logs,
    quarantine: PathLike,
    layout: LogLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Quarantine and return the lines that would fail the summary job, with rejection reasons."""
    check_destination(spark, quarantine, [logs], overwrite=False)
    return write_table(bad_log_lines(_load_log_lines(spark, logs), layout), quarantine)


def _load_log_lines(spark: SparkSession, logs: Logs) -> DataFrame:
    return logs if isinstance(logs, DataFrame) else read_log_lines(spark, logs)
