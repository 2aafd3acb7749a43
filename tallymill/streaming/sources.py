"""Streaming file sources that watch a folder recursively. Files must be complete on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.filesystem import PathLike
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import (
    STRICT_RECURSIVE_READ_OPTIONS,
    as_log_lines,
    text_scan_to_lines,
    exclude_hidden_files,
)

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    folder: PathLike,
    table: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files using the declared schema of `table`."""
    return (
        _create_stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS[table])
        .parquet(str(folder))
    )


def stream_lines(
    spark: SparkSession, folder: PathLike, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of text files as `(path, doc, text)`."""
    reader = _create_stream_reader(spark, max_batch_bytes).schema("value string")
    return text_scan_to_lines(exclude_hidden_files(reader.text(str(folder))))


def stream_log_lines(
    spark: SparkSession, folder: PathLike, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream raw traffic logs as `(log_file, line)`."""
    return as_log_lines(stream_lines(spark, folder, max_batch_bytes))


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        **STRICT_RECURSIVE_READ_OPTIONS, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
