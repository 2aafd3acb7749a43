"""Bulk jobs for listing, copying, ingesting and exporting files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.errors import CopyMismatchError
from tallymill.filesystem import Location, PathLike
from tallymill.operators import files
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.ordering import repartition_by_cost
from tallymill.plans.workspace import temporary_checkpoints
from tallymill.session import get_setting_as_bytes
from tallymill.sinks.copies import COPY_SCHEMA, copy_entries
from tallymill.sinks.destinations import check_destination
from tallymill.sinks.tables import write_table
from tallymill.sinks.text import write_text_by_key
from tallymill.sources.trees import list_entries, list_files, read_whole_files

_log = logging.getLogger(__name__)


def file_inventory(spark: SparkSession, root: PathLike) -> DataFrame:
    """Return `(path, name, length, is_data)` for each file under `root`, even if hidden or empty."""
    return files.file_inventory(list_files(spark, root))


def save_inventory(spark: SparkSession, root: PathLike, output: PathLike) -> DataFrame:
    """Write the inventory of all files under `root` to a new table."""
    check_destination(spark, output, [root], overwrite=False)
    return write_table(file_inventory(spark, root), output)


def copy_files(
    spark: SparkSession, source: PathLike, destination: PathLike
) -> DataFrame:
    """Copy a directory tree byte for byte and verify each file, resuming any interrupted run.

    Includes empty files, hidden files and empty directories. Destination files are overwritten
    only if their content differs, and files absent from the source are retained. Tasks are
    balanced by byte count. A verification failure fails the job after all other files are copied.

    Returns `(path, length, sha256, rewritten)` for each source file, computed from its copy.
    """
    check_destination(spark, destination, [source], overwrite=True)
    copy_partition = partial(
        copy_entries, str(Location(spark, source)), str(Location(spark, destination))
    )
    cost = F.coalesce("length", F.lit(0)) + get_setting_as_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    with temporary_checkpoints(spark, "copy"):
        entries = repartition_by_cost(list_entries(spark, source), ["path"], cost)
        Location(spark, destination).make_folder()
        entries_to_copy = entries.select("path", "is_folder")
        copy_results = entries_to_copy.mapInArrow(
            copy_partition, from_arrow_schema(COPY_SCHEMA)
        ).checkpoint()

    failed_path = F.when(~F.col("verified"), F.col("path"))
    file_count, rewritten_count, failure_count, first_failed_path = copy_results.agg(
        F.count("*"), F.count_if("rewritten"), F.count(failed_path), F.min(failed_path)
    ).first()
    if failure_count:
        raise CopyMismatchError(
            f"{failure_count} of {file_count} copies differ, such as {first_failed_path}"
        )
    _log.info(
        "verified %d files, of which %d had to be written", file_count, rewritten_count
    )
    return copy_results.drop("verified")


def ingest_files(spark: SparkSession, root: PathLike, output: PathLike) -> DataFrame:
    """Load text files recursively into a `(path, doc, text)` table, overwriting existing output."""
    check_destination(spark, output, [root], overwrite=True)
    return write_table(read_whole_files(spark, root), output, overwrite=True)


def export_files(
    table: DataFrame,
    key: str,
    output: PathLike,
    *,
    text: str = "text",
    overwrite: bool = False,
) -> DataFrame:
    """Export a table's text column as plain text files partitioned by `key`.

    Returns `(key, line_count, byte_count)`, computed lazily from the written files.
    Null keys are treated as empty strings in both the output and the returned statistics.
    """
    spark = table.sparkSession
    check_destination(spark, output, [table], overwrite=overwrite)
    write_text_by_key(table, key, text, output, overwrite=overwrite)

    reader = spark.read.schema(StructType().add(text, "string").add(key, "string"))
    file_stats = (
        reader.text(str(output))
        .select(
            F.coalesce(key, F.lit("")).alias(key),
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_size").alias("_bytes"),
        )
        .groupBy(key, "_file", "_bytes")
        .agg(F.count("*").alias("_lines"))
    )
    return file_stats.groupBy(key).agg(
        F.sum("_lines").alias("line_count"), F.sum("_bytes").alias("byte_count")
    )


def export_table(
    spark: SparkSession,
    table: PathLike,
    key: str,
    output: PathLike,
    *,
    text: str = "text",
    overwrite: bool = False,
) -> DataFrame:
    """Export a Parquet table's text column as plain text files partitioned by `key`."""
    return export_files(
        spark.read.parquet(str(table)), key, output, text=text, overwrite=overwrite
    )
