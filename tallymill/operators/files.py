"""Reports on a file listing with the columns `path`, `length` and `modified_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import base_name, ancestor_folders, is_hidden


def file_inventory(files: DataFrame) -> DataFrame:
    """Return `(path, name, length, is_data)`, where data files are non-empty and not hidden."""
    is_data = (F.col("length") > 0) & ~is_hidden("path")
    return files.select(
        "path", base_name("path").alias("name"), "length", is_data.alias("is_data")
    )


def folder_usage(files: DataFrame, small_file_threshold: int = 1024) -> DataFrame:
    """Return each folder's recursive file count, size, small-file count and last modified time."""
    return (
        files.select(
            F.explode(ancestor_folders("path")).alias("folder"), "length", "modified_at"
        )
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("length").alias("total_bytes"),
            F.count_if(F.col("length") < small_file_threshold).alias("small_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )
