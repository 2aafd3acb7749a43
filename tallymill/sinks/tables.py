"""Write results as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.filesystem import PathLike
from tallymill.plans.lineage import new_work_folder
from tallymill.sinks.destinations import create_safe_writer


def write_table(df: DataFrame, path: PathLike, *, overwrite: bool = False) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    create_safe_writer(df, path, overwrite=overwrite).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_work_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared work directory and return a DataFrame that reads it back.

    Parquet is columnar, so this outperforms a checkpoint for large tables scanned repeatedly.
    """
    return write_table(df, new_work_folder(df.sparkSession, name))
