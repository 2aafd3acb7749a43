"""Temporary storage that is cleaned up as soon as a job ends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import Location
from tallymill.plans.lineage import new_work_folder, table_saver
from tallymill.session import session_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A temporary folder under the shared checkpoint folder, deleted when the `with` block exits.

    Its tables survive executor loss. Any result that depends on them must be written or
    materialized before the block exits.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, name)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        Location(self._spark, self._folder).remove()

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, clean up its upstream shuffle files, and read it back."""
        path = self.new_path()
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_checkpoints(spark: SparkSession, name: str) -> Iterator[None]:
    """Redirect `materialize` output to a `Workspace` that is deleted when the block exits."""
    with Workspace(spark, name) as workspace:
        token = table_saver.set(workspace.table)
        try:
            yield
        finally:
            table_saver.reset(token)
