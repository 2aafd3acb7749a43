"""Reliable intermediate results, kept in the folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallymill.errors import MissingSharedFolderError
from tallymill.session import is_local, session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FIELD_BYTES = 8

# Overrides how `materialize` persists a DataFrame, for jobs that manage their own storage.
table_saver: ContextVar[Callable[[DataFrame], DataFrame]] = ContextVar("table_saver")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None)
            or _get_local_checkpoint_folder(spark)
        )
    return sc.getCheckpointDir()


def _get_local_checkpoint_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise MissingSharedFolderError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage. The result survives executor loss."""
    if save := table_saver.get(None):
        return save(df)
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint a DataFrame just repartitioned by `key`, so joins on `key` don't reshuffle it."""
    get_checkpoint_folder(df.sparkSession)
    # Disable AQE, since checkpointing an adaptive plan loses its output partitioning.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.sortWithinPartitions(key).checkpoint()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its measured size and any requested aggregates."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    totals: Row

    def narrowed_to(self, df: DataFrame) -> MaterializedTable:
        """Wrap `df`, a filter or projection of this table, keeping the size as an upper bound."""
        return replace(self, frame=df)


def materialize_with_stats(df: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize `df`, then compute its size and the aggregates in `totals` in one scan."""
    df = materialize(df)
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), F.lit(0).cast("long")
    )
    stats = df.agg(
        F.count("*"),
        F.sum(row_bytes),
        *(expr.alias(name) for name, expr in totals.items()),
    ).first()
    return MaterializedTable(df, stats[0], stats[1] or 0, stats)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in Spark's row format, erring on the high side."""
    data_type = field.dataType
    column = F.col(field.name)
    if isinstance(data_type, (StringType, BinaryType)):
        variable_bytes = F.octet_length(column)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        variable_bytes = F.array_size(column) * _FIELD_BYTES
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        variable_bytes = F.octet_length(F.to_json(column)).cast("long") * _FIELD_BYTES
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(variable_bytes, F.lit(0)) + _FIELD_BYTES
