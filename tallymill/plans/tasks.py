"""Helpers for task parallelism, partitioning and serialization."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, floor_div
from tallymill.session import is_local

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_TASKS_PER_MERGE = 512


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at twice the default parallelism in local mode.

    A single machine gains nothing from having far more tasks than cores.
    """
    if is_local(spark):
        return min(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    return shuffle_partitions(spark)


def task_count_for_size(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return `task_count`, increased if needed to keep the size per task within `max_per_task`."""
    return max(task_count(spark), math.ceil(total_size / max_per_task))


def repartition_for_expansion(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition into `task_count` partitions before a step that multiplies the row count.

    AQE sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def sketch_merge_key() -> Column:
    """Return a grouping key for a two-level sketch merge, so no task receives every sketch."""
    return floor_div(F.spark_partition_id(), _TASKS_PER_MERGE)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module so that its functions are serialized with the tasks that call them.

    Executors then need NumPy and Arrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
