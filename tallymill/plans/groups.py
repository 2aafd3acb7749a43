"""Partitioning for groups with skewed sizes, such as lines grouped by file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_or_zero
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.tasks import task_count_for_size


def split_by_size(
    df: DataFrame, keys: Sequence[str], row_size: Column, *, largest: int, per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of small groups and of large groups (`None` if there are none).

    A group is small if its total `row_size` is at most `largest`. Both outputs target a maximum
    partition size of about `per_task`. Small groups are partitioned by `keys`, so per-group
    windows and aggregates need no further shuffle. Large groups are partitioned round-robin.
    """
    is_large = F.col("size") > largest
    group_sizes = materialize_with_stats(
        df.groupBy(*keys).agg(sum_or_zero(row_size).alias("size")),
        small=sum_or_zero(F.when(~is_large, F.col("size"))),
        large=sum_or_zero(F.when(is_large, F.col("size"))),
    )
    num_partitions = task_count_for_size(
        df.sparkSession, group_sizes.totals.small, per_task
    )
    if not group_sizes.totals.large:
        return df.repartition(num_partitions, *keys), None
    large_keys = materialize_with_stats(
        group_sizes.frame.filter(is_large).select(*keys)
    )
    small_groups, large_groups = (
        lookup_join(df, large_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    rebalanced = large_groups.repartition(
        task_count_for_size(df.sparkSession, group_sizes.totals.large, per_task)
    )
    return small_groups.repartition(num_partitions, *keys), rebalanced
