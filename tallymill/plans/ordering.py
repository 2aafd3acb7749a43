"""Ranking and running totals that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, floor_div, sum_or_zero
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import task_count

_PARTITION_ID_COLUMN = "_slice"
_ROW_INDEX_COLUMN = "_index"
_CUMULATIVE_COST_COLUMN = "_spent"
# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in a new `place` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers using a parallel range sort."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets = _collect_partition_offsets(sorted_df, {name: F.lit(1)})[name]
    return sorted_df.withColumn(
        name, _current_partition_offset(offsets) + F.col(_ROW_INDEX_COLUMN) + 1
    ).drop(_PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN)


def running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each integer expression in `totals`."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets = _collect_partition_offsets(sorted_df, totals)
    window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(_ROW_INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        name: _current_partition_offset(offsets[name])
        + F.sum(F.coalesce(expr, F.lit(0))).over(window)
        for name, expr in totals.items()
    }
    # Hashing the partition IDs would assign several ranges to some tasks and none to others.
    partitioned_df = sorted_df.repartitionById(
        max(map(len, offsets.values())), _PARTITION_ID_COLUMN
    )
    return partitioned_df.withColumns(cumulative_sums).drop(
        _PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN
    )


def repartition_by_cost(
    df: DataFrame, order: Sequence[ColumnOrName], cost: Column
) -> DataFrame:
    """Repartition into contiguous row ranges, balanced by the integer `cost` expression.

    No partition exceeds the target by more than one row's cost. `df` is scanned more than once.
    """
    num_partitions = task_count(df.sparkSession)
    target_cost = df.agg(sum_or_zero(cost)).first()[0] // num_partitions + 1
    cumulative_df = running_totals(df, order, {_CUMULATIVE_COST_COLUMN: cost})
    partition_id = floor_div(F.col(_CUMULATIVE_COST_COLUMN) - cost, target_cost).cast(
        "int"
    )
    return cumulative_df.repartitionById(num_partitions, partition_id).drop(
        _CUMULATIVE_COST_COLUMN
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort into range partitions and materialize, since sampled bounds may change on recompute."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        df.orderBy(*order).withColumns(
            {_PARTITION_ID_COLUMN: F.spark_partition_id(), _ROW_INDEX_COLUMN: row_index}
        )
    )


def _collect_partition_offsets(
    sorted_df: DataFrame, totals: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return each total's starting offset for every partition. Collects one row per partition."""
    sum_exprs = [sum_or_zero(expr).alias(name) for name, expr in totals.items()]
    partition_sums = {
        row[_PARTITION_ID_COLUMN]: row.asDict()
        for row in sorted_df.groupBy(_PARTITION_ID_COLUMN).agg(*sum_exprs).collect()
    }
    preceding_sums = [
        partition_sums.get(partition_id, {})
        for partition_id in range(max(partition_sums, default=0))
    ]
    return {
        name: list(accumulate((row.get(name, 0) for row in preceding_sums), initial=0))
        for name in totals
    }


def _current_partition_offset(offsets: list[int]) -> Column:
    # Build a single SQL literal, since `F.lit` would call into the JVM once per element.
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        _PARTITION_ID_COLUMN,
    )
