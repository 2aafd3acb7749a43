"""Skew-aware aggregation over high-cardinality keys that mostly occur once, such as n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, sum_or_zero
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.tasks import task_count_for_size

ROWS_PER_TASK = 500_000
ROWS_PER_MAP_TASK = 1_500_000
_PLANNING_SAMPLE_FRACTION = 0.01
_KEY_COLUMN = "_key"
# The number of IDs that `monotonically_increasing_id` reserves for each partition.
_IDS_PER_PARTITION = 1 << 33

Transform = Callable[[DataFrame], DataFrame]


def aggregate_rare_keys(
    source_df: DataFrame,
    expand: Transform,
    key: ColumnOrName,
    aggregate: Transform,
    *,
    aggregate_rare: Transform | None = None,
    divide_by: str | None = None,
) -> DataFrame:
    """Compute `aggregate(expand(source_df))`, handling rare keys and hot keys separately.

    `expand` must operate row by row, and every grouping must include `key`.

    Map-side aggregation of rare keys spills without reducing the data, and a distinct count
    shuffles them twice. Their rows are therefore shuffled once, unaggregated, into partitions of
    bounded size. Only hot keys, which would skew those partitions, are pre-aggregated. A sample
    determines the hot keys and the partition count; it affects load balance, never results.

    `aggregate_rare` replaces `aggregate` where all rows of a key are already in one partition, so
    it may use window functions. If `divide_by` is set and a source partition expands to more rows
    than a task should buffer, the source is first range-partitioned by that column.
    """
    spark = source_df.sparkSession
    aggregate_rare = aggregate_rare or aggregate
    sample_df = expand(source_df.sample(_PLANNING_SAMPLE_FRACTION, seed=0)).withColumns(
        {
            _KEY_COLUMN: as_column(key),
            "place": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
        }
    )
    estimated_rows = F.col("count") / _PLANNING_SAMPLE_FRACTION
    is_hot_key = estimated_rows > ROWS_PER_TASK / 2
    key_stats = materialize_with_stats(
        sample_df.groupBy(_KEY_COLUMN).agg(
            F.count("*").alias("count"), F.max("place").alias("place")
        ),
        rows=sum_or_zero(estimated_rows),
        common=F.count_if(is_hot_key),
        # Shuffling the source is only worthwhile if it at least halves the largest partition.
        overfull=F.bool_or(
            F.col("place") / _PLANNING_SAMPLE_FRACTION > 2 * ROWS_PER_MAP_TASK
        ),
    )
    num_partitions = task_count_for_size(spark, key_stats.totals.rows, ROWS_PER_TASK)
    if (
        divide_by
        and key_stats.totals.overfull
        and _is_shuffle_buffered(spark, num_partitions)
    ):
        # Salt with a hash so that the rows of a skewed value can span multiple partitions.
        range_keys = divide_by, F.hash(*source_df.columns, F.spark_partition_id())
        num_map_tasks = task_count_for_size(
            spark, key_stats.totals.rows, ROWS_PER_MAP_TASK
        )
        source_df = source_df.repartitionByRange(num_map_tasks, *range_keys)

    expanded_df = expand(source_df)
    if not key_stats.totals.common:
        return aggregate_rare(expanded_df.repartition(num_partitions, key))
    hot_keys = materialize_with_stats(
        key_stats.frame.filter(is_hot_key).select(_KEY_COLUMN)
    )
    expanded_df = expanded_df.withColumn(_KEY_COLUMN, as_column(key))
    rare_df = lookup_join(expanded_df, hot_keys, _KEY_COLUMN, "left_anti").repartition(
        num_partitions, key
    )
    return aggregate_rare(rare_df).unionByName(
        aggregate(lookup_join(expanded_df, hot_keys, _KEY_COLUMN, "left_semi"))
    )


def _is_shuffle_buffered(spark: SparkSession, num_partitions: int) -> bool:
    """Return whether map tasks buffer a shuffle this wide rather than write it incrementally."""
    bypass_threshold = spark.sparkContext.getConf().get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    return num_partitions > int(bypass_threshold)
