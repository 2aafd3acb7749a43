"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.lineage import MaterializedTable, materialize_with_stats
from tallymill.plans.tasks import sketch_merge_key, shuffle_partitions
from tallymill.session import get_setting_as_bytes

_DEFAULT_BROADCAST_THRESHOLD = "48m"
_SALT_COLUMN = "_salt"
_MAX_HOT_KEYS = 2000
_SKETCH_COUNTERS = 20_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookups in bytes; negative if broadcasting is disabled.

    Uses `spark.sql.autoBroadcastJoinThreshold` if the session sets it. The fallback is higher
    than Spark's default, which must allow for bad estimates, because sizes here are measured.
    """
    return get_setting_as_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_THRESHOLD
    )


def fits_broadcast(table: MaterializedTable) -> bool:
    return table.size_in_bytes <= get_broadcast_threshold(table.frame.sparkSession)


@dataclass(frozen=True)
class HotKeySalter:
    """Salts hot join keys to spread them across partitions, leaving other keys unaffected."""

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    salts: int

    @classmethod
    def for_facts(cls, facts: DataFrame, keys: Sequence[str]) -> HotKeySalter:
        """Build a salter for keys with more rows than an average partition, scanning `facts` once.

        Each task builds a fixed-size sketch. Sketches are merged in groups, and the group counts
        are then summed by key. Estimation errors affect partition balance, never correctness.
        """
        sketch = F.expr(f"approx_top_k(key_hash, {_MAX_HOT_KEYS}, {_SKETCH_COUNTERS})")
        total_entry = F.struct(
            F.lit(None).cast("long").alias("item"), F.count("*").alias("count")
        )
        key_counts = dict(
            facts.select(
                F.xxhash64(*keys).alias("key_hash"), sketch_merge_key().alias("group")
            )
            .groupBy("group")
            .agg(F.array_append(sketch, total_entry).alias("counts"))
            .select(F.inline("counts"))
            .groupBy("item")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "item")
            .take(_MAX_HOT_KEYS)
        )
        rows_per_partition = max(
            key_counts.pop(None, 0) / shuffle_partitions(facts.sparkSession), 1
        )
        hot_counts = {
            key_hash: count
            for key_hash, count in key_counts.items()
            if count > rows_per_partition
        }
        num_salts = math.ceil(
            4 * max(hot_counts.values(), default=0) / rows_per_partition
        )
        return cls(tuple(keys), tuple(hot_counts), num_salts)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, _SALT_COLUMN] if self.hot_hashes else list(self.keys)

    def split(self, facts: DataFrame) -> DataFrame:
        """Salt each hot-key row with a hash of its values and partition id.

        This also spreads duplicate rows and, unlike a random salt, is stable across task retries.
        """
        if not self.hot_hashes:
            return facts
        salt = F.pmod(F.hash(*facts.columns, F.spark_partition_id()), F.lit(self.salts))
        return facts.withColumn(_SALT_COLUMN, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self.hot_hashes:
            return table
        max_salt = F.when(self._is_hot(), self.salts - 1).otherwise(0)
        return table.withColumn(_SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, facts: DataFrame, table: DataFrame, how: str) -> DataFrame:
        return (
            self.split(facts)
            .join(self.replicate(table), self.join_keys, how)
            .drop(_SALT_COLUMN)
        )

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.hot_hashes)


def lookup_join(
    facts: DataFrame,
    table: DataFrame | MaterializedTable,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join large, possibly skewed `facts` to a lookup `table` with few rows per key.

    The table is materialized and measured first, because size estimates after an `explode` or an
    aggregation are unreliable. It is broadcast only if it fits within `get_broadcast_threshold`.
    Otherwise both sides are shuffled with hot keys salted, which costs an extra scan of `facts`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    table = (
        table if isinstance(table, MaterializedTable) else materialize_with_stats(table)
    )
    if fits_broadcast(table):
        return facts.join(F.broadcast(table.frame), keys, how)
    # Force a sort-merge join: a checkpoint inherits its plan's size estimate, which may be too low.
    return HotKeySalter.for_facts(facts, keys).join(
        facts, table.frame.hint("merge"), how
    )
