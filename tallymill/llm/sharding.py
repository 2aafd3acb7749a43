"""Build equal-sized shards using histogram sort (Kale and Krishnan, 1993).

Sample-based range partitioning balances only row counts, and only approximately. This module
computes the exact byte count below each candidate boundary from keys and sizes alone, then
shuffles the full rows once, after all boundaries are final.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.columns import ColumnOrName, as_column, sum_or_zero
from tallymill.llm.frames import unnest_columns, nest_columns
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import task_count

_SIGN_BIT = -(1 << 63)
# Sorts after every hexadecimal digit.
_MAX_KEY_SENTINEL = "~"


class _Splitter(NamedTuple):
    """A partition's inclusive lower-bound key and the number of rows with smaller keys."""

    key: str
    rows_before: int


class _Interval(NamedTuple):
    """A histogram bucket between two adjacent probes, covering all keys with a given prefix."""

    rows_before: int
    size_before: int
    first: str
    last: str
    rows: int
    size: int

    def error(self, target: float) -> float:
        return min(target - self.size_before, self.size_before + self.size - target)

    def nearer_end(self, target: float) -> _Splitter:
        if target <= self.size_before + self.size / 2:
            return _Splitter(self.first, self.rows_before)
        return _Splitter(self.last + _MAX_KEY_SENTINEL, self.rows_before + self.rows)


def line_size(text: ColumnOrName = "text") -> Column:
    """Return the UTF-8 byte length of `text` plus one separator byte; null text has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    size: ColumnOrName | None = None,
    order: Sequence[ColumnOrName] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort rows into `shards` ranges of equal total `size`, adding `shard` and `slot` columns.

    `slot` is a consecutive, zero-based row index within the shard. `order` lists integer sort
    keys, nulls first. It defaults to hashes of `text` and `doc_id`, which randomizes the corpus
    order and splits identical texts across shards only when needed to meet the tolerance. `size`
    defaults to `line_size`; null counts as 0. Shard sizes differ from the mean by at most
    `tolerance` times the mean or the size of the largest row, whichever is greater. Ties and
    duplicate rows are split like any others, and a shard can span several tasks. Existing `shard`
    and `slot` columns are overwritten.

    The input is scanned twice, so its partitions must be deterministic, as with stored tables.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = line_size() if size is None else F.coalesce(as_column(size), F.lit(0))
    order = order or [F.xxhash64("text"), F.xxhash64("doc_id")]
    # Sort first so that tied rows get the same tie-breaker IDs when a task is retried.
    keyed_df = (
        nest_columns(documents, key=F.concat(*map(_to_sortable_hex, order)), size=size)
        .sortWithinPartitions("key", "size")
        .withColumn(
            "key", F.concat("key", _to_sortable_hex(F.monotonically_increasing_id()))
        )
    )
    partitions_per_shard = math.ceil(task_count(documents.sparkSession) / shards)
    num_partitions = shards * partitions_per_shard
    max_error = min(tolerance / shards / 2, 1 / num_partitions / 4)
    splitters = [
        _Splitter("", 0),
        *_find_splitters(keyed_df.select("key", "size"), num_partitions, max_error),
    ]
    slot_offsets = _array_literal(
        f"{splitter.rows_before - splitters[index - index % partitions_per_shard].rows_before}L"
        for index, splitter in enumerate(splitters)
    )
    row_index = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    sharded_df = (
        keyed_df.withColumn("part", _find_partition(F.col("key"), splitters))
        .repartitionById(num_partitions, "part")
        .withColumn("slot", F.get(slot_offsets, "part") + row_index)
        .withColumn("shard", F.floor(F.col("part") / partitions_per_shard).cast("int"))
    )
    return unnest_columns(sharded_df, ["shard", "slot"])


def write_shards(sharded_df: DataFrame, path: PathLike) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


def _find_splitters(
    keys: DataFrame, num_partitions: int, max_error: float
) -> list[_Splitter]:
    """Refine the interval around each target boundary until an endpoint is within `max_error`.

    `max_error` is a fraction of the total size.
    """
    keys = materialize(keys)
    full_range = _Interval(0, 0, *keys.agg(*_interval_aggregates()).first())
    if not full_range.rows:
        return []
    intervals = {partition: full_range for partition in range(1, num_partitions)}
    targets = {
        partition: full_range.size * partition / num_partitions
        for partition in intervals
    }
    prefix_len = 0
    while unresolved := [
        partition
        for partition, interval in intervals.items()
        if interval.rows > 1
        and interval.error(targets[partition]) > max_error * full_range.size
    ]:
        prefix_len, children = _split_intervals(
            keys, {intervals[partition] for partition in unresolved}, prefix_len
        )
        for partition in unresolved:
            candidates = children[intervals[partition]]
            index = bisect_right(
                candidates, targets[partition], key=lambda iv: iv.size_before
            )
            intervals[partition] = candidates[index - 1]
    return [
        interval.nearer_end(targets[partition])
        for partition, interval in intervals.items()
    ]


def _split_intervals(
    keys: DataFrame, intervals: set[_Interval], prefix_len: int
) -> tuple[int, dict[_Interval, list[_Interval]]]:
    """Split intervals with a `prefix_len`-digit prefix at the next digit that varies.

    Collects up to 16 rows per interval to the driver.
    """
    next_prefix_len = 1 + min(
        len(os.path.commonprefix([iv.first, iv.last])) for iv in intervals
    )
    by_prefix = {interval.first[:prefix_len]: interval for interval in intervals}
    histogram = (
        keys.filter(f"left(key, {prefix_len}) IN ({', '.join(map(repr, by_prefix))})")
        .groupBy(F.left("key", F.lit(next_prefix_len)))
        .agg(*_interval_aggregates())
        .collect()
    )
    children = {interval: [] for interval in intervals}
    for prefix, *stats in sorted(histogram):
        parent = by_prefix[prefix[:prefix_len]]
        prev = (
            children[parent][-1]
            if children[parent]
            else parent._replace(rows=0, size=0)
        )
        children[parent].append(
            _Interval(
                prev.rows_before + prev.rows, prev.size_before + prev.size, *stats
            )
        )
    return next_prefix_len, children


def _interval_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.count("*"), sum_or_zero("size")]


def _find_partition(key: Column, splitters: Sequence[_Splitter]) -> Column:
    """Binary search for the index of the last splitter less than or equal to `key`."""
    bounds = _array_literal(repr(splitter.key) for splitter in splitters)
    steps = _array_literal(
        str(1 << bit) for bit in reversed(range(len(splitters).bit_length()))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _to_sortable_hex(number: ColumnOrName) -> Column:
    """Encode a signed integer as 16 hexadecimal digits, preserving sort order."""
    unsigned = as_column(number).cast("long").bitwiseXOR(F.lit(_SIGN_BIT))
    return F.lpad(F.hex(F.coalesce(unsigned, F.lit(0))), 16, "0")


def _array_literal(values: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(values)})")
