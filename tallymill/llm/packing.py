"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing with variable-sized bins (Kang and Park, "Algorithms for the Variable
Sized Bin Packing Problem", 2003). Only documents that exceed the maximum length are split.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import ColumnOrName, as_column, sum_or_zero
from tallymill.llm.frames import null_safe_key
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.tasks import repartition_for_expansion

# Training cost per sequence, in tokens: fixed overhead + sequence length + attention cost.
SEQUENCE_COSTS = MappingProxyType(
    {
        length: 128 + length + length**2 / 32_768
        for length in (512, 1024, 2048, 4096, 8192)
    }
)

_PLACEMENT_SCHEMA = "sequence_id bigint, capacity bigint, offset bigint"
_COPIES_PER_CHUNK = 10_000


def pack_sequences(
    documents: DataFrame,
    length: ColumnOrName,
    *,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Assign all tokens to sequences, given each document's `doc_id` and token count `length`.

    `costs` maps each allowed sequence length to its cost. Returns one row per document segment:
    tokens `[start, start + length)` of `doc_id` are placed at `offset` in sequence `sequence_id`,
    which holds `capacity` tokens. Segments are hashed into pools of about `pool_pieces` rows that
    are packed independently, so the result does not depend on input partitioning.

    Rows with the same id and length are all packed and get a zero-based `copy` index. A row with
    a null or non-positive length produces one zero-length segment with no sequence assigned.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    costs, max_length = dict(costs), max(costs)
    num_tokens = F.greatest(as_column(length).cast("long"), F.lit(0)).alias("tokens")
    num_segments = F.greatest(F.ceil(F.col("tokens") / max_length), F.lit(1))
    doc_counts = materialize_with_stats(
        documents.select("doc_id", num_tokens).groupBy("doc_id", "tokens").count(),
        pieces=sum_or_zero(F.col("count") * num_segments),
    )
    num_pools = max(math.ceil(doc_counts.totals.pieces / pool_pieces), 1)
    segments = (
        _replicate_rows(doc_counts.frame)
        .withColumn(
            "start",
            _explode_range(F.lit(0), F.greatest("tokens", F.lit(1)), max_length),
        )
        .withColumn(
            "length", F.least(F.col("tokens") - F.col("start"), F.lit(max_length))
        )
        .select("doc_id", "copy", "start", "length")
    )
    schema = StructType(
        [*segments.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    ).toNullable()
    return (
        segments.withColumn(
            "pool", F.pmod(F.xxhash64(*segments.columns), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, costs), schema)
    )


def assemble_sequences(
    placements: DataFrame, documents: DataFrame, tokens: ColumnOrName
) -> DataFrame:
    """Build unpadded token sequences from the placements returned by `pack_sequences`.

    `tokens` is each document's token array; rows that share an id must have identical tokens.
    Returns `(sequence_id, capacity, tokens, doc_ids, lengths)`. `doc_ids` and `lengths` list each
    sequence's segments in order, for masking attention across segments.
    """
    doc_tokens = documents.select(
        null_safe_key("doc_id").alias("key"), as_column(tokens).alias("all")
    )
    max_length = placements.agg(F.max("length")).first()[0] or 1
    starts = F.sequence(F.lit(0), F.array_size("all"), F.lit(max_length))
    token_slices = F.transform(
        starts, lambda start: F.slice("all", start + 1, max_length)
    )
    segments = (
        doc_tokens.dropDuplicates(["key"])
        .select("key", F.posexplode(token_slices).alias("number", "piece"))
        .select(
            "key", (F.col("number").cast("long") * max_length).alias("start"), "piece"
        )
    )
    nonempty_placements = placements.filter(F.col("length") > 0).withColumn(
        "key", null_safe_key("doc_id")
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "piece"))
    )
    return (
        nonempty_placements.join(segments, ["key", "start"])
        .groupBy("sequence_id", "capacity")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.piece").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack items into bins and return a `(bin, capacity, offset)` row for each.

    `lengths` must be in descending order. Each item goes into the bin where it leaves the least
    free space. If none fits, a new bin is opened at the size with the lowest cost per token that
    the remaining items can fill. Finally, each bin shrinks to the cheapest size that fits its load.
    """

    def get_cheapest_capacity(min_capacity: int, available_tokens: int) -> int:
        valid_sizes = (size for size in costs if size >= min_capacity)
        return min(
            valid_sizes,
            key=lambda size: (costs[size] / min(size, available_tokens), size),
        )

    remaining_tokens = sum(lengths)
    open_bins = []
    loads = []
    assignments = []
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space, bin_id = get_cheapest_capacity(length, remaining_tokens), len(
                loads
            )
            loads.append(0)
        assignments.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [get_cheapest_capacity(load, load) for load in loads]
    placements = [
        (bin_id, capacities[bin_id], offset) for bin_id, offset in assignments
    ]
    return np.array(placements, np.int64).reshape(-1, 3)


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
    segments = pool.drop_columns("pool").sort_by(
        [("length", "descending"), *tie_breakers]
    )
    lengths = segments["length"].to_numpy()
    placements = np.zeros((len(segments), 3), np.int64)
    placements[lengths > 0] = best_fit(lengths[lengths > 0].tolist(), costs)
    placements[:, 0] += pool["pool"][0].as_py() << 32
    for name, values in zip(("sequence_id", "capacity", "offset"), placements.T):
        segments = segments.append_column(name, pa.array(values, mask=lengths == 0))
    return segments


def _replicate_rows(doc_counts: DataFrame) -> DataFrame:
    """Replicate each row `count` times, in two stages to spread large counts across tasks."""
    count = F.col("count")
    chunk_start = F.col("first")
    chunks = doc_counts.withColumn(
        "first", _explode_range(F.lit(0), count, _COPIES_PER_CHUNK)
    )
    copy_index = _explode_range(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK, count), 1
    )
    return repartition_for_expansion(chunks, "doc_id", "tokens", "first").withColumn(
        "copy", copy_index
    )


def _explode_range(start: Column, end: Column, step: int) -> Column:
    return F.explode(F.sequence(start.cast("long"), end - 1, F.lit(step).cast("long")))
