"""Document fingerprints: bottom-k sketches, the `k` smallest hashes of a text's word shingles.

The smallest hashes of a union are among the smallest of its parts, so sketches merge without
loss, and two sketches give a uniform sample of their union (Broder, "On the Resemblance and
Containment of Documents", 1997). Every estimate is exact while the sets have fewer than `k`
elements. Sketches that are compared or merged must have been built with the same `k`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.arrays import counts_to_offsets, sorted_distinct
from tallymill.llm.batches import iter_text_blocks
from tallymill.llm.hashing import SHINGLE_WORDS, shingle_hashes
from tallymill.plans.ordering import top_k

SKETCH_SIZE = 128
# Hashes are truncated to 63 bits so that signed and unsigned sort orders agree.
_HASH_RANGE = float(1 << 63)


def compute_sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a full text, as an ascending array of at most `k` hashes.

    Null or blank text gives an empty sketch. Text shorter than `shingle_words` is one shingle.
    """

    @F.arrow_udf("array<bigint>")
    def bottom_k_hashes(texts: pa.Array) -> pa.Array:
        sketches = [
            sorted_distinct(hashes)[:k] >> 1
            for block in iter_text_blocks(texts)
            for hashes in shingle_hashes(texts[block], shingle_words).per_text()
        ]
        offsets = counts_to_offsets([len(hashes) for hashes in sketches]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(sketches).view(np.int64)
        )

    return bottom_k_hashes(text)


def merge_sketches(
    sketches: DataFrame, by: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group into the sketch of the union of their shingles.

    Chunks of a text that overlap by all but one word of a shingle therefore merge into the full
    text's sketch. Each task sends at most `k` hashes per group into the final shuffle. Null keys
    form their own group, and null sketches are treated as empty.
    """
    hashes = sketches.select(
        F.struct(*by).alias("key"), F.explode_outer(column).alias("hash")
    )
    bottom_k = top_k(hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("merged")
    )
    return merged.select("key.*", F.col("merged").alias(column))


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; return 1 if both are empty."""
    intersection = _intersection_size(left, right)
    union = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection
    )
    return F.when(union == 0, 1.0).otherwise(F.try_divide(intersection, union))


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; return 1 if `query` is empty.

    The result is null if `reference` is so much larger that all `k` hashes in its sketch are
    below the smallest hash of `query`.
    """
    containment = F.try_divide(
        _intersection_size(query, reference),
        _count_comparable_hashes(query, reference, k),
    )
    return F.when(F.array_size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the value of the `k`-th smallest hash."""
    estimate = F.try_divide(F.lit((k - 1) * _HASH_RANGE), F.get(hashes, k - 1))
    return F.coalesce(estimate, F.array_size(hashes))


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Format a sketch as space-separated hex values, for stores without array support."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), " ")


def _intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.array_size(F.array_intersect(left, right))


def _count_comparable_hashes(
    hashes: ColumnOrName, other: ColumnOrName, k: int
) -> Column:
    """Count the `hashes` up to the `k`-th hash of `other`, or all if `other` has fewer than `k`."""
    cutoff = F.coalesce(F.get(other, k - 1), F.lit((1 << 63) - 1))
    return F.array_size(F.filter(as_column(hashes), lambda value: value <= cutoff))
