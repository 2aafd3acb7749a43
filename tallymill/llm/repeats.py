"""Remove long duplicate substrings from a corpus using suffix arrays.

Texts are split into segments and partitioned by anchor, so identical windows land in the same
shard (see `segments`). Each task sorts its shard's suffixes in external memory (see `suffix_sort`)
and flags adjacent suffixes with a long enough common prefix. Two optimizations shrink the input
without changing the result: segments whose anchor occurs only once are skipped, as they cannot
match anything, and identical segments are counted and deduplicated before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import Columns
from tallymill.llm.batches import Batches, concat_text_bytes
from tallymill.llm.frames import ROW, map_batches, unnest_columns, nest_columns
from tallymill.llm.segments import SEGMENTS_SCHEMA, cut_segments
from tallymill.llm.spill import MemoryBudget
from tallymill.llm.suffix_sort import MAX_LCP_LIMIT, sorted_suffixes
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.tasks import repartition_for_expansion, task_count
from tallymill.plans.workspace import Workspace

MIN_REPEAT_BYTES = 400

_TEXT_KEY = ["owner", "checksum"]
_SEGMENT_KEY = ["anchor", "variant"]
_SEPARATOR = 256
_MIN_HOT_ANCHOR_SEGMENTS = 200
_RANGES_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "variant": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
    }
)


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Add `spans` (repeated `[start, end)` byte ranges of `text`) and `kept` (the other bytes).

    A byte is repeated if it lies in a substring of length `min_bytes` that also occurs at another
    position, in the same text or a different one. All occurrences are flagged, including
    overlapping ones, and matches never cross text boundaries. Null text is treated as empty, and
    duplicate rows count as repeats of each other. `memory` is the budget for each sort task.
    Existing `spans` and `kept` columns are overwritten.
    """

    @F.arrow_udf("binary")
    def remove_span_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _extract_bytes_outside_spans(contents, spans)), pa.binary()
        )

    annotated_df = _with_spans(documents, min_bytes, memory)
    remaining_bytes = remove_span_bytes(F.col(f"{ROW}.text").cast("binary"), "spans")
    return unnest_columns(
        annotated_df.withColumn("kept", remaining_bytes), ["spans", "kept"]
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, including partly covered characters.

    No rows are dropped, even if their text becomes empty. Nulls and texts without repeats are
    unchanged.
    """
    cleaned_row = F.col(ROW).withField(
        "text", remove_spans(F.col(f"{ROW}.text"), F.col("spans"))
    )
    return unnest_columns(
        _with_spans(documents, min_bytes, memory).withColumn(ROW, cleaned_row)
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove every character of `text` that overlaps the `spans` from `find_repeats`."""

    @F.arrow_udf("string")
    def remove_span_chars(contents: pa.Array, spans: pa.Array) -> pa.Array:
        texts = _extract_bytes_outside_spans(contents, spans)
        decoded = (
            "".join(chunk.decode(errors="ignore") for chunk in text) for text in texts
        )
        return pa.array(decoded, pa.string())

    has_spans = F.array_size(spans) > 0
    cleaned_text = remove_span_chars(F.when(has_spans, text.cast("binary")), spans)
    return F.when(has_spans, cleaned_text).otherwise(text)


def _with_spans(documents: DataFrame, window: int, memory: MemoryBudget) -> DataFrame:
    if not 0 < window <= MAX_LCP_LIMIT:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_LCP_LIMIT}")
    keyed_df = nest_columns(
        documents, owner=F.xxhash64("doc_id"), checksum=F.xxhash64("text")
    )
    texts = keyed_df.select(*_TEXT_KEY, F.col(f"{ROW}.text").alias("content"))
    with Workspace(documents.sparkSession, "repeats") as workspace:
        ranges = _find_repeated_ranges(
            texts, window, window - window // 3, memory, workspace
        )
        spans = materialize(_merge_spans(ranges))
    return keyed_df.join(spans, _TEXT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    memory: MemoryBudget,
    workspace: Workspace,
) -> DataFrame:
    """Return possibly overlapping `(owner, checksum, start, end)` ranges of repeated bytes.

    An anchor is hot if its distinct segments exceed half the target shard size. To avoid skew,
    those segments are processed recursively as texts, using whole windows as anchors to spread
    them across partitions.
    """
    candidates = workspace.table(
        _extract_candidate_segments(texts, window, anchor_bytes, workspace)
    )
    variants = workspace.table(candidates.groupBy(*_SEGMENT_KEY, "length").count())
    hot_threshold = max(
        variants.count() / task_count(texts.sparkSession) / 2, _MIN_HOT_ANCHOR_SEGMENTS
    )
    is_hot = (F.col("count") > hot_threshold) & F.lit(anchor_bytes < window)
    hot_anchors = materialize_with_stats(
        variants.groupBy("anchor").count().filter(is_hot)
    )

    def get_distinct_segments(how: str) -> DataFrame:
        segments = candidates.select(*_SEGMENT_KEY, "periodic", "content")
        return lookup_join(segments, hot_anchors, "anchor", how).distinct()

    ranges = variants.filter(F.col("count") > 1).select(
        *_SEGMENT_KEY, F.lit(0), "length"
    )
    ranges = _sort_shards(get_distinct_segments("left_anti"), window, memory).union(
        ranges
    )
    if hot_anchors.rows:
        hot_texts = (
            get_distinct_segments("left_semi")
            .drop("periodic")
            .toDF(*_TEXT_KEY, "content")
        )
        hot_ranges = _find_repeated_ranges(
            workspace.table(hot_texts), window, window, memory, workspace
        )
        ranges = ranges.union(
            _merge_spans(hot_ranges).select(*_TEXT_KEY, F.inline("spans"))
        )
    segment_offsets = candidates.select(*_TEXT_KEY, *_SEGMENT_KEY, "start")
    return lookup_join(segment_offsets, workspace.table(ranges), _SEGMENT_KEY).select(
        *_TEXT_KEY,
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("end")).alias("end"),
    )


def _extract_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return segments with a non-unique anchor, with their `content` and its hash, `variant`."""
    segments = workspace.table(
        map_batches(texts, partial(cut_segments, window, anchor_bytes), SEGMENTS_SCHEMA)
    )
    occurrences = F.sum(F.col("periodic").cast("int") + 1).alias("occurrences")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates_by_text = (
        lookup_join(segments, workspace.table(repeated_anchors), "anchor", "left_semi")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_set(F.struct("start", "length", "anchor", "periodic")).alias(
                "wanted"
            )
        )
    )
    return (
        texts.withColumn("content", F.col("content").cast("binary"))
        .join(workspace.table(candidates_by_text), _TEXT_KEY)
        .select(*_TEXT_KEY, "content", F.inline("wanted"))
        .withColumn("content", F.substring("content", F.col("start") + 1, "length"))
        .withColumn("variant", F.xxhash64("content"))
    )


def _sort_shards(segments: DataFrame, window: int, memory: MemoryBudget) -> DataFrame:
    shares_anchor = F.count("*").over(Window.partitionBy("anchor")) > 1
    flagged_df = repartition_for_expansion(segments, "anchor").withColumn(
        "contested", shares_anchor | F.col("periodic")
    )
    shards = flagged_df.filter("contested").select(*_SEGMENT_KEY, "content")
    return map_batches(
        shards, partial(_find_repeats_in_shard, window, memory), _RANGES_SCHEMA
    )


def _find_repeats_in_shard(
    window: int, memory: MemoryBudget, batches: Batches
) -> Batches:
    """Yield the byte ranges covered by repeated windows in a shard's segments."""
    if not (shard := memory.gather(_concat_segments(batches))):
        return
    symbols, starts, ends, anchors, variants = shard
    is_repeated = memory.zeros(len(symbols), bool)
    prev_position = 0
    for positions, lcp in sorted_suffixes(symbols, window, memory):
        matches = np.flatnonzero(lcp >= window)
        is_repeated[positions[matches]] = True
        is_repeated[np.where(matches > 0, positions[matches - 1], prev_position)] = True
        prev_position = positions[-1]
    for chunk in memory.steps(len(symbols)):
        repeat_mask = is_repeated[chunk] & (symbols[chunk] != _SEPARATOR)
        edges = chunk.start + np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        )
        first_pos, last_pos = edges[0::2], edges[1::2] - 1
        rows = np.searchsorted(ends, first_pos)
        # A window that crosses a segment boundary can only match other windows that also do.
        in_bounds = first_pos + window <= ends[rows]
        rows = rows[in_bounds]
        first_pos = first_pos[in_bounds]
        last_pos = last_pos[in_bounds]
        bounds = (
            first_pos - starts[rows],
            np.minimum(last_pos + window, ends[rows]) - starts[rows],
        )
        yield pa.record_batch([anchors[rows], variants[rows], *bounds], _RANGES_SCHEMA)


def _concat_segments(batches: Batches) -> Iterator[Columns]:
    """Yield concatenated segments, each ending in a non-byte separator, with offsets and keys."""
    base_offset = 0
    for batch in batches:
        data, offsets = concat_text_bytes(batch["content"], after=b"\0")
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] = _SEPARATOR
        keys = (np.array(batch[name]) for name in _SEGMENT_KEY)
        yield symbols, base_offset + offsets[:-1], base_offset + offsets[1:] - 1, *keys
        base_offset += len(symbols)


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a sorted `spans` array."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*_TEXT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _extract_bytes_outside_spans(
    contents: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for value, row_spans in zip(contents, spans.to_pylist()):
        content = value.as_py() or b""
        bounds = [
            0,
            *(span[key] for span in row_spans for key in ("start", "end")),
            len(content),
        ]
        yield [content[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
