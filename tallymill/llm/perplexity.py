"""Document-level perplexity under a sharded n-gram model.

Scoring joins every n-gram in the corpus to the model, partitioned by model shard. Each block of
texts sends its n-grams as one payload per shard and receives a weight sum per text, so neither
the model nor the texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.llm.arrays import look_up, run_starts
from tallymill.llm.batches import (
    Batches,
    rows_to_batches,
    iter_rows,
    iter_sorted_groups,
    iter_text_blocks,
)
from tallymill.llm.frames import ROW, map_batches, unnest_columns
from tallymill.llm.kneser_ney import (
    SPARE_BITS,
    TEXT_BLOCK_BYTES,
    WEIGHT_UNIT,
    NgramModel,
)
from tallymill.llm.ngrams import Tokens, gram_keys, shard_bounds
from tallymill.llm.parcels import delta_encode, serialize_arrays, deserialize_arrays
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import repartition_for_expansion
from tallymill.plans.workspace import Workspace

_TEXTS_PER_BLOCK = 1 << SPARE_BITS
# One message per block has a null `parcel` and carries the pass-through columns in `rows`.
_MESSAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "parcel": pa.binary(),
        "rows": pa.binary(),
    }
)


def compute_perplexity(
    documents: DataFrame, model: NgramModel, *, passes: int = 4
) -> DataFrame:
    """Replace the `text` column with its word count (`words`) and `perplexity`.

    Perplexity is per word, including the end token, and is null if the text is null or has no
    words. Identical texts get identical values. Rows are scored sequentially in `passes` equal
    splits to reduce the scratch space needed by the join.
    """
    passthrough_cols = [
        documents[f"`{name}`"] for name in documents.columns if name != "text"
    ]
    hashed_docs = documents.select(
        F.struct(*passthrough_cols).alias(ROW),
        "text",
        F.xxhash64(*passthrough_cols, "text").alias("draw"),
    )
    with Workspace(documents.sparkSession, "perplexities") as workspace:
        splits = (
            hashed_docs.filter(F.pmod("draw", F.lit(passes)) == pass_index)
            for pass_index in range(passes)
        )
        weight_sums = reduce(
            DataFrame.union,
            [workspace.table(_compute_weight_sums(split, model)) for split in splits],
        )
        mean_log_prob = model.unknown_word + WEIGHT_UNIT * F.col("weight") / (
            F.col("words") + 1
        )
        scored = weight_sums.withColumn(
            "perplexity", F.when(F.col("words") > 0, F.exp(-mean_log_prob))
        )
        return materialize(unnest_columns(scored, ["words", "perplexity"]))


def _compute_weight_sums(documents: DataFrame, model: NgramModel) -> DataFrame:
    # Sort so a retried task builds the same blocks; other tasks may already hold their messages.
    sorted_docs = documents.sortWithinPartitions("draw").drop("draw")
    requests = map_batches(
        sorted_docs, partial(_build_requests, model), _MESSAGES_SCHEMA
    )
    sharded_requests = requests.repartitionById(model.shards, "shard")
    replies = map_batches(
        sharded_requests, partial(_process_requests, model), _MESSAGES_SCHEMA
    )
    schema = StructType(
        [documents.schema[ROW], *StructType.fromDDL("words bigint, weight double")]
    )
    return (
        repartition_for_expansion(replies, "block")
        .sortWithinPartitions("block")
        .mapInArrow(_aggregate_responses, schema)
    )


def _build_requests(model: NgramModel, batches: Batches) -> Batches:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for block in iter_text_blocks(
            batch["text"], TEXT_BLOCK_BYTES, _TEXTS_PER_BLOCK
        ):
            yield from rows_to_batches(
                _build_block_requests(model, next(block_ids), batch[block]),
                _MESSAGES_SCHEMA,
            )


def _build_block_requests(
    model: NgramModel, block_id: int, block: pa.RecordBatch
) -> Iterator[dict]:
    tokens = Tokens.of(block["text"], model.order)
    lookups = []
    for length in range(1, model.order + 1):
        words, text_indices = tokens.grams(length)
        keys = gram_keys(words) >> SPARE_BITS
        lookups.append(np.sort(keys << SPARE_BITS | text_indices.view(np.uint64)))
    bounds = np.array([shard_bounds(keys, model.shards) for keys in lookups])
    for shard in np.flatnonzero(np.diff(bounds).any(axis=0)).tolist():
        shard_lookups = (
            keys[start:end]
            for keys, (start, end) in zip(lookups, bounds[:, shard : shard + 2])
        )
        yield {
            "shard": shard,
            "block": block_id,
            "parcel": serialize_arrays(chain(*map(_build_postings, shard_lookups))),
        }
    passthrough_rows = pa.record_batch({ROW: block[ROW], "words": tokens.word_counts()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, passthrough_rows.schema) as writer:
        writer.write(passthrough_rows)
    routing_shard = hash((block_id,)) % model.shards
    yield {
        "shard": routing_shard,
        "block": block_id,
        "rows": sink.getvalue().to_pybytes(),
    }


def _build_postings(lookups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert sorted lookups to delta-encoded distinct keys, occurrence counts and text indices."""
    keys = lookups >> SPARE_BITS
    starts = run_starts(keys)
    text_indices = (lookups & (_TEXTS_PER_BLOCK - 1)).astype(np.uint16)
    return (
        delta_encode(keys[starts]),
        np.diff(starts, append=len(keys)).astype(np.int32),
        text_indices,
    )


def _process_requests(model: NgramModel, requests: Batches) -> Batches:
    load_weights = cache(model.weights)

    def handle_request(request: dict) -> dict:
        if request["parcel"] is None:
            return request
        sums = np.zeros(_TEXTS_PER_BLOCK)
        arrays = deserialize_arrays(request["parcel"])
        for length in range(1, model.order + 1):
            key_deltas, occurrences, text_indices, *arrays = arrays
            weights = look_up(
                *load_weights(length, request["shard"]), np.cumsum(key_deltas)
            )
            sums += np.bincount(
                text_indices, np.repeat(weights, occurrences), _TEXTS_PER_BLOCK
            )
        text_indices = np.flatnonzero(sums)
        return {
            **request,
            "parcel": serialize_arrays(
                [delta_encode(text_indices), sums[text_indices].astype(np.int64)]
            ),
        }

    return rows_to_batches(map(handle_request, iter_rows(requests)), _MESSAGES_SCHEMA)


def _aggregate_responses(replies: Batches) -> Batches:
    for _, group_batches in iter_sorted_groups(replies, ["block"]):
        totals = np.zeros(_TEXTS_PER_BLOCK)
        for reply in iter_rows(group_batches):
            if reply["parcel"] is None:
                passthrough_rows = pa.ipc.open_stream(reply["rows"]).read_next_batch()
            else:
                text_index_deltas, sums = deserialize_arrays(reply["parcel"])
                totals[np.cumsum(text_index_deltas)] += sums
        yield passthrough_rows.append_column(
            "weight", pa.array(totals[: len(passthrough_rows)])
        )
