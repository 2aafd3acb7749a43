"""Train a word n-gram model with interpolated modified Kneser-Ney smoothing.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), over every n-gram of the training text, without pruning. N-grams are sharded by
the hash of the full n-gram, so frequent words or contexts cause no skew. Counts propagate from
higher to lower orders: each shard sends one sum per distinct context and suffix to the shard that
owns it. Probabilities propagate back along the same routes. Only the counts of counts are
collected to the driver.

Each n-gram gets a single weight: its log-probability gain over backing off, plus its log backoff
weight (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012). A text's
log-probability is then a plain sum over its n-grams, which requires only one join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import Location, PathLike
from tallymill.functions.columns import sum_or_zero
from tallymill.llm.arrays import concat_blocks
from tallymill.llm.batches import Batches, rows_to_batches, iter_rows, iter_text_blocks
from tallymill.llm.frames import map_batches
from tallymill.llm.ngrams import (
    GramTable,
    Tokens,
    decode_grams,
    gram_keys,
    shard_bounds,
    aggregate_grams,
)
from tallymill.llm.parcels import delta_encode, serialize_arrays, deserialize_arrays
from tallymill.plans.tasks import task_count
from tallymill.plans.workspace import Workspace
from tallymill.sinks.destinations import check_destination
from tallymill.sources.storage import write_file_atomically, read_file

# Weights are quantized to multiples of this many nats, so their sums are order-independent.
WEIGHT_UNIT = 2.0**-16
# The model drops this many low bits from each key; lookups use them to store the text's index.
SPARE_BITS = 12
TEXT_BLOCK_BYTES = 4 << 20

_SETTINGS_FILE = "model.json"
_NUM_STATS = 5
_MIN_SHARD_BYTES = 1 << 18
# Used when the counts of counts are too sparse to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PAYLOAD_SCHEMA = pa.schema(
    {"shard": pa.int32(), "origin": pa.int32(), "parcel": pa.binary()}
)
_COUNT_OF_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["total", "n1", "n2", "n3", "n4", "n_more"], pa.int64())
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as a directory with one weights file per order and shard."""

    folder: str
    order: int
    shards: int
    # Log-probability of an unknown word in an unknown context; weights are added to this baseline.
    unknown_word: float = 0.0

    def weights(self, length: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Load one shard's sorted keys and weights for n-grams of `length`. Runs on executors."""
        key_deltas, weights = deserialize_arrays(
            read_file(self.folder, _shard_file_name(length, shard))
        )
        return np.cumsum(key_deltas), weights


def train_ngram_model(
    texts: DataFrame, path: PathLike, *, order: int = 3, shard_bytes: int = 4 << 20
) -> NgramModel:
    """Train on the full `text` of every row and save the model to the new directory `path`.

    Each shard holds the n-grams of at most about `shard_bytes` of text. Null text is treated as
    empty, and rows are not deduplicated. With no rows, the model gives every text probability 1.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    check_destination(spark, path, [], overwrite=False)
    with Workspace(spark, "ngram-counts") as workspace:
        texts = workspace.table(
            texts.select("text", F.octet_length("text").alias("size"))
        )
        total_bytes = texts.agg(sum_or_zero("size")).first()[0]
        min_shards = min(task_count(spark), 1 + total_bytes // _MIN_SHARD_BYTES)
        num_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
        model = NgramModel(str(Location(spark, path)), order, num_shards)
        trainer = _Trainer(model, str(Location(spark, workspace.new_path())))

        def map_shards(
            step: Callable, payloads: DataFrame | None, schema: pa.Schema
        ) -> DataFrame:
            partitioned = _partition_by_shard(spark, num_shards, payloads)
            return map_batches(
                partitioned, partial(_run_shard_step, step, schema), schema
            )

        stats_by_order = {}
        payloads = map_batches(
            texts.select("text"), trainer.count_texts, _PAYLOAD_SCHEMA
        )
        for length in range(order, 0, -1):
            stats = workspace.table(
                map_shards(
                    partial(trainer.merge, length), payloads, _COUNT_OF_COUNTS_SCHEMA
                )
            )
            stats_by_order[length] = tuple(
                stats.agg(*map(F.sum, _COUNT_OF_COUNTS_SCHEMA.names)).first()
            )
            payloads = map_shards(
                partial(trainer.pass_down, length), None, _PAYLOAD_SCHEMA
            )
        payloads = None
        for length in range(1, order + 1):
            payloads = map_shards(
                partial(trainer.estimate, length, stats_by_order),
                payloads,
                _PAYLOAD_SCHEMA,
            )
        workspace.table(payloads)

    uniform_prob, total, mass = _empty_context_stats(stats_by_order[1])
    unknown_log_prob = math.log(uniform_prob * mass / total) if total else 0.0
    settings = {"order": order, "shards": num_shards, "unknown_word": unknown_log_prob}
    Location(spark, f"{path}/{_SETTINGS_FILE}").publish_text(json.dumps(settings))
    return load_ngram_model(spark, path)


def load_ngram_model(spark: SparkSession, path: PathLike) -> NgramModel:
    """Load a saved model for scoring other corpora."""
    settings = json.loads(Location(spark, f"{path}/{_SETTINGS_FILE}").read_text())
    return NgramModel(str(Location(spark, path)), **settings)


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    n = counts_of_counts
    if not all(n):
        return _FALLBACK_DISCOUNTS
    ratio = n[0] / (n[0] + 2 * n[1])
    estimates = tuple(
        count - (count + 1) * ratio * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _Trainer:
    """Per-shard training steps. Each is idempotent: a retry rewrites the same file.

    Each n-gram has five statistics in `figures`. The first is its count, or below the highest
    order its continuation count (the number of distinct preceding words). The rest describe it as
    a context: its total count and its numbers of successors with counts 1, 2 and 3+.
    """

    model: NgramModel
    counts_folder: str

    def count_texts(self, batches: Batches) -> Batches:
        for texts in (batch["text"] for batch in batches):
            for block in iter_text_blocks(texts, TEXT_BLOCK_BYTES):
                words, rows = Tokens.of(texts[block], self.model.order).grams(
                    self.model.order
                )
                table, _ = aggregate_grams(words, [np.ones(len(rows))])
                yield from rows_to_batches(
                    self._to_owners(table, origin=0), _PAYLOAD_SCHEMA
                )

    def merge(
        self, length: int, shard: int, payloads: list[tuple[int, list]]
    ) -> Iterator[dict]:
        """Save the shard's aggregated counts and reply routes, and yield its counts of counts."""
        columns = concat_blocks(decode_grams(arrays, length) for _, arrays in payloads)
        columns = columns or [np.empty(0, np.uint32)] * (length + _NUM_STATS)
        table, indices = aggregate_grams(columns[:length], columns[length:])
        requests = payloads if length < self.model.order else []
        origins = np.array([origin for origin, _ in requests], np.int32)
        sizes = np.array([len(arrays[-1]) for _, arrays in requests], np.int64)
        serialized = serialize_arrays(
            [origins, sizes, delta_encode(indices[: sizes.sum()]), *table.encoded()]
        )
        write_file_atomically(
            self.counts_folder, _shard_file_name(length, shard), [serialized]
        )
        counts = table.figures[0].astype(np.int64)
        counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        yield dict(
            zip(_COUNT_OF_COUNTS_SCHEMA.names, [counts.sum(), *counts_of_counts])
        )

    def pass_down(self, length: int, shard: int, _: list) -> Iterator[dict]:
        return self._to_owners(
            _reduce_to_lower_order(self._load(length, shard)[0])[0], origin=shard
        )

    def estimate(
        self,
        length: int,
        stats_by_order: dict[int, tuple],
        shard: int,
        replies: list[tuple[int, list]],
    ) -> Iterator[dict]:
        """Save the shard's weights, and yield probabilities and context stats for the next order."""
        table, routes = self._load(length, shard)
        counts, *context_stats = (column.astype(np.int64) for column in table.figures)
        seen = counts > 0
        if length == 1 or not seen.any():
            lower_prob, total, mass = _empty_context_stats(stats_by_order[1])
        else:
            context_idx, suffix_idx = np.split(_reduce_to_lower_order(table)[1], 2)
            lower_prob, total, *successor_counts = concat_blocks(
                arrays for _, arrays in replies
            )
            lower_prob = lower_prob[suffix_idx]
            total = total[context_idx]
            mass = _backoff_mass(stats_by_order[length], successor_counts)[context_idx]
        discounted = (
            counts[seen]
            - np.array(_estimate_discounts(stats_by_order[length]))[
                np.minimum(counts[seen], 3) - 1
            ]
        )
        weights = np.zeros(len(counts))
        probabilities = np.zeros(len(counts), np.float32)
        weights[seen] = np.log1p(discounted / (mass * lower_prob))
        probabilities[seen] = (discounted + mass * lower_prob) / total
        if length < self.model.order:
            is_context = context_stats[0] > 0
            context_mass = _backoff_mass(stats_by_order[length + 1], context_stats[1:])
            weights[is_context] += np.log(
                context_mass[is_context] / context_stats[0][is_context]
            )
        encoded = [
            delta_encode(table.keys >> SPARE_BITS),
            np.rint(weights / WEIGHT_UNIT).astype(np.int32),
        ]
        write_file_atomically(
            self.model.folder,
            _shard_file_name(length, shard),
            [serialize_arrays(encoded)],
        )
        for origin, indices in routes:
            reply = serialize_arrays(
                column[indices] for column in (probabilities, *table.figures[1:])
            )
            yield {"shard": origin, "origin": shard, "parcel": reply}

    def _load(
        self, length: int, shard: int
    ) -> tuple[GramTable, Iterable[tuple[int, np.ndarray]]]:
        serialized = read_file(self.counts_folder, _shard_file_name(length, shard))
        origins, sizes, index_deltas, *arrays = deserialize_arrays(serialized)
        columns = decode_grams(arrays, length)
        routes = zip(
            origins.tolist(), np.split(np.cumsum(index_deltas), np.cumsum(sizes))
        )
        return (
            GramTable(gram_keys(columns[:length]), columns[:length], columns[length:]),
            routes,
        )

    def _to_owners(self, table: GramTable, origin: int) -> Iterator[dict]:
        bounds = shard_bounds(table.keys, self.model.shards)
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            shard_slice = slice(bounds[shard], bounds[shard + 1])
            yield {
                "shard": shard,
                "origin": origin,
                "parcel": serialize_arrays(table.encoded(shard_slice)),
            }


def _reduce_to_lower_order(table: GramTable) -> tuple[GramTable, np.ndarray]:
    """Aggregate n-grams into statistics for the next lower order.

    Return the aggregated table and the row index in it of each context, then of each suffix.
    """
    seen = table.figures[0] > 0
    words = [column[seen] for column in table.words]
    counts = table.figures[0][seen]
    zeros = np.zeros_like(counts)
    contexts = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    suffixes = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    columns = [np.concatenate(pair) for pair in zip(contexts, suffixes)]
    return aggregate_grams(columns[: len(words) - 1], columns[len(words) - 1 :])


def _estimate_discounts(stats: tuple) -> tuple[float, ...]:
    return discounts(stats[1:5])


def _backoff_mass(stats: tuple, successor_counts: Sequence) -> np.ndarray | float:
    """Return each context's total discount, which is redistributed to the next lower order."""
    return sum(
        discount * count
        for discount, count in zip(_estimate_discounts(stats), successor_counts)
    )


def _empty_context_stats(stats: tuple) -> tuple[float, int, float]:
    """Return the uniform probability, the total unigram count and the unigram backoff mass.

    The uniform distribution reserves one vocabulary entry for unknown words.
    """
    total, n1, n2, *n3_plus = stats
    return (
        1 / (n1 + n2 + sum(n3_plus) + 1),
        total,
        _backoff_mass(stats, (n1, n2, sum(n3_plus))),
    )


def _partition_by_shard(
    spark: SparkSession, num_shards: int, payloads: DataFrame | None
) -> DataFrame:
    """Put each shard's payloads in their own partition, with a placeholder row so none is empty."""
    df = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    if payloads is not None:
        df = df.unionByName(payloads, allowMissingColumns=True)
    return df.repartitionById(num_shards, "shard")


def _run_shard_step(step: Callable, schema: pa.Schema, batches: Batches) -> Batches:
    if rows := list(iter_rows(batches)):
        payloads = [
            (row["origin"], deserialize_arrays(row["parcel"]))
            for row in rows
            if row.get("parcel")
        ]
        yield from rows_to_batches(
            step(rows[0]["shard"], sorted(payloads, key=itemgetter(0))), schema
        )


def _shard_file_name(length: int, shard: int) -> str:
    return f"{length}-grams/{shard:06d}"
