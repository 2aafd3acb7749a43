"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned to the language whose static tree
would compress it best. Escapes follow method C with full exclusion (Moffat, "Implementing the
PPM Data Compression Scheme", 1990), so the scores are exact code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import look_up, run_starts
from tallymill.llm.batches import (
    Batches,
    concat_text_bytes,
    iter_sorted_groups,
    iter_text_blocks,
)
from tallymill.llm.frames import map_batches, uniform_draw
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_START_SYMBOL = 0xFF
_ALPHABET_SIZE = 255
_MAX_ORDER = 6
_WINDOW_BYTES = 1 << 21
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)


class _ContextLevel(NamedTuple):
    """All contexts of one length. Each n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct next bytes, and their count in the parent context.
    statistics: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_grams, inverse = np.unique(
                _last_bytes(grams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            parent_counts = level_counts
            if length:
                parent = self._levels[-1]
                parent_counts = look_up(
                    parent.grams, parent.counts, _last_bytes(level_grams, length)
                )
            starts = run_starts(level_grams >> 8)
            statistics = np.add.reduceat(
                [level_counts, np.ones(len(level_grams)), parent_counts], starts, axis=1
            )
            self._levels.append(
                _ContextLevel(
                    level_grams, level_counts, level_grams[starts] >> 8, statistics
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_bytes = excluded_count = np.zeros(len(grams))
        for length, level in reversed(list(enumerate(self._levels))):
            gram = _last_bytes(grams[pending], length + 1)
            total, distinct, parent_counts = look_up(
                level.contexts, level.statistics, gram >> 8
            )
            count = look_up(level.grams, level.counts, gram)
            escape_count = distinct - excluded_bytes
            # An escape costs zero bits if the context is unseen or all its next bytes are excluded.
            symbol_count = np.maximum(np.where(count > 0, count, escape_count), 1)
            bits[pending] += np.log2(
                np.maximum(total - excluded_count + escape_count, 1) / symbol_count
            )
            escaped = count == 0
            pending = pending[escaped]
            excluded_bytes = distinct[escaped]
            excluded_count = parent_counts[escaped]
        bits[pending] += np.log2(_ALPHABET_SIZE - excluded_bytes)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, grams in _gram_windows(texts, self.order):
            encoded = pc.dictionary_encode(grams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            # Tree lookups are much faster with sorted keys than with random access.
            sorted_idx = np.argsort(distinct)
            sorted_idx = sorted_idx[_is_text(distinct[sorted_idx])]
            indices = indices.astype(np.intp)
            gram_bits = np.zeros(len(distinct))
            for column, tree in enumerate(self.trees.values()):
                gram_bits[sorted_idx] = tree.code_lengths(distinct[sorted_idx])
                bits[rows, column] += np.add.reduceat(gram_bits[indices], starts)
        return bits


def train_languages(
    labelled: DataFrame,
    *,
    order: int = 4,
    training_bytes: int = 16 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit one tree per language from `(text, lang)` rows, with contexts of up to `order` bytes.

    Training uses a seeded sample of complete, deduplicated texts. `training_bytes` limits the
    sample, and therefore the size of the model serialized with each task. The budget is split
    evenly across languages, and each gets at least one text. Rows without a language or a text
    are ignored; empty input gives a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    sample = _sample_training_texts(labelled, training_bytes, seed)
    counts = map_batches(sample, partial(_count_grams, order), _COUNTS_SCHEMA).toArrow()
    trees = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` based on the full `text`, without a shuffle.

    `score` is the language's posterior probability under a uniform prior; ties are broken by
    language name. Text that is null or has no letters gets `und` with score 0, as does all text
    if the model has no languages. Existing columns with these three names are replaced.
    """

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        return _predict_languages(model, texts)

    prediction = identify(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return documents.withColumns(
        {name: prediction[name] for name in identify.returnType.names}
    )


def _sample_training_texts(
    labelled: DataFrame, training_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct texts up to each language's byte budget, keeping at least one per language.

    Each language is first downsampled to about twice its budget to keep window partitions small.
    """
    texts = (
        labelled.select("lang", "text")
        .filter(F.col("lang").isNotNull() & (F.col("text") != ""))
        .withColumns(
            {"size": F.octet_length("text"), "draw": uniform_draw(seed, "text")}
        )
    )
    languages = materialize_with_stats(
        texts.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("first_draw")
        )
    )
    lang_budget = training_bytes / max(languages.rows, 1)
    candidates = (
        lookup_join(texts, languages, "lang")
        .filter(
            F.col("draw") <= F.greatest(2 * lang_budget / F.col("total"), "first_draw")
        )
        .select("lang", "text", "size", "draw")
        .distinct()
    )
    window = Window.partitionBy("lang").orderBy(F.col("size") > lang_budget, "draw")
    is_selected = (F.sum("size").over(window) <= lang_budget) | (
        F.row_number().over(window) == 1
    )
    return (
        candidates.withColumn("fits", is_selected).filter("fits").select("lang", "text")
    )


def _count_grams(order: int, batches: Batches) -> Batches:
    for (lang,), chunks in iter_sorted_groups(batches, ["lang"]):
        for _, _, grams in (
            window for chunk in chunks for window in _gram_windows(chunk["text"], order)
        ):
            distinct, counts = np.unique(grams[_is_text(grams)], return_counts=True)
            yield pa.record_batch(
                [pa.repeat(lang, len(distinct)), distinct, counts], _COUNTS_SCHEMA
            )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    labels = np.array([*model.trees, UNDETERMINED], object)
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    is_unknown = (sizes == 0) | (not model.trees)
    min_bits = bits.min(axis=1)
    return pa.StructArray.from_arrays(
        [
            pa.array(
                labels[np.where(is_unknown, -1, bits.argmin(axis=1))], pa.string()
            ),
            np.where(is_unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
            pa.array(min_bits / np.maximum(sizes, 1), mask=is_unknown),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


def _gram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded-size windows that may split a text.

    Each item holds the rows the window spans, their start offsets within it, and the n-grams.
    """
    for block in iter_text_blocks(texts, 4 * _WINDOW_BYTES):
        data, offsets = concat_text_bytes(
            texts[block], before=bytes([_START_SYMBOL]) * 8
        )
        lanes = np.ndarray(len(data) - 7, ">i8", data, strides=1)
        for start in range(0, len(lanes), _WINDOW_BYTES):
            grams = _last_bytes(lanes[start : start + _WINDOW_BYTES], order + 1)
            first, last = (
                np.searchsorted(offsets, [start, start + len(grams) - 1], "right") - 1
            )
            rows = slice(block.start + first, block.start + last + 1)
            yield rows, np.maximum(offsets[first : last + 1] - start, 0), grams


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _is_text(grams: np.ndarray) -> np.ndarray:
    return _last_bytes(grams, 1) != _START_SYMBOL
