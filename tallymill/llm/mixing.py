"""Mix data sources according to target weights, with a cap on the epochs per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, sum_or_zero
from tallymill.llm.frames import ROW, null_safe_key, unnest_columns, nest_columns
from tallymill.llm.hashing import WORD_PATTERN
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.plans.ordering import running_totals


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for null text.

    Each word is replaced with one byte, since `regexp_count` would materialize every word of a
    long text.
    """
    num_words = F.octet_length(F.regexp_replace(text, rf"\s*+{WORD_PATTERN}\s*+", "w"))
    return (
        F.when(as_column(text).rlike(WORD_PATTERN), num_words).otherwise(0).cast("long")
    )


def allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's `target` size, computed from `source_size` and `weight` by water-filling.

    `budget` is split by weight and defaults to the total size of the sources. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed to the others until
    none exceeds its cap. If all sources are capped, the remaining budget is left unallocated.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    materialized = materialize_with_stats(
        sources, size=sum_or_zero("source_size"), lightest=F.min(weight)
    )
    budget = materialized.totals.size if budget is None else budget
    if min(budget, max_epochs, materialized.totals.lightest or 0) < 0:
        raise ValueError("the budget, max_epochs and the weights must not be negative")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_size, uncapped_weight = materialized.frame.agg(
            sum_or_zero(F.when(is_capped, cap)), sum_or_zero(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - capped_size) / uncapped_weight) <= scale
        ):
            return materialized.frame.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def count_repeats(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: ColumnOrName | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `repeats`, the number of times each document is sampled.

    `documents` needs `doc_id` and `source`; `weights` needs `source` and `weight`; `size` defaults
    to the word count of `text`. Targets come from `allocate_budget`. Every document is sampled
    once per full epoch of its source. The fractional epoch samples documents in a seeded order and
    stops within half a document of the target. Texts are not shuffled unless there are too many
    sources to broadcast.

    A null source is treated as its own source, and a null size as 0. Sources with no weight or no
    size are not sampled. Rows with the same source, id and size get the same `repeats`. Existing
    columns with the three output names are replaced.
    """
    with_repeats = _plan_repeats(documents, weights, size, budget, max_epochs, seed)
    return unnest_columns(with_repeats, ["source_size", "target", "repeats"])


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: ColumnOrName | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `documents`, unchanged, as many times as `count_repeats` specifies."""
    with_repeats = _plan_repeats(documents, weights, size, budget, max_epochs, seed)
    return unnest_columns(
        with_repeats.select(ROW, F.explode(F.array_repeat(F.lit(0), F.col("repeats"))))
    )


def _plan_repeats(
    documents: DataFrame,
    weights: DataFrame,
    size: ColumnOrName | None,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    size = (
        word_count()
        if size is None
        else F.coalesce(as_column(size), F.lit(0)).cast("long")
    )
    nested = nest_columns(documents, key=null_safe_key("source"), size=size).withColumn(
        "draw", F.xxhash64(F.lit(seed), f"{ROW}.doc_id", "size")
    )
    draws = materialize(nested.groupBy("key", "draw").agg(F.sum("size").alias("size")))
    weights = weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = allocate_budget(
        sources.join(weights, "key", "left").fillna(0), budget, max_epochs
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("epochs", epochs.cast("int"))
    plan = sources.join(_fractional_epoch_cutoffs(draws, sources), "key", "left")
    extra_repeat = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return lookup_join(nested, plan, "key").withColumn(
        "repeats", F.col("epochs") + extra_repeat
    )


def _fractional_epoch_cutoffs(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the last `draw` included in each source's fractional epoch.

    A single distributed running total covers all sources, so a large source spans many tasks.
    """
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    limits = running_totals(sources, ["key"], {"end": F.col("source_size")}).select(
        "key", (F.col("end") - F.col("source_size") + remainder).alias("limit")
    )
    cumulative_sizes = running_totals(draws, ["key", "draw"], {"end": F.col("size")})
    return (
        lookup_join(cumulative_sizes, limits, "key")
        .filter(F.col("end") - F.col("size") / 2 < F.col("limit"))
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
