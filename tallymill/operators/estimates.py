"""Approximate aggregations that use fixed memory regardless of word or phone cardinality."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import floor_div, sum_or_zero
from tallymill.functions.paths import extract_collection
from tallymill.functions.text import Tokenizer
from tallymill.functions.times import to_day
from tallymill.functions.traffic import billable_volume
from tallymill.operators.usage import filter_attributed_records
from tallymill.operators.words import merge_stop_words, tokenize
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import sketch_merge_key

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14


def vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return the exact word count and approximate distinct word count per collection.

    The row with a null collection covers the whole corpus.
    """
    lines = lines.withColumns(
        {"collection": extract_collection("folder"), "group": sketch_merge_key()}
    )
    sketches = materialize(
        tokenize(lines, Tokenizer.RAW, ["collection", "group"])
        .groupBy("collection", "group")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", HLL_BITS).alias("sketch"),
        )
    )
    metrics = [
        sum_or_zero("words").alias("word_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
    ]
    per_collection = sketches.groupBy("collection").agg(*metrics)
    return per_collection.unionByName(sketches.agg(*metrics), allowMissingColumns=True)


def frequent_words(
    lines: DataFrame, stop_words: DataFrame | None = None, min_share: float = 0.001
) -> DataFrame:
    """Return `(word, estimate, total_words)` for words with at least `min_share` of all tokens.

    Each task keeps a frequent-items sketch with an error below 10% of the threshold, so words
    below 80% of the threshold are never reported.
    """
    tokens = tokenize(
        lines.withColumn("group", sketch_merge_key()), Tokenizer.PUNCT, ["group"]
    )
    if stop_words is not None:
        tokens = lookup_join(tokens, merge_stop_words(stop_words), "word", "left_anti")
    max_results = math.ceil(1.25 / min_share)
    max_tracked = math.ceil(40 / min_share)
    return (
        tokens.groupBy("group")
        .agg(
            F.count("*").alias("words"),
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
        # Combining zero sketches fails. With a grouping key, empty input yields no rows instead.
        .groupBy(F.lit("corpus"))
        .agg(
            F.sum("words").alias("total_words"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")),
            "total_words",
        )
        .toDF("word", "estimate", "total_words")
        .filter(F.col("estimate") >= 0.9 * min_share * F.col("total_words"))
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of a corpus, stored as a table of at most `depth * width` counters.

    Counts are never underestimated. With the defaults, the probability of overestimating by more
    than 1/20,000 of all occurrences is below 0.1%. Lookups must use the same `depth` and `width`
    that the sketch was built with.
    """

    depth: int = 4
    width: int = 1 << 17

    def summarize(self, lines: DataFrame) -> DataFrame:
        """Return the non-zero `(counter, count)` rows for the alphabetic words in `lines`."""
        counters = tokenize(lines, Tokenizer.ALPHA).select(
            self._counters().alias("counter")
        )
        return counters.groupBy("counter").count()

    def look_up(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Return `(word, estimate, total_words)` per distinct `word`, using only the sketch."""
        first_row = sketch.filter(F.col("counter") < self.width)
        return (
            words.select("word", self._counters().alias("counter"))
            .join(sketch, "counter", "left")
            .groupBy("word")
            .agg(F.min(F.coalesce("count", F.lit(0))).alias("estimate"))
            .withColumn("total_words", first_row.agg(sum_or_zero("count")).scalar())
        )

    def _counters(self) -> Column:
        indices = (
            F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(self.width)) + row * self.width
            for row in range(self.depth)
        )
        return F.stack(F.lit(self.depth), *indices)


def daily_phone_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of active phones per cell and event date."""
    return (
        filter_attributed_records(records)
        .groupBy("cell", to_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("record_count"),
            # Hash first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("phone"), HLL_BITS).alias("phones"),
        )
    )


def active_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct phones per cell from `daily_phone_sketches`."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("cell", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("record_count"))).alias("record_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("phones"))).alias(
                "day_phones"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("week_phones"),
        )
        .filter(F.col("record_count").isNotNull())
    )


def heavy_subscribers(
    records: DataFrame, share_denominator: int = 500, buckets: int = 1 << 16
) -> DataFrame:
    """Find phones that account for at least 1/`share_denominator` of a day's bytes.

    Returns `(day, phone, estimate, day_volume)`. The first pass aggregates each day into a fixed
    number of hash buckets. At most `share_denominator` of them can contain a heavy hitter, and
    the second pass computes exact totals only for the phones in those buckets.
    """
    volumes = records.filter(F.col("phone").isNotNull()).select(
        to_day("received_at").alias("day"),
        F.pmod(F.xxhash64("phone"), F.lit(buckets)).alias("bucket"),
        "phone",
        billable_volume().alias("volume"),
    )
    total_volume = F.sum("volume").alias("volume")
    is_heavy_hitter = F.col("volume") > floor_div(
        F.col("day_volume") - 1, share_denominator
    )
    by_bucket = materialize(volumes.groupBy("day", "bucket").agg(total_volume))
    daily_totals = by_bucket.groupBy("day").agg(F.sum("volume").alias("day_volume"))
    heavy_buckets = by_bucket.join(daily_totals, "day").filter(
        is_heavy_hitter & (F.col("day_volume") > 0)
    )
    return (
        lookup_join(volumes, heavy_buckets.drop("volume"), ["day", "bucket"])
        .groupBy("day", "phone", "day_volume")
        .agg(total_volume)
        .filter(is_heavy_hitter)
        .select("day", "phone", F.col("volume").alias("estimate"), "day_volume")
    )


def flow_quantiles(records: DataFrame, accuracy: int = 2500) -> DataFrame:
    """Estimate daily upload and download p50, p95 and p99, with a rank error of 1/`accuracy`."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    directions = F.stack(F.lit(2), F.lit("up"), "up_flow", F.lit("down"), "down_flow")
    return (
        records.select(
            to_day("received_at").alias("day"), directions.alias("direction", "flow")
        )
        .filter(F.col("flow").isNotNull())
        .groupBy("day", "direction")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("flow", list(quantiles.values()), accuracy).alias(
                "values"
            ),
        )
        .withColumns({name: F.get("values", i) for i, name in enumerate(quantiles)})
        .drop("values")
    )
