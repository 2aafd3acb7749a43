"""Perplexity-based quality filtering using a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.frames import null_safe_key, unnest_columns, nest_columns
from tallymill.llm.kneser_ney import train_ngram_model
from tallymill.llm.perplexity import compute_perplexity
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.workspace import Workspace

_STEPS_PER_NAT = 100


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.99,
    margin: float = 1.5,
) -> DataFrame:
    """Score each document and return `(doc_id, lang, checksum, words, perplexity, threshold, keep)`.

    `trusted` holds the `doc_id` of known high-quality documents, which are split in half by text
    hash (`checksum`). One half trains a single Kneser-Ney model of the given `order`. The held-out
    half calibrates a threshold per `lang`: its perplexity `quantile` multiplied by `margin`.
    Documents above the threshold are rejected, so the rejection rate depends on corpus quality
    instead of being fixed in advance.

    A language with no held-out documents falls back to the quantile over all its documents; null
    is treated as its own language. Texts that are null or have no words get a null perplexity and
    are rejected. If `trusted` is empty, all other texts are kept. Duplicate rows get equal results.
    """
    texts = documents.select(
        "doc_id", "lang", "text", F.xxhash64("text").alias("checksum")
    )
    trusted = materialize_with_stats(
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    is_training = F.col("checksum") >= 0
    with Workspace(documents.sparkSession, "quality") as workspace:
        training_docs = lookup_join(
            texts.filter(is_training), trusted, "doc_id", "left_semi"
        )
        scored = compute_perplexity(
            texts, train_ngram_model(training_docs, workspace.new_path(), order=order)
        )
    scored = scored.withColumn("key", null_safe_key("lang"))
    with_trusted_flag = lookup_join(scored, trusted, "doc_id", "left")
    thresholds = _compute_language_quantiles(
        with_trusted_flag, F.col("trusted") & ~is_training, quantile
    ).select("key", (F.col("quantile") * margin).alias("threshold"))
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return (
        lookup_join(scored, thresholds, "key", "left")
        .drop("key")
        .withColumn("keep", keep)
    )


def drop_rejected(documents: DataFrame, classified: DataFrame) -> DataFrame:
    """Drop the documents rejected by `classify_quality`, leaving other rows unchanged."""
    join_keys = {"id": null_safe_key("doc_id"), "checksum": F.xxhash64("text")}
    rejected = classified.filter(~F.col("keep")).select(
        join_keys["id"].alias("id"), "checksum"
    )
    return unnest_columns(
        nest_columns(documents, **join_keys).join(
            rejected.distinct(), list(join_keys), "left_anti"
        )
    )


def _compute_language_quantiles(
    scored: DataFrame, is_calibration: Column, quantile: float
) -> DataFrame:
    """Compute each language's perplexity quantile over its calibration rows, or all rows if none.

    Values are rounded up by at most 1% to reduce cardinality and keep shuffled histograms small.
    """
    bucket = F.ceil(F.log("perplexity") * _STEPS_PER_NAT)
    bucketed = scored.select(
        "key", F.when(is_calibration, bucket).alias("own"), bucket.alias("any")
    )
    calibration_quantile, fallback_quantile = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {name})")
        for name in ("own", "any")
    )
    perplexity_quantile = F.exp(
        F.coalesce(calibration_quantile, fallback_quantile) / _STEPS_PER_NAT
    )
    return bucketed.groupBy("key").agg(perplexity_quantile.alias("quantile"))
