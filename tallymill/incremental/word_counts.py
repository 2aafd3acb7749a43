"""A word frequency table that combines saved counts from earlier runs with counts from new text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.incremental.store import Store, Table
from tallymill.operators.words import word_frequencies


def _aggregate_by_word(rows: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ("saved_count", "new_count"))
    return rows.groupBy("word").agg(*sums)


COUNTS = Table(
    "word_counts",
    "word string, saved_count bigint, new_count bigint",
    fold=_aggregate_by_word,
)
QUARANTINE = Table("wrapped_counts", "run_id bigint, word string, count bigint")


def add_saved_counts(saved_counts: DataFrame, root: PathLike, load_id: str) -> None:
    """Add deduplicated `(run_id, word, count)` records. No-op if `load_id` was already processed.

    Negative counts indicate 32-bit counter overflow and are quarantined.
    """
    store = Store(saved_counts.sparkSession, root)
    if not store.claim_load(COUNTS, load_id):
        return
    is_overflow = F.col("count") < 0
    valid_counts = saved_counts.filter(~is_overflow).distinct()
    count_cols = {"saved_count": F.col("count"), "new_count": F.lit(0)}
    store.upsert(COUNTS, _aggregate_by_word(valid_counts.withColumns(count_cols)))
    store.append(QUARANTINE, saved_counts.filter(is_overflow))
    store.commit()


def add_text(lines: DataFrame, root: PathLike, load_id: str) -> None:
    """Add word frequencies from new text. No-op if `load_id` was already processed."""
    store = Store(lines.sparkSession, root)
    if not store.claim_load(COUNTS, load_id):
        return
    counts = word_frequencies(lines).withColumnRenamed("count", "new_count")
    store.upsert(COUNTS, counts.withColumn("saved_count", F.lit(0)))
    store.commit()


def read_counts(spark: SparkSession, root: PathLike) -> DataFrame:
    counts = Store(spark, root).read(COUNTS)
    return counts.withColumn("count", F.col("saved_count") + F.col("new_count"))


def read_quarantine(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(QUARANTINE)
