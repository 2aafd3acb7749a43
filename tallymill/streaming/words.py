"""Streaming jobs for word frequencies, index updates and daily trending words."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.filesystem import PathLike
from tallymill.functions.text import Tokenizer
from tallymill.functions.times import to_day
from tallymill.incremental.index import PUT, merge_changes
from tallymill.incremental.store import Store, Table
from tallymill.operators.keywords import trending_words
from tallymill.operators.words import count_words
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize, materialize_with_stats
from tallymill.streaming.runner import start_stream


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("count").columns).agg(F.sum("count").alias("count"))


FREQUENCIES = Table("frequencies", "word string, count bigint", fold=_sum_counts)
COUNTED_UPLOADS = Table("counted_uploads", "change_id bigint")
DAILY_COUNTS = Table(
    "daily_counts", "day date, word string, count bigint", fold=_sum_counts
)


def start_word_frequency(
    lines: DataFrame,
    root: PathLike,
    stop_words: DataFrame | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain word frequencies for a stream of `text`. The stored table is the only state."""

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        store.upsert(FREQUENCIES, count_words(batch_df, Tokenizer.PUNCT, stop_words))

    return start_stream(lines, root, process_batch, every)


def read_word_frequency(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(FREQUENCIES)


def start_index_updates(
    changes: DataFrame,
    root: PathLike,
    stop_words: DataFrame | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of uploads and deletions, in any order, to an `incremental.index` store."""

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        merge_changes(store, batch_df, stop_words)

    return start_stream(changes, root, process_batch, every)


def start_trending_words(
    changes: DataFrame,
    root: PathLike,
    stop_words: DataFrame | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily word counts for `read_trending_words`, counting each upload exactly once.

    Uploads may be duplicated or arrive arbitrarily late. Each batch appends only its own counts.
    """

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        uploads = _claim_new_uploads(store, batch_df)
        store.upsert(
            DAILY_COUNTS, count_words(uploads, Tokenizer.ALPHA, stop_words, by=["day"])
        )

    return start_stream(
        changes.filter(F.col("action") == PUT), root, process_batch, every
    )


def _claim_new_uploads(store: Store, uploads: DataFrame) -> DataFrame:
    """Return new, deduplicated uploads as `(day, text)` and stage their IDs for the next commit.

    Streaming `dropDuplicates` would shuffle every copy of an upload, with its text, to one task.
    """
    change_id = F.col("change_id")
    incoming = materialize_with_stats(
        uploads.select(change_id).distinct(), lowest=F.min(change_id)
    )
    processed_ids = store.read(COUNTED_UPLOADS).filter(
        change_id >= incoming.totals.lowest
    )
    duplicate_ids = lookup_join(processed_ids, incoming, "change_id", "left_semi")
    new_ids = materialize(incoming.frame.join(duplicate_ids, "change_id", "left_anti"))
    store.append(COUNTED_UPLOADS, new_ids)
    store.compact(COUNTED_UPLOADS, lambda ids: ids.orderBy(change_id))
    return (
        lookup_join(uploads, incoming.narrowed_to(new_ids), "change_id", "left_semi")
        .dropDuplicates(["change_id"])
        .select(to_day("changed_at").alias("day"), F.col("content").alias("text"))
    )


def read_trending_words(
    spark: SparkSession, root: PathLike, per_day: int = 10, since: date | None = None
) -> DataFrame:
    """Return the top words by day-over-day increase. `since` prunes older days from the scan."""
    counts = Store(spark, root).read(DAILY_COUNTS)
    if since is None:
        return trending_words(counts, per_day)
    recent_counts = counts.filter(F.col("day") >= since - timedelta(1))
    return trending_words(recent_counts, per_day).filter(F.col("day") >= since)
