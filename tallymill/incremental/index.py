"""A persistent index updated incrementally as files are uploaded, replaced and deleted.

Term counts are stored per file and tagged with their change ID. A second table tracks each file's
latest change, including deletes. Each change therefore writes only its own rows; superseded rows
are filtered out on read and dropped when their folder is compacted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.text import Tokenizer
from tallymill.incremental.store import Store, Table
from tallymill.operators.words import count_words
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize
from tallymill.sources.tables import SCHEMAS

FILE_KEY = ["folder", "doc"]
PUT, DELETE = "put", "delete"


def _get_latest_per_file(changes: DataFrame) -> DataFrame:
    """Return each file's latest change by `changed_at`, breaking ties by highest `change_id`."""
    payload = F.struct(*changes.drop(*FILE_KEY).columns)
    latest = F.max_by(payload, F.struct("changed_at", "change_id")).alias("latest")
    return changes.groupBy(*FILE_KEY).agg(latest).select(*FILE_KEY, "latest.*")


# `change_id` is null for files from the initial load.
TERMS = Table(
    "terms", "word string, folder string, doc string, count bigint, change_id bigint"
)
LATEST_CHANGES = Table(
    "decisions",
    "folder string, doc string, changed_at timestamp_ntz, change_id bigint",
    fold=_get_latest_per_file,
)
QUARANTINE = Table(
    "set_aside", SCHEMAS["corpus_changes"], fold=lambda df: df.distinct()
)


def initialize_index(
    lines: DataFrame, root: PathLike, stop_words: DataFrame | None = None
) -> None:
    """Build the initial index from `(folder, doc, text)` rows. No-op if already initialized."""
    store = Store(lines.sparkSession, root)
    if store.claim_load(TERMS, "corpus"):
        counts = count_words(lines, Tokenizer.ALPHA, stop_words, by=FILE_KEY)
        store.append(TERMS, counts.withColumn("change_id", F.lit(None)))
        store.commit()


def apply_changes(
    changes: DataFrame, root: PathLike, stop_words: DataFrame | None = None
) -> None:
    """Apply possibly duplicate or out-of-order changes, without tokenizing superseded puts."""
    store = Store(changes.sparkSession, root)
    merge_changes(store, changes, stop_words)
    store.commit()


def merge_changes(
    store: Store, changes: DataFrame, stop_words: DataFrame | None
) -> None:
    """Merge changes into the store like `apply_changes`, but without committing."""
    is_valid_action = F.coalesce(F.col("action").isin(PUT, DELETE), F.lit(False))
    store.upsert(QUARANTINE, changes.filter(~is_valid_action).distinct())

    latest = materialize(_get_latest_per_file(changes.filter(is_valid_action)))
    version = F.struct("changed_at", "change_id")
    existing = lookup_join(
        store.read(LATEST_CHANGES), latest.select(FILE_KEY), FILE_KEY, "left_semi"
    )
    updates = latest.join(
        existing.select(*FILE_KEY, version.alias("decided")), FILE_KEY, "left"
    ).filter(F.col("decided").isNull() | (version > F.col("decided")))
    uploads = updates.filter(F.col("action") == PUT).withColumnRenamed(
        "content", "text"
    )
    store.append(
        TERMS,
        count_words(uploads, Tokenizer.ALPHA, stop_words, by=[*FILE_KEY, "change_id"]),
    )
    store.upsert(LATEST_CHANGES, updates.select(*FILE_KEY, "changed_at", "change_id"))
    store.compact(TERMS, partial(_filter_current_terms, store))


def _filter_current_terms(store: Store, terms: DataFrame) -> DataFrame:
    latest = store.read(LATEST_CHANGES).select(
        *FILE_KEY, F.col("change_id").alias("deciding_id")
    )
    is_current = F.col("change_id").eqNullSafe(F.col("deciding_id"))
    return (
        lookup_join(terms, latest, FILE_KEY, "left")
        .filter(is_current)
        .select(terms.columns)
    )


def read_file_counts(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read the current term counts per file as `(word, folder, doc, count, change_id)`."""
    store = Store(spark, root)
    return _filter_current_terms(store, store.read(TERMS))


def read_term_counts(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read the term counts aggregated by document name as `(word, doc, count)`."""
    return (
        read_file_counts(spark, root)
        .groupBy("word", "doc")
        .agg(F.sum("count").alias("count"))
    )


def read_quarantine(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read the changes quarantined because their action was neither put nor delete."""
    return Store(spark, root).read(QUARANTINE)
