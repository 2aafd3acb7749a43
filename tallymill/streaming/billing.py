"""Billing jobs on a stream of traffic records that arrive in `received_at` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.filesystem import PathLike
from tallymill.incremental.store import Store, Table
from tallymill.operators.quotas import (
    ACCOUNT_KEYS,
    account_totals,
    limits_reached,
    metered_usage,
)
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.streaming.runner import AppendOnlyTable, start_stream

QUOTA_LIMITS = (1_000_000, 100_000_000, 1_000_000_000)

FIRST_DELIVERIES = AppendOnlyTable(
    "first_deliveries",
    "record_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, phone string, "
    "up_flow bigint, down_flow bigint",
)
QUOTA_ALERTS = AppendOnlyTable(
    "quota_alerts",
    "phone string, month_start date, limit_bytes bigint, reached_at timestamp_ntz",
)
MONTHLY_VOLUMES = Table(
    "monthly_volumes",
    "phone string, month_start date, volume bigint",
    fold=account_totals,
)


def start_first_deliveries(
    records: DataFrame, root: PathLike, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by `record_id`, appending each record's earliest delivery to `FIRST_DELIVERIES`.

    `dropDuplicates` would keep an arbitrary delivery within a batch. An aggregation keeps the
    earliest and combines duplicates before the shuffle. A record is new if and only if it has
    appeared in just one batch. Duplicates can arrive arbitrarily late, so state is never
    evicted, but the cost of a batch depends only on its own records.
    """
    delivery = F.struct("received_at", "event_time", "phone", "up_flow", "down_flow")
    new_records = (
        records.withColumn("batch_time", F.current_timestamp())
        .groupBy("record_id")
        .agg(
            F.min_by(delivery, "received_at").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("record_id", "first.*")
    )

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        FIRST_DELIVERIES.add(store, batch_id, batch_df)

    return start_stream(new_records, root, process_batch, every, stateful=True)


def start_quota_alerts(
    records: DataFrame,
    root: PathLike,
    limits: Sequence[int] = QUOTA_LIMITS,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `QUOTA_ALERTS` in the batch where a phone's monthly usage reaches a limit."""

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        usage = metered_usage(batch_df)
        delta = materialize_with_stats(
            account_totals(usage), first_month=F.min("month_start")
        )
        if not delta.rows:
            return
        stored = store.read(MONTHLY_VOLUMES).filter(
            F.col("month_start") >= delta.totals.first_month
        )
        active_accounts = lookup_join(stored, delta, ACCOUNT_KEYS, "left_semi")
        opening_volumes = active_accounts.withColumnRenamed("volume", "opening")
        QUOTA_ALERTS.add(
            store, batch_id, limits_reached(usage, opening_volumes, limits)
        )
        store.upsert(MONTHLY_VOLUMES, delta.frame)

    return start_stream(records, root, process_batch, every)
