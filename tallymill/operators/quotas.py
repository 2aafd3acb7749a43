"""Detect when a subscriber's traffic reaches a quota limit within a calendar month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import truncate_to_month, period_number
from tallymill.functions.traffic import billable_volume
from tallymill.plans.joins import lookup_join

ACCOUNT_KEYS = ["phone", "month_start"]


def metered_usage(records_df: DataFrame) -> DataFrame:
    """Return `(phone, month_start, received_at, volume)` for each record with a non-null phone."""
    return records_df.filter(F.col("phone").isNotNull()).select(
        "phone",
        truncate_to_month("received_at").alias("month_start"),
        "received_at",
        billable_volume().alias("volume"),
    )


def account_totals(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*ACCOUNT_KEYS).agg(F.sum("volume").alias("volume"))


def limits_reached(
    usage: DataFrame, prior_totals_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return `(phone, month_start, limit_bytes, reached_at)` for each limit that `usage` reaches.

    `prior_totals_df` holds each account's volume before `usage`. Per-minute running totals
    identify the minute in which a limit is reached, so only that minute's records are sorted.
    """
    usage = usage.withColumn(
        "minute", period_number("received_at", timedelta(minutes=1))
    )
    volume = F.col("volume")
    prior_volume = F.col("before")
    limit = F.col("limit_bytes")
    running_total = F.sum(volume).over(
        Window.partitionBy(*ACCOUNT_KEYS).orderBy("minute")
    )
    crossings_df = (
        usage.groupBy(*ACCOUNT_KEYS, "minute")
        .agg(F.sum(volume).alias("volume"))
        .withColumn("before", running_total - volume)
        .join(prior_totals_df, ACCOUNT_KEYS, "left")
        .withColumn("before", prior_volume + F.coalesce("opening", F.lit(0)))
        .withColumn(
            "limit_bytes", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .filter((prior_volume < limit) & (limit <= prior_volume + volume))
        .select(*ACCOUNT_KEYS, "minute", "limit_bytes", "before")
    )
    minute_window = Window.partitionBy(*ACCOUNT_KEYS, "limit_bytes").orderBy(
        "received_at"
    )
    return (
        lookup_join(usage, crossings_df, [*ACCOUNT_KEYS, "minute"])
        .groupBy(*ACCOUNT_KEYS, "limit_bytes", "before", "received_at")
        .agg(F.sum(volume).alias("volume"))
        .withColumn("total", prior_volume + F.sum(volume).over(minute_window))
        .filter(F.col("total") >= limit)
        .groupBy(*ACCOUNT_KEYS, "limit_bytes")
        .agg(F.min("received_at").alias("reached_at"))
    )
