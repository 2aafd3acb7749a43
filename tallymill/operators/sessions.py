"""Compute sessions and peak usage without sorting a subscriber's records in a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import to_interval, period_number
from tallymill.functions.traffic import flow_sums, record_volume
from tallymill.operators.usage import filter_attributed_records
from tallymill.plans.ordering import running_totals

SESSION_GAP = timedelta(minutes=30)


def activity_spans(records_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each phone's records into time buckets of length `gap`, using the session schema.

    Inactivity within a bucket cannot exceed `gap`, so sessions can be built from the aggregates.
    """
    return (
        filter_attributed_records(records_df)
        .groupBy("phone", period_number("event_time", gap).alias("period"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("record_count"),
            *flow_sums(),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each phone's spans or existing sessions that overlap or are at most `gap` apart."""
    phone_window = Window.partitionBy("phone").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        phone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.col("session_start") > prev_max_end + to_interval(gap)
        )
        .withColumn("session", F.count_if("opens").over(phone_window))
        .groupBy("phone", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("record_count").alias("record_count"),
            *flow_sums(),
        )
        .drop("session")
    )


def sessionize(records_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group records into sessions, starting a new one after inactivity longer than `gap`."""
    return merge_spans(activity_spans(records_df, gap), gap)


def peak_windows(
    records_df: DataFrame, duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find each phone's peak sliding window, as `(phone, peak_end, peak_volume, record_count)`.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead,
    each record emits a positive delta at its event time and a negative one `duration` later.
    Each phone's deltas sum to zero, so one global running total yields every window, and its
    range-partitioned sort distributes even a single phone's burst across tasks.
    """
    event_time = F.col("event_time")
    sign = F.col("sign")
    signed_events = F.stack(
        F.lit(2), event_time, F.lit(1), event_time + to_interval(duration), F.lit(-1)
    )
    deltas_df = (
        filter_attributed_records(records_df)
        .select(
            "phone",
            record_volume().alias("volume"),
            signed_events.alias("peak_end", "sign"),
        )
        .groupBy("phone", "peak_end")
        .agg(
            F.sum(sign * F.col("volume")).alias("volume_change"),
            F.sum(sign).alias("count_change"),
            F.bool_or(sign > 0).alias("has_record"),
        )
    )
    windows_df = running_totals(
        deltas_df,
        ["phone", "peak_end"],
        {"peak_volume": F.col("volume_change"), "record_count": F.col("count_change")},
    )
    window_stats = F.struct("peak_end", "peak_volume", "record_count")
    peak = F.min_by(window_stats, F.struct(-F.col("peak_volume"), "peak_end")).alias(
        "peak"
    )
    return (
        windows_df.filter("has_record")
        .groupBy("phone")
        .agg(peak)
        .select("phone", "peak.*")
    )
