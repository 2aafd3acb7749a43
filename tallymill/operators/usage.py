"""Usage reports on typed traffic records.

Each report aggregates before shuffling and applies per-phone windows only to daily or other
totals, so even a subscriber with a third of all records causes no skew.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_or_zero
from tallymill.functions.times import to_day, truncate_to_month
from tallymill.functions.traffic import flow_sums, record_volume
from tallymill.operators.logs import with_total_flow
from tallymill.plans.ordering import top_k


def filter_attributed_records(records: DataFrame) -> DataFrame:
    """Return the records with a non-null phone and event time."""
    return records.filter(F.col("phone").isNotNull() & F.col("event_time").isNotNull())


def daily_volumes(records: DataFrame) -> DataFrame:
    """Sum traffic by phone and event date as `(phone, day, volume)`."""
    return (
        filter_attributed_records(records)
        .groupBy("phone", to_day("event_time").alias("day"))
        .agg(F.sum(record_volume()).alias("volume"))
    )


def daily_usage(records: DataFrame) -> DataFrame:
    """Return `daily_volumes` with rolling seven-day and month-to-date totals."""
    epoch_day = F.unix_date("day")
    week_window = Window.partitionBy("phone").orderBy(epoch_day).rangeBetween(-6, 0)
    month_window = Window.partitionBy("phone", truncate_to_month("day")).orderBy("day")
    volume_sum = F.sum("volume")
    return daily_volumes(records).withColumns(
        {
            "week_volume": volume_sum.over(week_window),
            "month_volume": volume_sum.over(month_window),
        }
    )


def usage_spikes(
    records: DataFrame, factor: float = 10, min_days: int = 7
) -> DataFrame:
    """Return the days on which a phone's volume exceeded `factor` times its daily median."""
    phone_window = Window.partitionBy("phone")
    median = F.col("median_volume")
    return (
        daily_volumes(records)
        .withColumn("median_volume", F.median("volume").over(phone_window))
        .withColumn("active_days", F.count("*").over(phone_window))
        .filter(F.col("active_days") >= min_days)
        .filter((median > 0) & (F.col("volume") > factor * median))
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("record_count"),
        F.count_distinct("phone").alias("phone_count"),
        *flow_sums(),
    ]


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Aggregate traffic and distinct phones at each `level`: day and cell, day, cell, overall."""
    by_day = F.grouping("day") == 0
    by_cell = F.grouping("cell") == 0
    level = (
        F.when(by_day & by_cell, "day_cell").when(by_day, "day").when(by_cell, "cell")
    )
    totals = (
        records.withColumn("day", to_day("event_time"))
        .cube("day", "cell")
        .agg(level.otherwise("all").alias("level"), *_activity_aggregates())
    )
    return with_total_flow(totals.select("level", *totals.drop("level").columns))


def host_report(records: DataFrame) -> DataFrame:
    """Aggregate traffic, distinct phones and the request error rate per lower-cased host."""
    error_rate = F.try_divide(F.count_if(F.col("status") >= 400), F.count("status"))
    return records.groupBy(F.lower("host").alias("host")).agg(
        *_activity_aggregates(), error_rate.alias("error_share")
    )


def top_hosts(records: DataFrame, k: int = 3) -> DataFrame:
    """Return each phone's top `k` hosts by volume, with their shares of its total traffic."""
    volumes = (
        records.filter(F.col("phone").isNotNull())
        .groupBy("phone", F.lower("host").alias("host"))
        .agg(F.sum(record_volume()).alias("volume"))
    )
    phone_totals = volumes.groupBy("phone").agg(F.sum("volume").alias("whole"))
    # Rank null hosts last instead of filtering first, so both sides of the join share one scan.
    is_null_host = F.col("host").isNull()
    ranked = top_k(
        volumes, ["phone"], [is_null_host, F.desc("volume"), "host"], k
    ).filter(~is_null_host)
    share = F.when(F.col("whole") > 0, F.col("volume") / F.col("whole"))
    return ranked.join(phone_totals, "phone").select(
        "phone", "place", "host", "volume", share.alias("share")
    )


def monthly_change(monthly_totals: DataFrame) -> DataFrame:
    """Compute month-over-month changes from `(phone, month_start, up_flow, down_flow)` rows.

    Each row is emitted for both its own month and the next month present in the data, so a single
    aggregation replaces an outer join. Only the list of months is collected to the driver.
    """
    months = sorted(
        row[0] for row in monthly_totals.select("month_start").distinct().collect()
    )
    month = F.col("month_start")
    next_month_map = F.create_map(
        *(F.lit(value) for pair in pairwise(months) for value in pair)
    )
    next_month_map = next_month_map.cast("map<date, date>")
    total = F.col("up_flow") + F.col("down_flow")
    null_total = F.lit(None).cast("long")
    stacked = F.stack(
        F.lit(2),
        month,
        total,
        null_total,
        F.try_element_at(next_month_map, month),
        null_total,
        total,
    )
    current, previous = F.sum("now"), F.sum("before")
    movement = (
        F.when(previous.isNull(), "new")
        .when(current.isNull(), "gone")
        .otherwise("stayed")
    )
    return (
        monthly_totals.select("phone", stacked.alias("month_start", "now", "before"))
        .filter(month.isin(months[1:]))
        .groupBy("month_start", "phone")
        .agg(
            current.alias("total_flow"),
            previous.alias("previous_total"),
            (sum_or_zero("now") - sum_or_zero("before")).alias("difference"),
            movement.alias("movement"),
        )
    )
