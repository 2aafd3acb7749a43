"""Daily totals per subscriber, with support for late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.times import to_day
from tallymill.functions.traffic import flow_sums
from tallymill.incremental.store import Store, Table, collect_distinct_days
from tallymill.plans.lineage import materialize
from tallymill.sources.tables import SCHEMAS

TOTALS = Table(
    "daily_totals",
    "day date, phone string, record_count bigint, up_flow bigint, down_flow bigint, "
    "last_received timestamp_ntz",
    day_column="day",
)
QUARANTINE = Table("timeless_records", SCHEMAS["flow_records"])


def add_records(records: DataFrame, root: PathLike, load_id: str) -> None:
    """Merge traffic records into the totals, rewriting only the affected event-date partitions.

    Records with a null event time are quarantined. No-op if `load_id` was already processed.
    """
    store = Store(records.sparkSession, root)
    if not store.claim_load(TOTALS, load_id):
        return
    has_event_time = F.col("event_time").isNotNull()
    derived_cols = {
        "day": to_day("event_time"),
        "record_count": F.lit(1),
        "last_received": F.col("received_at"),
    }
    new_totals = materialize(
        _aggregate_by_day_and_phone(
            records.filter(has_event_time).withColumns(derived_cols)
        )
    )
    days = collect_distinct_days(new_totals)
    store.replace(
        TOTALS,
        _aggregate_by_day_and_phone(store.read(TOTALS, days).unionByName(new_totals)),
        days,
    )
    store.append(QUARANTINE, records.filter(~has_event_time))
    store.commit()


def _aggregate_by_day_and_phone(df: DataFrame) -> DataFrame:
    return df.groupBy("day", "phone").agg(
        F.sum("record_count").alias("record_count"),
        *flow_sums(),
        F.max("last_received").alias("last_received"),
    )


def read_totals(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(TOTALS)


def read_quarantine(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(QUARANTINE)
