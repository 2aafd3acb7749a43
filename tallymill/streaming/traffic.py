"""Streaming traffic aggregation and sessionization.

Lateness is based on each record's `event_time` and `received_at`. A watermark would depend on
batch boundaries, and a single clock running ahead would mark all other records as late.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.filesystem import PathLike
from tallymill.functions.times import to_interval, period_start
from tallymill.functions.traffic import flow_sums, record_volume
from tallymill.incremental.store import Store, Table
from tallymill.operators.logs import (
    STANDARD_LAYOUT,
    LogLayout,
    parse_flows,
    with_total_flow,
)
from tallymill.operators.sessions import SESSION_GAP, merge_spans, sessionize
from tallymill.operators.validation import filter_invalid_rows, filter_valid_rows
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.runner import AppendOnlyTable, start_stream

MAX_DELAY = timedelta(hours=2)
_GAP_SETTING = "session_gap_seconds"


def _aggregate_by_phone(rows: DataFrame) -> DataFrame:
    return rows.groupBy("phone").agg(
        F.sum("line_count").alias("line_count"), *flow_sums()
    )


def _aggregate_by_hour_and_cell(rows: DataFrame) -> DataFrame:
    agg_exprs = F.sum("record_count").alias("record_count"), *flow_sums()
    return rows.groupBy("hour_start", "cell").agg(*agg_exprs)


SUMMARY = Table(
    "summary",
    "phone string, line_count bigint, up_flow bigint, down_flow bigint",
    fold=_aggregate_by_phone,
)
HOURLY = Table(
    "hourly",
    "hour_start timestamp_ntz, cell string, record_count bigint, up_flow bigint, down_flow bigint",
    fold=_aggregate_by_hour_and_cell,
)
SESSIONS = Table(
    "sessions",
    "phone string, session_start timestamp_ntz, session_end timestamp_ntz, record_count bigint, "
    "up_flow bigint, down_flow bigint",
)
BAD_LINES = AppendOnlyTable("bad_lines", "log_file string, line string, reason string")
LATE_RECORDS = AppendOnlyTable("late_records", SCHEMAS["flow_records"])


def start_flow_summary(
    lines: DataFrame,
    root: PathLike,
    layout: LogLayout = STANDARD_LAYOUT,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a `(log_file, line)` stream by phone, writing invalid lines to `BAD_LINES`."""

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_flows(batch_df, layout)
        BAD_LINES.add(
            store,
            batch_id,
            filter_invalid_rows(parsed).select("log_file", "line", "reason"),
        )
        valid_flows = filter_valid_rows(parsed, lenient=True).withColumn(
            "line_count", F.lit(1)
        )
        store.upsert(SUMMARY, _aggregate_by_phone(valid_flows))

    return start_stream(lines, root, process_batch, every)


def read_flow_summary(spark: SparkSession, root: PathLike) -> DataFrame:
    return with_total_flow(Store(spark, root).read(SUMMARY))


def _is_on_time(max_delay: timedelta) -> Column:
    """Check that `received_at` is at most `max_delay` after `event_time`; nulls yield False."""
    deadline = F.col("event_time") + to_interval(max_delay)
    return F.coalesce(F.col("received_at") <= deadline, F.lit(False))


def start_hourly_traffic(
    records: DataFrame,
    root: PathLike,
    *,
    max_delay: timedelta = MAX_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate on-time records by cell and event-time hour; write the rest to `LATE_RECORDS`."""

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = _is_on_time(max_delay)
        LATE_RECORDS.add(store, batch_id, batch_df.filter(~is_on_time))
        hour = period_start("event_time", timedelta(hours=1))
        on_time_df = batch_df.filter(is_on_time).withColumns(
            {"hour_start": hour, "record_count": F.lit(1)}
        )
        store.upsert(HOURLY, _aggregate_by_hour_and_cell(on_time_df))

    return start_stream(records, root, process_batch, every)


def read_hourly_traffic(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(HOURLY)


def start_sessions(
    records: DataFrame,
    root: PathLike,
    *,
    gap: timedelta = SESSION_GAP,
    max_delay: timedelta = MAX_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain open and closed sessions, merging two when a delayed record bridges their gap.

    Each batch appends only its own sessions. Merging is associative, so it is deferred to
    read time and periodic compaction.
    """

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        store.state.settings[_GAP_SETTING] = gap.total_seconds()
        store.upsert(
            _sessions_table(store),
            sessionize(batch_df.filter(_is_on_time(max_delay)), gap),
        )

    return start_stream(records, root, process_batch, every)


def read_sessions(spark: SparkSession, root: PathLike) -> DataFrame:
    store = Store(spark, root)
    sessions = store.read(_sessions_table(store))
    return sessions.withColumn("volume", record_volume()).drop("up_flow", "down_flow")


def _sessions_table(store: Store) -> Table:
    gap = timedelta(seconds=store.state.settings.get(_GAP_SETTING, 0))
    return replace(SESSIONS, fold=partial(merge_spans, gap=gap))
