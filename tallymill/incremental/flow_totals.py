"""Lifetime traffic totals per subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.traffic import flow_sums
from tallymill.incremental.log_files import claim_new_lines
from tallymill.incremental.store import Store, Table
from tallymill.operators.logs import (
    STANDARD_LAYOUT,
    LogLayout,
    parse_flows,
    with_total_flow,
)
from tallymill.operators.validation import filter_valid_rows


def _aggregate_by_phone(rows: DataFrame) -> DataFrame:
    source_flags = (
        F.bool_or(column).alias(column) for column in ("in_archive", "in_logs")
    )
    return rows.groupBy("phone").agg(*flow_sums(), *source_flags)


TOTALS = Table(
    "totals",
    "phone string, up_flow bigint, down_flow bigint, in_archive boolean, in_logs boolean",
    fold=_aggregate_by_phone,
)


def add_archive(archive: DataFrame, root: PathLike) -> None:
    """Seed the totals from archived `(phone, up_flow, down_flow)` rows. No-op if already seeded."""
    store = Store(archive.sparkSession, root)
    if store.claim_load(TOTALS, "archive"):
        _upsert_totals(store, archive, from_archive=True)
        store.commit()


def add_logs(
    lines: DataFrame, root: PathLike, layout: LogLayout = STANDARD_LAYOUT
) -> None:
    """Add valid `(log_file, line)` rows from unprocessed files to the totals."""
    store = Store(lines.sparkSession, root)
    new_lines = claim_new_lines(store, TOTALS, lines)
    if new_lines is not None:
        _upsert_totals(
            store,
            filter_valid_rows(parse_flows(new_lines, layout), lenient=True),
            from_archive=False,
        )
        store.commit()


def _upsert_totals(store: Store, flows: DataFrame, *, from_archive: bool) -> None:
    source_flags = {
        "in_archive": F.lit(from_archive),
        "in_logs": F.lit(not from_archive),
    }
    store.upsert(TOTALS, _aggregate_by_phone(flows.withColumns(source_flags)))


def read_totals(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read the totals, with `outcome` showing how the logs changed each phone's archived totals."""
    outcome = (
        F.when(~F.col("in_archive"), "inserted")
        .when(F.col("in_logs"), "updated")
        .otherwise("unchanged")
    )
    return with_total_flow(Store(spark, root).read(TOTALS)).select(
        "phone", "up_flow", "down_flow", "total_flow", outcome.alias("outcome")
    )
