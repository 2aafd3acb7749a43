"""Column expressions for recorded and billable traffic volume."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, sum_or_zero


def record_volume() -> Column:
    """Return upload plus download bytes, treating nulls as 0 and including negative values."""
    return F.coalesce("up_flow", F.lit(0)) + F.coalesce("down_flow", F.lit(0))


def billable_bytes(flow: ColumnOrName) -> Column:
    """Replace null and negative byte counts with 0."""
    return F.greatest(flow, F.lit(0))


def billable_volume() -> Column:
    """Add upload and download bytes, each clamped at 0 so that running totals never decrease."""
    return billable_bytes("up_flow") + billable_bytes("down_flow")


def flow_sums() -> list[Column]:
    """Return sum aggregates for `up_flow` and `down_flow`, treating nulls as 0."""
    return [sum_or_zero(column).alias(column) for column in ("up_flow", "down_flow")]
