"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`unix_micros`, `date_trunc` and `timestamp_millis` all convert through the session time zone,
which shifts timestamps that fall in a DST gap. Intervals from a TIMESTAMP_NTZ epoch avoid this.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, floor_div

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> Column:
    return F.expr(_MICROSECOND) * duration_to_micros(duration)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains `timestamp`."""
    return floor_div(to_micros(timestamp), duration_to_micros(duration))


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    return from_micros(
        period_number(timestamp, duration) * duration_to_micros(duration)
    )


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")
