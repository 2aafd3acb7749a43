"""Strict integer parsing and overflow-checked addition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, sum_or_zero

SIGNED_INTEGER = "[+-]?[0-9]+"


def parse_long(text: ColumnOrName, pattern: str = SIGNED_INTEGER) -> Column:
    """Parse `text` as a 64-bit integer if it fully matches `pattern`; return null on failure.

    A plain cast would also accept padded values such as `' 12 '`.
    """
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("long"))


def checked_sum(column: ColumnOrName) -> Column:
    """Sum a group's values with nulls as 0, raising on 64-bit overflow even with ANSI mode off.

    Only the final sum must fit, so the result does not depend on row order.
    """
    return _raise_on_overflow(
        sum_or_zero(as_column(column).cast("decimal(38,0)")).try_cast("long")
    )


def checked_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two non-null integers, raising on 64-bit overflow even with ANSI mode off."""
    return _raise_on_overflow(F.try_add(left, right))


def _raise_on_overflow(result: Column) -> Column:
    return F.coalesce(result, F.raise_error("overflow: a sum does not fit in 64 bits"))
