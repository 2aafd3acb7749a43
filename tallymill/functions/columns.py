"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, even if several filters use the result.

    Catalyst inlines a projected expression into each pushed-down predicate, but a generator
    blocks that pushdown. Use at most once per `select`.
    """
    return F.explode(F.array(expression))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a group's values, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def rounded_sort_key(score: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that ties scores that are equal when rounded to `decimals` places.

    This keeps rankings stable even though floating-point sums depend on row order.
    """
    return F.rint(as_column(score) * 10.0**decimals)


def concat_in_order(
    text: ColumnOrName, *order_by: ColumnOrName, separator: str = ""
) -> Column:
    """Concatenate a group's strings by ascending `order_by`. Callers must bound the group size."""
    parts = F.collect_list(F.struct(*order_by, as_column(text).alias("piece")))
    return F.array_join(F.sort_array(parts)["piece"], separator)
