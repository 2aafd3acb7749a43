"""Handling of malformed input lines.

Parsers never drop a line. They keep the raw text in `line` and record the validation error in
`reason`, which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXCERPT_CHARS = 200


def filter_valid_rows(parsed: DataFrame, *, lenient: bool) -> DataFrame:
    """Return the valid rows. Invalid rows are dropped if `lenient` and otherwise fail the job.

    The assertion runs in a filter because the optimizer would prune it as an unused column.
    """
    is_valid = F.col("reason").isNull()
    if not lenient:
        excerpt = F.left("line", F.lit(_MAX_ERROR_EXCERPT_CHARS))
        error_message = F.format_string("bad line (%s): %s", "reason", excerpt)
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return parsed.filter(is_valid).drop("line", "reason")


def filter_invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())
