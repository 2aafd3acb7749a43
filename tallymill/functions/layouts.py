"""Line formats for text output. None uses a header, quoting or escaping.

word counts       word<TAB>count
ranking           count<TAB>word
term counts       word-->doc<TAB>count
inverted index    word<TAB>doc-->count doc-->count   (every posting ends with a space)
traffic summary   phone<TAB>up<TAB>down<TAB>total
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

TAB = "\t"
ARROW = "-->"


def join_with_tabs(*fields: ColumnOrName) -> Column:
    """Join fields with tabs, writing nulls as empty strings to preserve field positions."""
    string_cols = (
        F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields
    )
    return F.concat_ws(TAB, *string_cols)


def format_term_key(word: ColumnOrName = "word", doc: ColumnOrName = "doc") -> Column:
    return F.concat(word, F.lit(ARROW), doc)


def format_posting(doc: ColumnOrName = "doc", count: ColumnOrName = "count") -> Column:
    return F.concat(doc, F.lit(ARROW), as_column(count).cast("string"), F.lit(" "))


def before_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def after_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or an empty string if there is none."""
    return F.substr(text, F.length(before_first(text, separator)) + len(separator) + 1)


def after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or the whole string if there is none."""
    return F.substring_index(text, separator, -1)


def before_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the last separator, or an empty string if there is none."""
    return F.left(
        text, F.length(text) - F.length(after_last(text, separator)) - len(separator)
    )
