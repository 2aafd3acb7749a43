"""Column expressions for `/`-separated relative paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def extract_collection(folder: ColumnOrName) -> Column:
    """Return the collection name, which is the first segment of the folder path."""
    return F.substring_index(folder, "/", 1)


def is_hidden(path: ColumnOrName) -> Column:
    """Check whether any segment starts with `_` or `.`, the prefixes used for non-data files."""
    return as_column(path).rlike("(^|/)[_.]")


def ancestor_folders(path: ColumnOrName) -> Column:
    """Return all ancestor folders of a file, e.g. `a` and `a/b` for `a/b/c.txt`."""
    segments = F.split(path, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    return F.transform(
        folders, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )


def percent_decode(uri: ColumnOrName) -> Column:
    """Percent-decode a URI, preserving plus signs that `url_decode` would turn into spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
