"""List raw directory trees and read their contents as whole files or lines.

Unlike `read_lines`, these readers tolerate dirty input: a corrupt gzip file is skipped
entirely instead of failing the job. Returned paths are relative to the root.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.filesystem import Location, PathLike
from tallymill.functions.paths import base_name, is_hidden
from tallymill.plans.lineage import materialize_with_stats
from tallymill.plans.tasks import repartition_for_expansion, task_count
from tallymill.session import get_setting_as_bytes
from tallymill.sources import storage

_GLOB_CHARACTER = re.compile(r"(?<!\\)[*?\[{]")


def list_entries(
    spark: SparkSession, root: PathLike, *, folders_per_step: int = 64
) -> DataFrame:
    """List all files and folders under `root` as `(path, name, length, modified_at, is_folder)`.

    Spark's file sources omit empty and hidden files and hold the entire listing in one
    process. This listing runs on executors: a task lists up to `folders_per_step` folders per
    input folder, and the remaining folders are repartitioned across the next step's tasks.
    """
    location = Location(spark, root)
    if not location.exists() or location.is_file():
        raise NotADirectoryError(f"not a folder: {location}")
    return _walk(spark, str(location), [""], folders_per_step)


def _walk(
    spark: SparkSession,
    root: str,
    start_paths: Sequence[str],
    folders_per_step: int = 64,
) -> DataFrame:
    walk = partial(storage.walk_folders, root, folders_per_step)
    path_col = F.explode(F.split(F.lit("\0".join(start_paths)), "\0")).alias("path")
    folders = spark.range(1, numPartitions=1).select(path_col)
    folders = (
        repartition_for_expansion(folders, "path") if len(start_paths) > 1 else folders
    )
    listings = []
    while True:
        entries = folders.mapInArrow(
            walk, from_arrow_schema(storage.ENTRY_SCHEMA, True)
        )
        listing = materialize_with_stats(entries, unlisted=F.count_if("unlisted"))
        listings.append(listing.frame)
        if not listing.totals.unlisted:
            break
        num_partitions = min(listing.totals.unlisted, task_count(spark))
        folders = (
            listing.frame.where("unlisted")
            .select("path")
            .repartition(num_partitions, "path")
        )
    return reduce(DataFrame.union, listings).select(
        "path", base_name("path").alias("name"), "length", "modified_at", "is_folder"
    )


def list_files(spark: SparkSession, root: PathLike) -> DataFrame:
    """List files under `root`, even empty or hidden, as `(path, name, length, modified_at)`."""
    return list_entries(spark, root).where(~F.col("is_folder")).drop("is_folder")


def read_whole_files(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read each non-hidden file as a `(path, doc, text)` row, preserving line endings and any BOM.

    An empty file yields an empty string. Each file must fit within Spark's 2 GB limit for a
    single value; `read_tree_lines` has no such limit.
    """
    visible_files = list_files(spark, root).where(~is_hidden("path")).select("path")
    read = partial(storage.read_texts, str(Location(spark, root)))
    texts = repartition_for_expansion(visible_files, "path").mapInArrow(
        read, from_arrow_schema(storage.TEXT_SCHEMA)
    )
    return texts.select("path", base_name("path").alias("doc"), "text")


def read_tree_lines(
    spark: SparkSession,
    source: PathLike,
    *,
    numbered: bool = True,
    keep_mark: bool = False,
) -> DataFrame:
    """Read the lines of a file, folder or glob as `(path, doc, line_no, text)`.

    All non-hidden files are read, and only `.gz` files are decompressed. Plain files are split
    across tasks by byte range. Paths are relative to the last folder in `source` before any
    wildcard. Line numbering reads multi-split files twice, so pass `numbered=False` when it is
    not needed. A leading byte-order mark (BOM) is stripped unless `keep_mark` is set.
    """
    root, start_paths = _resolve_root_and_start_paths(Location(spark, source))
    files = _walk(spark, root, start_paths).where(
        ~F.col("is_folder") & ~is_hidden("path")
    )
    length, start = F.col("length"), F.col("start")
    max_bytes = get_setting_as_bytes(spark, "spark.sql.files.maxPartitionBytes")
    split_size = F.when(F.col("path").endswith(storage.GZIP_SUFFIX), length).otherwise(
        max_bytes
    )
    splits = (
        files.where(length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, split_size)))
        .withColumns({"end": start + split_size, "lines_before": F.lit(0)})
    )
    columns = ["path", "start", "end", "lines_before"]
    if numbered:
        with_offsets = _with_line_offsets(
            splits.where(length > split_size).select(columns[:3]), root
        )
        splits = splits.where(length <= split_size).select(columns).union(with_offsets)
    lines = repartition_for_expansion(
        splits.select(columns), "path", "start"
    ).mapInArrow(
        partial(storage.read_splits, root, keep_mark),
        from_arrow_schema(storage.LINE_SCHEMA),
    )
    line_columns = ["line_no", "text"] if numbered else ["text"]
    return lines.select("path", base_name("path").alias("doc"), *line_columns)


def _with_line_offsets(splits: DataFrame, root: str) -> DataFrame:
    line_counts = repartition_for_expansion(splits, "path", "start").mapInArrow(
        partial(storage.count_lines, root),
        "path string, start bigint, end bigint, lines bigint",
    )
    running_total = F.sum("lines").over(Window.partitionBy("path").orderBy("start"))
    return line_counts.withColumn("lines_before", running_total - F.col("lines")).drop(
        "lines"
    )


def _resolve_root_and_start_paths(source: Location) -> tuple[str, list[str]]:
    """Return the root folder and the paths matched by `source`, relative to that root."""
    segments = str(source).split("/")
    literal_prefix = list(
        takewhile(lambda segment: not _GLOB_CHARACTER.search(segment), segments)
    )
    if source.is_file():
        if segments[-1].startswith(("_", ".")):
            raise ValueError(f"the hidden file {source} would be skipped; rename it")
        return "/".join(segments[:-1]) + "/", segments[-1:]
    if source.exists():
        return str(source), [""]
    root = "/".join(literal_prefix) + "/"
    if not (matches := source.matches()):
        raise FileNotFoundError(f"nothing matches {source}")
    return root, [match.removeprefix(root) for match in matches]
