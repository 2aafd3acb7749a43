"""Output path validation, run before a job starts so that a rejected job has no side effects."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallymill.errors import OutputExistsError, OverlappingPathsError
from tallymill.filesystem import (
    Location,
    PathLike,
    Paths,
    to_path_list,
    get_input_files,
)

# Paths, globs or DataFrames. A DataFrame resolves to its input files.
Inputs = Iterable[Paths | DataFrame]

SUCCESS_MARKER = "_SUCCESS"


def create_safe_writer(
    df: DataFrame, path: PathLike, *, overwrite: bool
) -> DataFrameWriter:
    """Return a writer that fails if `path` exists, or overwrites it unless `df` reads from it."""
    if not overwrite:
        return df.write.mode("errorifexists")
    check_no_overlap(df.sparkSession, path, [df])
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def check_destination(
    spark: SparkSession, destination: PathLike, inputs: Inputs, *, overwrite: bool
) -> None:
    """Raise if the destination overlaps an input, or if it exists and `overwrite` is false."""
    check_no_overlap(spark, destination, inputs)
    if not overwrite and Location(spark, destination).exists():
        raise OutputExistsError(f"the output {destination} already exists")


def check_no_overlap(
    spark: SparkSession, destination: PathLike, inputs: Inputs
) -> None:
    """Raise if the destination contains an input or is nested inside one.

    Otherwise Spark would delete an input while reading it, or a rerun would ingest its own output.
    """
    target = Location(spark, destination)
    target_variants = _path_variants(str(target))
    # Skip DataFrames if the destination does not exist, since their input files cannot overlap it.
    inputs_to_check = [
        src for src in inputs if not isinstance(src, DataFrame) or target.exists()
    ]
    for path in _input_paths(spark, inputs_to_check):
        if any(
            _paths_overlap(dst, src)
            for src in _path_variants(path)
            for dst in target_variants
        ):
            raise OverlappingPathsError(
                f"the output {target} overlaps the input {path}"
            )


def _input_paths(spark: SparkSession, inputs: Inputs) -> Iterable[str]:
    for source in inputs:
        if isinstance(source, DataFrame):
            yield from get_input_files(source)
        else:
            for location in (
                Location(spark, pattern) for pattern in to_path_list(source)
            ):
                yield str(location)
                yield from location.matches()


def _path_variants(qualified_path: str) -> list[list[str]]:
    """Return the path's segments as given and, for local paths, with symlinks resolved."""
    variants = [qualified_path]
    if qualified_path.startswith("file:"):
        variants.append(
            "file:" + os.path.realpath(qualified_path.removeprefix("file:"))
        )
    return [[segment for segment in path.split("/") if segment] for path in variants]


def _paths_overlap(first: list[str], second: list[str]) -> bool:
    prefix_length = min(len(first), len(second))
    return first[:prefix_length] == second[:prefix_length]
