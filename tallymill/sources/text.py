"""Line readers for plain and compressed text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.filesystem import Location, Paths, to_path_list
from tallymill.functions.layouts import before_last
from tallymill.functions.paths import percent_decode
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize

# Read recursively and fail on corrupt or missing files, regardless of the session defaults.
STRICT_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
# Below this size, initializing Spark's text reader costs more than reading the file, and tasks
# contend on that step. Whole-file reads are several times faster for such files.
_SMALL_FILE_BYTES = 256 << 10
# File extensions that Spark recognizes as compressed text.
COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)$"
)
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n?|\n)?"


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Scan files, folders or globs as one row per line, with `value` and `_metadata` columns."""
    return _scan(spark, paths, "text")


def scan_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Scan paths as one row per non-empty file, with `content` and `_metadata` columns."""
    return _scan(spark, paths, "binaryFile")


def _scan(spark: SparkSession, paths: Paths, file_format: str) -> DataFrame:
    for path in to_path_list(paths):
        if (
            path.rpartition("/")[2].startswith(("_", "."))
            and Location(spark, path).is_file()
        ):
            raise ValueError(
                f"Spark would silently skip the hidden file {path}; rename it"
            )
    reader = spark.read.options(**STRICT_RECURSIVE_READ_OPTIONS)
    return exclude_hidden_files(reader.load(to_path_list(paths), file_format))


def exclude_hidden_files(scan: DataFrame) -> DataFrame:
    """Filter out files named like `_a=b`; Spark already skips other `_` and `.` prefixed names."""
    return scan.filter(~F.col("_metadata.file_name").startswith("_"))


def is_small_plain_file() -> Column:
    """Match small uncompressed files in either scan, letting Spark prune before opening files."""
    is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
    return is_small & ~F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)


def text_scan_to_lines(scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan to `(path, doc, text)` rows."""
    return scan.select(*_file_columns(), F.make_valid_utf8("value").alias("text"))


def file_scan_to_lines(scan: DataFrame) -> DataFrame:
    """Split whole files into `(path, doc, text)` lines, matching Spark's text reader."""
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\A\x{FEFF}", ""
    )
    lines = F.explode(F.regexp_extract_all("whole", F.lit(_LINE_PATTERN), 1)).alias(
        "text"
    )
    return scan.select(*_file_columns(), text.alias("whole")).select(
        "path", "doc", lines
    )


def _file_columns() -> list[Column]:
    return [
        percent_decode("_metadata.file_path").alias("path"),
        percent_decode("_metadata.file_name").alias("doc"),
    ]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or globs as `(path, doc, text)`, where `doc` is the file's base name.

    Lines end with LF, CR or CRLF. Names starting with `_` or `.` are skipped, compressed files
    are decompressed and invalid UTF-8 becomes U+FFFD. Large files are split across tasks.
    """
    large_file_lines = text_scan_to_lines(
        scan_text(spark, paths).filter(~is_small_plain_file())
    )
    small_file_lines = file_scan_to_lines(
        scan_files(spark, paths).filter(is_small_plain_file())
    )
    return large_file_lines.union(small_file_lines)


def read_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw traffic logs as `(log_file, line)`."""
    return as_log_lines(text_scan_to_lines(scan_text(spark, paths)))


def as_log_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("doc").alias("log_file"), F.col("text").alias("line"))


def read_stop_words(spark: SparkSession, paths: Paths) -> DataFrame | None:
    """Read stop word files into a `word` column, one verbatim entry per line; None if no paths.

    A missing file raises immediately; an unreadable one fails the job that uses the list.
    """
    if not to_path_list(paths):
        return None
    return scan_text(spark, paths).select(F.make_valid_utf8("value").alias("word"))


def number_lines(scan: DataFrame) -> DataFrame:
    """Number `scan_text` lines from 1 across each folder's part files, as `(line_no, text)`.

    Each task numbers its own splits. Offsets are computed from one aggregate row per split,
    so a large file is never shuffled into a single task.
    """
    lines = materialize(
        scan.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("text"),
        )
    )
    split_stats = lines.groupBy("uri", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    # Part numbers gain a digit at 100,000, so sort by name length first.
    window = Window.partitionBy(before_last("uri", "/")).orderBy(
        F.length("uri"), "uri", "split"
    )
    offset = F.sum("lines").over(window) - F.col("last_serial")
    split_offsets = split_stats.select("uri", "split", offset.alias("shift"))
    return lookup_join(lines, split_offsets, ["uri", "split"]).select(
        (F.col("serial") + F.col("shift")).alias("line_no"), "text"
    )
