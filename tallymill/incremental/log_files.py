"""Track the log files ingested into a table so that each is processed exactly once.

Files are identified by full path, so only ingest fully written files and do not move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike, Paths
from tallymill.functions.paths import percent_decode
from tallymill.incremental.store import Store, Table
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize_with_stats
from tallymill.sources.text import text_scan_to_lines, scan_files, scan_text

_MAX_FILES_SKIPPED_BY_NAME = 10_000


def _processed_files_table(table: Table) -> Table:
    return Table(f"{table.name}_log_files", "log_file string")


def read_new_logs(
    spark: SparkSession, log_paths: Paths, root: PathLike, table: Table
) -> DataFrame:
    """Read logs as `(log_file, line)` rows with full paths, pruning already processed files.

    Spark prunes files older than the oldest new file, plus a bounded number of newer processed
    files by name. Any remaining processed files are read, then filtered out by `claim_new_lines`.
    """
    path = percent_decode("_metadata.file_path")
    mtime = F.unix_micros("_metadata.file_modification_time")
    processed = Store(spark, root).read(_processed_files_table(table))
    all_files = scan_files(spark, log_paths).select(
        path.alias("log_file"), mtime.alias("modified")
    )
    min_new_mtime = (
        all_files.join(processed, "log_file", "left_anti")
        .agg(F.min("modified"))
        .first()[0]
    )
    recent_processed = all_files.filter(F.col("modified") >= min_new_mtime).join(
        processed, "log_file", "left_semi"
    )
    skip_paths = [
        row.log_file for row in recent_processed.take(_MAX_FILES_SKIPPED_BY_NAME)
    ]
    pruned_scan = scan_text(spark, log_paths).filter(
        (mtime >= min_new_mtime) & ~path.isin(skip_paths)
    )
    return (
        text_scan_to_lines(pruned_scan).select("path", "text").toDF("log_file", "line")
    )


def claim_new_lines(store: Store, table: Table, lines: DataFrame) -> DataFrame | None:
    """Return lines from unprocessed files, or None. The next commit marks those files processed."""
    input_files = lines.select("log_file").distinct()
    new_files = materialize_with_stats(
        input_files.join(
            store.read(_processed_files_table(table)), "log_file", "left_anti"
        )
    )
    if not new_files.rows:
        return None
    store.append(_processed_files_table(table), new_files.frame)
    return lookup_join(lines, new_files, "log_file", "left_semi")
