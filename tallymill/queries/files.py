"""Queries that report storage usage and export the corpus as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.paths import extract_collection
from tallymill.jobs.files import export_files
from tallymill.operators import files
from tallymill.plans.lineage import new_work_folder
from tallymill.sources.tables import read_table


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes under each folder to locate high storage usage and small files."""
    files_df = read_table(spark, data_dir, "stored_files")
    return files.folder_usage(files_df.withColumn("length", F.octet_length("content")))


FOLDER_USAGE_SQL = """
WITH files AS (
    SELECT string_split(path, '/') AS segments, octet_length(content) AS size, modified_at
    FROM stored_files
)
SELECT array_to_string(segments[1:depth], '/') AS folder, count(*) AS file_count,
       sum(size)::BIGINT AS total_bytes, count(*) FILTER (size < 1024) AS small_files,
       max(modified_at) AS last_modified
FROM (SELECT *, unnest(range(1, len(segments))) AS depth FROM files)
GROUP BY folder
"""


def export_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as text, one folder per collection, and report what was written."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    keyed_df = lines_df.withColumn("collection", extract_collection("folder"))
    return export_files(keyed_df, "collection", new_work_folder(spark, "export"))


EXPORT_REPORT_SQL = """
SELECT split_part(folder, '/', 1) AS collection, count(*) AS line_count,
       sum(strlen(text) + 1)::BIGINT AS byte_count
FROM corpus_lines
WHERE text IS NOT NULL
GROUP BY collection
"""
