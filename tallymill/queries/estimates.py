"""Approximate queries that trade accuracy for fixed memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import estimates
from tallymill.operators.search import requested_vocabulary
from tallymill.queries import sql
from tallymill.sinks.tables import write_work_table
from tallymill.sources.tables import read_stop_list, read_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per collection and in the whole corpus."""
    return estimates.vocabulary_sizes(read_table(spark, data_dir, "corpus_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all tokens, excluding stop words."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    return estimates.frequent_words(lines_df, read_stop_list(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each search term from a saved count-min sketch."""
    sketch = estimates.CountMinSketch()
    sketch_df = sketch.summarize(read_table(spark, data_dir, "corpus_lines"))
    saved_sketch_df = write_work_table(sketch_df, "word-sketch")
    requests_df = read_table(spark, data_dir, "search_requests")
    return sketch.look_up(saved_sketch_df, requested_vocabulary(requests_df))


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct phones per cell from saved daily sketches."""
    sketches_df = estimates.daily_phone_sketches(
        read_table(spark, data_dir, "flow_records")
    )
    saved_sketches_df = write_work_table(sketches_df, "phone-sketches")
    return estimates.active_subscribers(saved_sketches_df)


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with at least 1/500 of a day's bytes, without aggregating every phone."""
    return estimates.heavy_subscribers(read_table(spark, data_dir, "flow_records"))


HEAVY_SUBSCRIBERS_SQL = f"""
SELECT day, phone, estimate, (sum(estimate) OVER (PARTITION BY day))::BIGINT AS day_volume
FROM (
    SELECT received_at::DATE AS day, phone, sum({sql.BILLABLE_VOLUME})::BIGINT AS estimate
    FROM flow_records
    WHERE phone IS NOT NULL
    GROUP BY ALL
)
QUALIFY day_volume > 0 AND 500 * estimate::HUGEINT >= day_volume
"""


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each day's upload and download sizes."""
    return estimates.flow_quantiles(read_table(spark, data_dir, "flow_records"))
