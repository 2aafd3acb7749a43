"""Test that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallymill.operators import estimates as operators
from tallymill.queries import estimates, sql
from tests.support import data_dir, rows, run_sql


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_dir):
    if request.param == "generated":
        return data_dir("sf0.1")
    request.getfixturevalue("as_if_large")
    return awkward_dir


def query_exact_rows(statement, folder):
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]


def test_vocabulary_sizes(spark, folder):
    expected = query_exact_rows(
        f"""SELECT collection, count(*), count(DISTINCT word) FROM (
                SELECT split_part(folder, '/', 1) AS collection,
                       unnest({sql.raw_words("text")}) AS word
                FROM corpus_lines
            ) GROUP BY ROLLUP (collection)""",
        folder,
    )
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_vocabulary_size(spark, folder).collect()
    }
    assert actual == {
        name: (n, pytest.approx(size, rel=0.05, abs=2)) for name, n, size in expected
    }


def test_frequent_words(spark, folder):
    exact_counts = dict(
        query_exact_rows(
            f"WITH {sql.FILTERED_FREQUENCIES} FROM kept_frequencies", folder
        )
    )
    total = sum(exact_counts.values())
    actual = estimates.approx_frequent_words(spark, folder).collect()
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= {
        row.word for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= total / 1250
        assert abs(estimate - exact_counts[word]) <= total / 5000


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr("tallymill.plans.tasks._TASKS_PER_MERGE", 3)
    id_col = F.col("id")
    text = (
        F.when(id_col % 100 == 0, "at")
        .when(id_col % 130 == 1, "below")
        .otherwise(F.hex(id_col))
    )
    lines_df = spark.range(260_000, numPartitions=8).select(text.alias("text"))
    actual = rows(operators.frequent_words(lines_df, min_share=0.01))
    assert actual == [("at", pytest.approx(2600, abs=260), 260_000)]


def test_word_lookup(spark, folder):
    exact_counts = dict(
        query_exact_rows(
            f"WITH {sql.TOKENS} SELECT word, count(*) FROM tokens GROUP BY 1", folder
        )
    )
    terms_sql = sql.alpha_words("terms")
    search_terms = query_exact_rows(
        f"SELECT DISTINCT unnest({terms_sql}) FROM search_requests", folder
    )
    total = sum(exact_counts.values())
    actual = estimates.approx_word_lookup(spark, folder).collect()
    assert sorted((row.word,) for row in actual) == sorted(search_terms)
    for word, estimate, total_words in actual:
        assert total_words == total
        assert 0 <= estimate - exact_counts.get(word, 0) <= total / 20_000


def test_count_min_sketch_has_fixed_size(spark):
    word = F.translate(F.hex("id"), "0123456789", "ghijklmnop")
    lines_df = spark.range(5000).select(word.alias("text"))
    assert (
        operators.CountMinSketch(depth=3, width=64).summarize(lines_df).count()
        == 3 * 64
    )


def test_active_subscribers(spark, folder):
    expected = query_exact_rows(
        f"""WITH {sql.TIMED_RECORDS}
            SELECT days.cell, days.day, count(*) FILTER (r.day = days.day),
                   count(DISTINCT phone) FILTER (r.day = days.day), count(DISTINCT phone)
            FROM (SELECT DISTINCT cell, day FROM timed_records) AS days
            JOIN timed_records AS r
              ON r.cell IS NOT DISTINCT FROM days.cell AND days.day - r.day BETWEEN 0 AND 6
            GROUP BY days.cell, days.day""",
        folder,
    )
    actual = estimates.approx_active_subscribers(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (cell, day): (
            record_count,
            *(pytest.approx(n, rel=0.05, abs=3) for n in subscriber_counts),
        )
        for cell, day, record_count, *subscriber_counts in expected
    }


def test_heavy_subscribers_are_independent_of_bucket_count(spark, awkward_dir):
    records_df = spark.read.parquet(f"{awkward_dir}/flow_records.parquet")
    two_bucket_df = operators.heavy_subscribers(records_df, buckets=2)
    assert rows(two_bucket_df) == rows(operators.heavy_subscribers(records_df))


def test_flow_quantiles(spark, folder):
    expected = query_exact_rows(
        """SELECT received_at::DATE, direction, list(flow ORDER BY flow)
           FROM flow_records UNPIVOT (flow FOR direction IN (up_flow AS up, down_flow AS down))
           GROUP BY ALL""",
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_flow_quantiles(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for day, direction, flows in expected:
        count, *values = actual[day, direction]
        assert count == len(flows)
        for quantile, value in zip([0.5, 0.95, 0.99], values):
            min_rank = bisect_left(flows, value) + 1
            max_rank = bisect_right(flows, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
