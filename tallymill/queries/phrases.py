"""Queries for n-grams, word co-occurrence and recurring phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cooccurrence, phrases
from tallymill.queries import sql
from tallymill.sources.tables import read_index_stop_list, read_table


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the bigrams and trigrams that occur at least five times."""
    return cooccurrence.ngram_counts(read_table(spark, data_dir, "corpus_lines"))


NGRAM_COUNTS_SQL = f"""
WITH {sql.TOKENS},
runs AS (
    SELECT doc, word || ' ' || lead(word) OVER line AS two,
           two || ' ' || lead(word, 2) OVER line AS three
    FROM tokens
    WINDOW line AS (PARTITION BY line_id ORDER BY word_no)
)
SELECT ngram, n, count(*) AS count, count(DISTINCT doc) AS doc_count
FROM (SELECT doc, two AS ngram, 2 AS n FROM runs UNION ALL SELECT doc, three, 3 FROM runs)
WHERE ngram IS NOT NULL
GROUP BY ngram, n
HAVING count(*) >= 5
"""


def _word_pairs_cte(max_distance: int) -> str:
    return f"""{sql.FILTERED_TOKENS},
numbered AS (
    SELECT line_id, word, row_number() OVER (PARTITION BY line_id ORDER BY word_no) AS place
    FROM kept_tokens
),
pairs AS MATERIALIZED (
    SELECT least(one.word, other.word) AS word_a, greatest(one.word, other.word) AS word_b,
           count(*) AS count
    FROM (SELECT line_id, word, place + unnest(range(1, {max_distance + 1})) AS place FROM numbered) one
    JOIN numbered AS other USING (line_id, place)
    WHERE one.word <> other.word
    GROUP BY ALL
),
links AS (SELECT * FROM pairs UNION ALL SELECT word_b, word_a, count FROM pairs),
margins AS MATERIALIZED (SELECT word_a AS word, sum(count) AS total FROM links GROUP BY word_a)"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word pairs at most five tokens apart by pointwise mutual information."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    return cooccurrence.collocations(lines_df, read_index_stop_list(spark, data_dir))


WORD_COLLOCATIONS_SQL = f"""
WITH {_word_pairs_cte(5)}
SELECT word_a, word_b, count,
       ln(2 * (SELECT sum(count) FROM pairs) * count / (a.total * b.total)) AS pmi
FROM pairs JOIN margins AS a ON a.word = word_a JOIN margins AS b ON b.word = word_b
WHERE count >= 5
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the word adjacency graph, using twenty iterations."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    return cooccurrence.word_graph_rank(lines_df, read_index_stop_list(spark, data_dir))


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE {_word_pairs_cte(1)},
scores AS (
    SELECT word, 1::DOUBLE AS score, 0 AS step FROM margins
    UNION ALL
    SELECT word_b, 0.15 + 0.85 * sum(score * count / total), step + 1
    FROM scores JOIN margins USING (word) JOIN links ON word_a = word
    WHERE step < 20
    GROUP BY word_b, step
)
SELECT word, total::BIGINT AS strength, score FROM scores JOIN margins USING (word) WHERE step = 20
"""


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal phrases, with no upper length limit, that occur in at least five documents."""
    return phrases.recurring_phrases(read_table(spark, data_dir, "corpus_lines"))


RECURRING_PHRASES_SQL = f"""
WITH RECURSIVE {sql.TOKENS},
occurrences AS (
    SELECT line_id, word_no AS start, word AS phrase, 1 AS word_count,
           count(DISTINCT doc) OVER (PARTITION BY word) AS doc_count
    FROM tokens
    QUALIFY doc_count >= 5
    UNION ALL
    SELECT shorter.line_id, start, phrase || ' ' || word, word_count + 1,
           count(DISTINCT doc) OVER (PARTITION BY phrase, word) AS holders
    FROM occurrences AS shorter
    JOIN tokens ON tokens.line_id = shorter.line_id AND word_no = start + word_count
    QUALIFY holders >= 5
)
SELECT DISTINCT phrase, word_count, doc_count
FROM occurrences
WHERE word_count >= 3
  AND phrase NOT IN (SELECT regexp_replace(phrase, '^[a-z]+ ?', '') FROM occurrences)
  AND phrase NOT IN (SELECT regexp_replace(phrase, ' ?[a-z]+$', '') FROM occurrences)
"""
