"""Queries that process the batch of search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import Tokenizer
from tallymill.operators import positions, search, spelling
from tallymill.operators.words import count_words
from tallymill.queries import sql
from tallymill.queries.index import index_term_counts
from tallymill.sinks.tables import write_work_table
from tallymill.sources.tables import read_index_stop_list, read_table


def _request_words_sql(column: str) -> str:
    return (
        f"SELECT DISTINCT request_id, unnest({sql.alpha_words(column)}) AS word "
        "FROM search_requests"
    )


_REQUIRED_WORDS = f"""
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS needed
    FROM ({_request_words_sql("terms")})
    WHERE word NOT IN {sql.INDEX_STOP_WORD}
)"""


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with all of a request's required terms and none of its excluded terms."""
    return search.boolean_search(
        index_term_counts(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
        read_index_stop_list(spark, data_dir),
    )


BOOLEAN_SEARCH_SQL = f"""
WITH {sql.TERM_COUNTS}, {_REQUIRED_WORDS},
vetoes AS (
    SELECT request_id, doc FROM ({_request_words_sql("excluded")}) JOIN term_counts USING (word)
)
SELECT request_id, doc, sum(count)::BIGINT AS hits
FROM wanted JOIN term_counts USING (word) ANTI JOIN vetoes USING (request_id, doc)
GROUP BY request_id, doc, needed
HAVING count(*) = needed
"""


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each request by BM25 score."""
    term_counts_df = write_work_table(index_term_counts(spark, data_dir), "term-counts")
    return search.bm25_search(
        term_counts_df, read_table(spark, data_dir, "search_requests")
    )


BM25_SEARCH_SQL = f"""
WITH {sql.TERM_COUNTS},
lengths AS (
    SELECT doc, sum(count) AS length, count(*) OVER () AS n, avg(sum(count)) OVER () AS mean
    FROM term_counts GROUP BY doc
),
scores AS (
    SELECT request_id, doc, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5))
        * 2.2 * count / (count + 1.2 * (0.25 + 0.75 * length / mean))
    ) AS score
    FROM ({_request_words_sql("terms")})
    JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM term_counts) USING (word)
    JOIN lengths USING (doc)
    GROUP BY request_id, doc
)
SELECT request_id, (row_number() OVER ranking)::INTEGER AS place, doc, score
FROM scores
WINDOW ranking AS (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc)
QUALIFY place <= 10
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files containing a request's terms as an exact phrase, even across line breaks."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    return positions.phrase_search(
        lines_df, read_table(spark, data_dir, "search_requests")
    )


PHRASE_SEARCH_SQL = f"""
WITH {sql.POSITIONS},
wanted AS (
    SELECT request_id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) - 1 AS shift
    FROM (SELECT request_id, {sql.alpha_words("terms")} AS words FROM search_requests)
    WHERE len(words) >= 2
),
matches AS (
    SELECT request_id, folder, doc, position - shift AS start
    FROM wanted JOIN positions USING (word)
    GROUP BY request_id, folder, doc, start, size
    HAVING count(*) = size
)
SELECT request_id, folder, doc, count(*) AS match_count, min(start) AS first_position
FROM matches
GROUP BY request_id, folder, doc
"""


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's shortest span of at most twenty words containing all request terms."""
    return positions.proximity_search(
        read_table(spark, data_dir, "corpus_lines"),
        read_table(spark, data_dir, "search_requests"),
        read_index_stop_list(spark, data_dir),
    )


PROXIMITY_SEARCH_SQL = f"""
WITH {sql.POSITIONS}, {_REQUIRED_WORDS},
hits AS MATERIALIZED (SELECT * FROM wanted JOIN positions USING (word) WHERE needed >= 2),
passages AS (
    SELECT request_id, folder, doc, span::INTEGER AS span, start.position AS first_position
    FROM (SELECT *, unnest(range(2, 21)) AS span FROM hits) AS start
    JOIN hits AS inside USING (request_id, folder, doc, needed)
    WHERE inside.position BETWEEN start.position AND start.position + span - 1
    GROUP BY request_id, folder, doc, span, start.position, needed
    HAVING count(DISTINCT inside.word) = needed
)
SELECT * FROM passages
QUALIFY row_number() OVER (PARTITION BY request_id, folder, doc ORDER BY span, first_position) = 1
"""


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyword-in-context concordance for single-term search requests."""
    return search.keyword_in_context(
        read_table(spark, data_dir, "corpus_lines"),
        read_table(spark, data_dir, "search_requests"),
        read_index_stop_list(spark, data_dir),
    )


KEYWORD_IN_CONTEXT_SQL = f"""
WITH {sql.FILTERED_TOKENS},
keywords AS (
    SELECT request_id, terms[1] AS word
    FROM (SELECT request_id, {sql.alpha_words("terms")} AS terms FROM search_requests)
    WHERE len(terms) = 1
),
hits AS MATERIALIZED (
    SELECT request_id, line_id, word_no, greatest(word_no - 5, 1) AS start
    FROM keywords JOIN kept_tokens USING (word)
)
SELECT request_id, line_id, word_no::INTEGER AS word_no, doc,
       coalesce(array_to_string(words[start:word_no - 1], ' '), '') AS left_words,
       coalesce(array_to_string(words[word_no + 1:word_no + 5], ' '), '') AS right_words
FROM hits JOIN line_words USING (line_id)
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three higher-frequency corpus words for each search term, by edit distance."""
    search_terms_df = search.requested_vocabulary(
        read_table(spark, data_dir, "search_requests")
    )
    word_counts_df = count_words(
        read_table(spark, data_dir, "corpus_lines"), Tokenizer.ALPHA
    )
    return spelling.spelling_suggestions(search_terms_df, word_counts_df)


SPELLING_SUGGESTIONS_SQL = f"""
WITH {sql.TOKENS},
counts AS MATERIALIZED (SELECT word, count(*) AS count FROM tokens GROUP BY word),
asked AS (
    SELECT word, coalesce(count, 0) AS own_count, length(word) + unnest(range(-2, 3)) AS size
    FROM (SELECT DISTINCT word FROM ({_request_words_sql("terms")})) LEFT JOIN counts USING (word)
),
candidates AS (
    SELECT asked.word, counts.word AS suggestion, count,
           levenshtein(asked.word, counts.word)::INTEGER AS distance
    FROM asked JOIN counts ON length(counts.word) = size AND count > own_count
)
SELECT word, (row_number() OVER ranking)::INTEGER AS place, suggestion, distance, count
FROM candidates
WHERE distance IN (1, 2)
WINDOW ranking AS (PARTITION BY word ORDER BY distance, count DESC, suggestion)
QUALIFY place <= 3
"""
