"""Queries that build the inverted index and related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import Tokenizer
from tallymill.incremental import index as stored_index
from tallymill.jobs.index import compact_saved_counts, count_terms
from tallymill.operators import index, keywords, positions, similarity
from tallymill.operators.words import count_words
from tallymill.plans.lineage import new_work_folder
from tallymill.queries import sql
from tallymill.sinks.tables import write_work_table
from tallymill.sources.saved import read_term_counts
from tallymill.sources.tables import read_index_stop_list, read_table


def index_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index in long format: term counts per document, excluding stop words."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    return index.term_counts(lines_df, read_index_stop_list(spark, data_dir))


INDEX_TERM_COUNTS_SQL = (
    f"WITH {sql.TERM_COUNTS} SELECT word, doc, count FROM term_counts"
)


def term_counts_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-document term counts, including stop words, as text and read them back."""
    output_path = new_work_folder(spark, "term-counts")
    count_terms(
        spark, read_table(spark, data_dir, "corpus_lines"), output_path, ordered=False
    )
    return read_term_counts(spark, output_path)


ALL_TERM_COUNTS_SQL = f"""
WITH {sql.TOKENS}
SELECT word, doc, count(*) AS count FROM tokens GROUP BY word, doc
"""


def saved_counts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact term counts from all previous runs into one table, quarantining malformed lines."""
    work_folder = new_work_folder(spark, "compaction")
    lines_df = read_table(spark, data_dir, "archive_term_lines")
    return compact_saved_counts(
        lines_df, f"{work_folder}/counts", f"{work_folder}/quarantine"
    )


COMPACTED_COUNTS_SQL = f"""
WITH {sql.SAVED_TERMS}
SELECT word, doc, sum(count)::BIGINT AS count, count(*) AS line_count,
       count(DISTINCT run_id) AS run_count
FROM saved_terms
GROUP BY word, doc
"""


def index_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored index, apply the change feed's upserts and deletes, and read it back."""
    index_root = new_work_folder(spark, "index")
    stop_words = read_index_stop_list(spark, data_dir)
    stored_index.initialize_index(
        read_table(spark, data_dir, "corpus_lines"), index_root, stop_words
    )
    stored_index.apply_changes(
        read_table(spark, data_dir, "corpus_changes"), index_root, stop_words
    )
    return stored_index.read_term_counts(spark, index_root)


CHANGED_INDEX_SQL = f"""
WITH {sql.LATEST_CHANGES},
final_texts AS (
    SELECT doc, text FROM corpus_lines ANTI JOIN deciding_changes USING (folder, doc)
    UNION ALL SELECT doc, content FROM deciding_changes WHERE action = 'put'
)
SELECT word, doc, count(*) AS count
FROM (SELECT doc, unnest({sql.alpha_words("text")}) AS word FROM final_texts)
WHERE word NOT IN {sql.INDEX_STOP_WORD}
GROUP BY word, doc
"""


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's ID, its frequencies and the document where it occurs most often."""
    return index.term_dictionary(index_term_counts(spark, data_dir))


TERM_DICTIONARY_SQL = f"""
WITH {sql.TERM_COUNTS}
SELECT word, row_number() OVER (ORDER BY word) AS term_no, count(*) AS doc_count,
       sum(count)::BIGINT AS count, first(doc ORDER BY term_counts.count DESC, doc) AS top_doc
FROM term_counts
GROUP BY word
"""


def blocked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in posting blocks of 128 documents and save it as a table."""
    blocks_df = index.posting_blocks(index_term_counts(spark, data_dir))
    return write_work_table(blocks_df, "posting-blocks")


BLOCKED_POSTINGS_SQL = f"""
WITH {sql.TERM_COUNTS}
SELECT word, ((serial - 1) // 128)::INTEGER AS block_no, min(doc) AS first_doc,
       max(doc) AS last_doc, count(*)::INTEGER AS doc_count, max(count) AS max_count,
       {sql.POSTINGS} AS postings
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc) AS serial FROM term_counts)
GROUP BY word, block_no
"""


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indexed term's positions in each file and save them as a table."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    positions_df = positions.positional_index(
        lines_df, read_index_stop_list(spark, data_dir)
    )
    return write_work_table(positions_df, "positional-index")


POSITIONAL_INDEX_SQL = f"""
WITH {sql.POSITIONS}
SELECT word, folder, doc, count(*) AS count,
       string_agg(position, ',' ORDER BY position) AS positions
FROM positions
WHERE word NOT IN {sql.INDEX_STOP_WORD}
GROUP BY word, folder, doc
"""


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent indexed terms for each prefix of up to four letters."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    stop_words = read_index_stop_list(spark, data_dir)
    return index.prefix_completions(count_words(lines_df, Tokenizer.ALPHA, stop_words))


PREFIX_COMPLETIONS_SQL = f"""
WITH {sql.FILTERED_TOKENS},
prefixes AS (
    SELECT DISTINCT left(word, unnest([1, 2, 3, 4])) AS prefix, word, count
    FROM (SELECT word, count(*) AS count FROM kept_tokens GROUP BY word)
)
SELECT prefix, (row_number() OVER ranking)::INTEGER AS place, word, count
FROM prefixes
WINDOW ranking AS (PARTITION BY prefix ORDER BY count DESC, word)
QUALIFY place <= 5
"""


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each document by TF-IDF score."""
    term_counts_df = write_work_table(index_term_counts(spark, data_dir), "term-counts")
    return keywords.tfidf_keywords(term_counts_df)


TFIDF_KEYWORDS_SQL = f"""
WITH {sql.TERM_COUNTS},
scored AS (
    SELECT *, count * ln(
        (SELECT count(DISTINCT doc) FROM term_counts) / count(*) OVER (PARTITION BY word)
    ) AS score
    FROM term_counts
)
SELECT doc, (row_number() OVER ranking)::INTEGER AS place, word, count, score
FROM scored
WINDOW ranking AS (PARTITION BY doc ORDER BY round(score, 9) DESC, word)
QUALIFY place <= 10
"""


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five similar documents for each document, with their exact cosine similarities."""
    term_counts_df = write_work_table(index_term_counts(spark, data_dir), "term-counts")
    return similarity.related_documents(term_counts_df)
