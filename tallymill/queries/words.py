"""Word-level queries over the corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import Tokenizer
from tallymill.incremental import word_counts
from tallymill.jobs.words import propose_stop_words, save_sequence_counts
from tallymill.operators import keywords, profiles, spelling, stop_words, words
from tallymill.plans.lineage import materialize, new_work_folder
from tallymill.queries import sql
from tallymill.sources.saved import read_sequence_counts
from tallymill.sources.tables import read_index_stop_list, read_stop_list, read_table

logger = logging.getLogger(__name__)


def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words with at least five occurrences in parallel, excluding stop words."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return words.ranked_word_frequency(
        lines, read_stop_list(spark, data_dir), min_count=5
    )


WORD_RANKING_SQL = f"""
WITH {sql.FILTERED_FREQUENCIES}
SELECT row_number() OVER (ORDER BY count DESC, word) AS place, count, word
FROM kept_frequencies
WHERE count >= 5
"""


def sequence_counts_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all word frequencies as SequenceFiles and read them back."""
    output = new_work_folder(spark, "sequence-counts")
    save_sequence_counts(spark, read_table(spark, data_dir, "corpus_lines"), output)
    return read_sequence_counts(spark, output)


WORD_FREQUENCIES_SQL = f"WITH {sql.FREQUENCIES} SELECT word, count FROM frequencies"


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word counts from previous runs with the corpus counts in a persisted table."""
    table_root = new_work_folder(spark, "word-counts")
    archived_counts = read_table(spark, data_dir, "archive_word_counts")
    word_counts.add_saved_counts(archived_counts, table_root, "archive")
    word_counts.add_text(
        read_table(spark, data_dir, "corpus_lines"), table_root, "corpus"
    )
    return word_counts.read_counts(spark, table_root)


MERGED_WORD_COUNTS_SQL = f"""
WITH {sql.FREQUENCIES},
saved AS (
    SELECT word, sum(count)::BIGINT AS count
    FROM (SELECT DISTINCT * FROM archive_word_counts WHERE count >= 0)
    GROUP BY word
)
SELECT word, coalesce(saved.count, 0) AS saved_count, coalesce(frequencies.count, 0) AS new_count,
       saved_count + new_count AS count
FROM saved FULL JOIN frequencies USING (word)
"""


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized forms of each line used for ranking and indexing."""
    normalized = profiles.normalize_lines(read_table(spark, data_dir, "corpus_lines"))
    return normalized.select("line_id", "lowered", "no_punctuation", "letters_only")


NORMALIZED_LINES_SQL = r"""
SELECT line_id, lower(text) AS lowered,
       regexp_replace(lowered, '[\x21-\x2E:;?\]]', ' ', 'g') AS no_punctuation,
       trim(regexp_replace(lowered, '[^a-z]+', ' ', 'g')) AS letters_only
FROM corpus_lines
"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the three tokenizers for each document."""
    return profiles.compare_tokenizers(read_table(spark, data_dir, "corpus_lines"))


TOKENIZER_COMPARISON_SQL = f"""
WITH split AS (
    SELECT doc, 'raw' AS tokenizer, {sql.raw_words("text")} AS words FROM corpus_lines
    UNION ALL SELECT doc, 'punct', {sql.punct_words("text")} FROM corpus_lines
    UNION ALL SELECT doc, 'alpha', {sql.alpha_words("text")} FROM corpus_lines
)
SELECT doc, tokenizer, count(word) AS word_count, count(DISTINCT word) AS distinct_words,
       coalesce(max(length(word)), 0)::INTEGER AS longest_word
FROM (SELECT DISTINCT doc, tokenizer FROM split)
LEFT JOIN (SELECT doc, tokenizer, unnest(words) AS word FROM split) USING (doc, tokenizer)
GROUP BY doc, tokenizer
"""


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length, vocabulary size and share of index stop words."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return profiles.document_statistics(lines, read_index_stop_list(spark, data_dir))


DOCUMENT_STATISTICS_SQL = f"""
WITH {sql.TOKENS},
sizes AS (
    SELECT doc, count(DISTINCT folder) AS file_count, count(*) AS line_count
    FROM corpus_lines GROUP BY doc
)
SELECT doc, file_count, line_count, coalesce(sum(n), 0)::BIGINT AS word_count,
       count(word) AS distinct_words, count(*) FILTER (n = 1) AS once_words,
       coalesce(sum(n) FILTER (word IN {sql.INDEX_STOP_WORD}), 0) / sum(n) AS stop_share
FROM sizes LEFT JOIN (SELECT doc, word, count(*) AS n FROM tokens GROUP BY ALL) USING (doc)
GROUP BY doc, file_count, line_count
"""


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each entry in the combined stop lists."""
    entries = read_table(spark, data_dir, "stop_lists")
    return stop_words.audit_stop_lists(
        entries, read_table(spark, data_dir, "corpus_lines")
    )


STOP_LIST_AUDIT_SQL = f"""
WITH {sql.TOKENS}, {sql.FREQUENCIES}
SELECT entry, count(DISTINCT list_name) AS list_count,
       coalesce((SELECT count FROM frequencies WHERE word = entry), 0) AS punct_hits,
       (SELECT count(*) FROM tokens WHERE word = entry) AS alpha_hits
FROM stop_lists
WHERE entry IS NOT NULL
GROUP BY entry
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted words found in at least half the documents and save them as a stop list."""
    lines = read_table(spark, data_dir, "corpus_lines")
    output = new_work_folder(spark, "stop-list")
    logger.info("saving the proposed stop words in %s", output)
    return propose_stop_words(spark, lines, output, read_stop_list(spark, data_dir))


STOP_WORD_CANDIDATES_SQL = f"""
WITH {sql.TOKENS}
SELECT word, count(DISTINCT doc) AS doc_count,
       count(DISTINCT doc) / (SELECT count(DISTINCT doc) FROM tokens) AS doc_share,
       count(*) AS count
FROM tokens
WHERE word NOT IN {sql.ANY_STOP_WORD}
GROUP BY word
HAVING 2 * count(DISTINCT doc) >= (SELECT count(DISTINCT doc) FROM tokens)
"""


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking's vocabulary size and coverage at each minimum count threshold."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return profiles.min_count_sweep(
        words.word_frequencies(lines, read_stop_list(spark, data_dir))
    )


MIN_COUNT_SWEEP_SQL = f"""
WITH {sql.FILTERED_FREQUENCIES}
SELECT count AS min_count, count(*) AS words_at,
       (sum(count(*)) OVER falling)::BIGINT AS words_kept,
       (sum(sum(count)) OVER falling)::BIGINT AS occurrences_kept,
       sum(sum(count)) OVER falling / sum(sum(count)) OVER () AS coverage
FROM kept_frequencies
GROUP BY count
WINDOW falling AS (ORDER BY count DESC)
"""


def top_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per source in the documents table."""
    documents = read_table(spark, data_dir, "documents")
    return keywords.top_words(documents, "source", read_stop_list(spark, data_dir))


TOP_WORDS_BY_SOURCE_SQL = f"""
SELECT source, (row_number() OVER ranking)::INTEGER AS place, word, count(*) AS count,
       count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, source, unnest({sql.punct_words("text")}) AS word FROM documents)
WHERE word NOT IN {sql.ANY_STOP_WORD}
GROUP BY source, word
WINDOW ranking AS (PARTITION BY source ORDER BY count(*) DESC, word)
QUALIFY place <= 20
"""

_COLLECTION_COUNTS = f"""{sql.TOKENS},
collection_counts AS (
    SELECT split_part(folder, '/', 1) AS collection, word, count(*) AS a FROM tokens GROUP BY ALL
)"""


def collection_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's 25 most overrepresented words relative to the rest of the corpus."""
    counts = words.count_words_by_collection(
        read_table(spark, data_dir, "corpus_lines")
    )
    return keywords.overrepresented_words(materialize(counts), "collection")


COLLECTION_KEYWORDS_SQL = f"""
WITH {_COLLECTION_COUNTS},
compared AS (
    SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY collection) AS c,
           sum(a) OVER () - c AS d, (a + b) / (c + d) AS p
    FROM collection_counts
),
scored AS (
    SELECT *,
           2 * (a * ln(a / (c * p)) + CASE WHEN b > 0 THEN b * ln(b / (d * p)) ELSE 0 END) AS score
    FROM compared
    WHERE a * d > b * c
)
SELECT collection, (row_number() OVER ranking)::INTEGER AS place, word, a AS count,
       b::BIGINT AS other_count, score
FROM scored
WINDOW ranking AS (PARTITION BY collection ORDER BY round(score, 6) DESC, word)
QUALIFY place <= 25
"""


def zipf_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each collection's word rank-frequency distribution."""
    counts = words.count_words_by_collection(
        read_table(spark, data_dir, "corpus_lines")
    )
    return profiles.fit_zipf(counts, "collection")


ZIPF_LAW_FIT_SQL = f"""
WITH {_COLLECTION_COUNTS},
points AS (
    SELECT collection, ln(a) AS y,
           ln(row_number() OVER (PARTITION BY collection ORDER BY a DESC)) AS x
    FROM collection_counts
)
SELECT collection, count(*) AS distinct_words, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM points
GROUP BY collection
HAVING count(DISTINCT y) > 1
"""


def spelling_variant_folding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of five or more letters to its canonical spelling."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return spelling.merge_spelling_variants(words.count_words(lines, Tokenizer.ALPHA))


SPELLING_VARIANT_FOLDING_SQL = f"""
WITH RECURSIVE {sql.TOKENS},
counts AS MATERIALIZED (
    SELECT word, count(*) AS count FROM tokens WHERE length(word) >= 5 GROUP BY word
),
parents AS MATERIALIZED (
    SELECT child.word, first(other.word ORDER BY other.count DESC, other.word) AS parent
    FROM (SELECT *, length(word) + unnest([-1, 0, 1]) AS size FROM counts) AS child
    JOIN counts AS other ON length(other.word) = child.size AND other.count >= 5 * child.count
    WHERE other.count >= 5 AND levenshtein(child.word, other.word) = 1
    GROUP BY child.word
),
climbs AS (
    SELECT word, count, word AS root, 0 AS hops FROM counts
    UNION ALL
    SELECT climbs.word, count, parent, hops + 1 FROM climbs JOIN parents ON parents.word = root
)
SELECT word, count, root, hops, (sum(count) OVER (PARTITION BY root))::BIGINT AS folded_count
FROM climbs
WHERE root NOT IN (SELECT word FROM parents)
"""
