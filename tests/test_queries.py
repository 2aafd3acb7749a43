"""Test the named queries against their DuckDB reference SQL."""

import pytest

from tallymill.jobs.named import QUERIES
from tallymill.queries import estimates, files, index, phrases, search, traffic, words
from tallymill.session import session_settings
from tests.support import assert_same_table, data_dir, run_sql

REFERENCE_SQL = {
    words.word_ranking: words.WORD_RANKING_SQL,
    words.sequence_counts_write: words.WORD_FREQUENCIES_SQL,
    words.word_counts_merge: words.MERGED_WORD_COUNTS_SQL,
    words.normalize_lines: words.NORMALIZED_LINES_SQL,
    words.tokenizer_comparison: words.TOKENIZER_COMPARISON_SQL,
    words.document_statistics: words.DOCUMENT_STATISTICS_SQL,
    words.stop_list_audit: words.STOP_LIST_AUDIT_SQL,
    words.stop_word_candidates: words.STOP_WORD_CANDIDATES_SQL,
    words.min_count_sweep: words.MIN_COUNT_SWEEP_SQL,
    words.top_words_by_source: words.TOP_WORDS_BY_SOURCE_SQL,
    words.collection_keywords: words.COLLECTION_KEYWORDS_SQL,
    words.zipf_law_fit: words.ZIPF_LAW_FIT_SQL,
    words.spelling_variant_folding: words.SPELLING_VARIANT_FOLDING_SQL,
    phrases.ngram_counts: phrases.NGRAM_COUNTS_SQL,
    phrases.word_collocations: phrases.WORD_COLLOCATIONS_SQL,
    phrases.word_graph_rank: phrases.WORD_GRAPH_RANK_SQL,
    phrases.recurring_phrases: phrases.RECURRING_PHRASES_SQL,
    index.index_term_counts: index.INDEX_TERM_COUNTS_SQL,
    index.term_counts_all_words: index.ALL_TERM_COUNTS_SQL,
    index.saved_counts_compaction: index.COMPACTED_COUNTS_SQL,
    index.index_apply_changes: index.CHANGED_INDEX_SQL,
    index.term_dictionary: index.TERM_DICTIONARY_SQL,
    index.blocked_postings: index.BLOCKED_POSTINGS_SQL,
    index.positional_index: index.POSITIONAL_INDEX_SQL,
    index.prefix_completions: index.PREFIX_COMPLETIONS_SQL,
    index.tfidf_keywords: index.TFIDF_KEYWORDS_SQL,
    search.boolean_search: search.BOOLEAN_SEARCH_SQL,
    search.bm25_search: search.BM25_SEARCH_SQL,
    search.phrase_search: search.PHRASE_SEARCH_SQL,
    search.proximity_search: search.PROXIMITY_SEARCH_SQL,
    search.keyword_in_context: search.KEYWORD_IN_CONTEXT_SQL,
    search.spelling_suggestions: search.SPELLING_SUGGESTIONS_SQL,
    traffic.flow_log_validation: traffic.BAD_LOG_LINES_SQL,
    traffic.log_file_quality: traffic.LOG_FILE_QUALITY_SQL,
    traffic.flow_summary_aligned: traffic.ALIGNED_FLOW_SUMMARY_SQL,
    traffic.flow_field_shift_audit: traffic.FIELD_SHIFT_AUDIT_SQL,
    traffic.subscriber_ranking: traffic.SUBSCRIBER_RANKING_SQL,
    traffic.subscriber_daily_usage: traffic.DAILY_USAGE_SQL,
    traffic.usage_spikes: traffic.USAGE_SPIKES_SQL,
    traffic.traffic_rollup: traffic.TRAFFIC_ROLLUP_SQL,
    traffic.top_hosts_per_subscriber: traffic.TOP_HOSTS_SQL,
    traffic.host_traffic_report: traffic.HOST_TRAFFIC_SQL,
    traffic.subscriber_sessions: traffic.SUBSCRIBER_SESSIONS_SQL,
    traffic.subscriber_peak_hour: traffic.PEAK_HOUR_SQL,
    traffic.monthly_usage_change: traffic.MONTHLY_USAGE_CHANGE_SQL,
    traffic.linked_subscribers: traffic.LINKED_SUBSCRIBERS_SQL,
    files.folder_usage: files.FOLDER_USAGE_SQL,
    files.export_files_job: files.EXPORT_REPORT_SQL,
    estimates.approx_heavy_subscribers: estimates.HEAVY_SUBSCRIBERS_SQL,
}

parametrize_sql_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def assert_matches_sql(spark, query, input_dir):
    assert_same_table(
        query(spark, input_dir).toArrow(), run_sql(REFERENCE_SQL[query], input_dir)
    )


@parametrize_sql_queries
def test_matches_sql(spark, query):
    assert_matches_sql(spark, query, data_dir("sf0.001"))


@parametrize_sql_queries
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, query
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0)] if name == "approx_vocabulary_size" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
