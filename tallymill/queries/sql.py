"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

_ALPHA_WORDS = "regexp_extract_all(lower({}), '[a-z]+')"
_PUNCT_WORDS = r"regexp_extract_all(lower({}), '[^\x20-\x2E:;?\]\t\r\n\f]+')"
_RAW_WORDS = r"regexp_extract_all({}, '[^ \r\n]+')"
_LONG = (
    "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"
)

alpha_words = _ALPHA_WORDS.format
punct_words = _PUNCT_WORDS.format
raw_words = _RAW_WORDS.format
strict_long = _LONG.format

ANY_STOP_WORD = "(SELECT entry FROM stop_lists WHERE entry IS NOT NULL)"
INDEX_STOP_WORD = "(SELECT entry FROM stop_lists WHERE entry IS NOT NULL AND list_name = 'stopword.txt')"
NONEMPTY_FIELDS = "list_filter(string_split(line, chr(9)), lambda field: field <> '')"
POSTINGS = "string_agg(doc || '-->' || count || ' ', '' ORDER BY doc, count)"
VOLUME = "coalesce(up_flow, 0) + coalesce(down_flow, 0)"
BILLABLE_VOLUME = (
    "greatest(coalesce(up_flow, 0), 0) + greatest(coalesce(down_flow, 0), 0)"
)
FLOW_SUMS = "coalesce(sum(up_flow), 0)::BIGINT AS up_flow, coalesce(sum(down_flow), 0)::BIGINT AS down_flow"

LINE_WORDS = f"""
line_words AS (SELECT line_id, folder, doc, {alpha_words("text")} AS words FROM corpus_lines)"""

TOKENS = f"""{LINE_WORDS},
tokens AS (
    SELECT line_id, folder, doc, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM line_words
)"""

POSITIONS = f"""{TOKENS},
positions AS (
    SELECT folder, doc, word,
           row_number() OVER (PARTITION BY folder, doc ORDER BY line_id, word_no) AS position
    FROM tokens
)"""

FILTERED_TOKENS = f"""{TOKENS},
kept_tokens AS (SELECT * FROM tokens WHERE word NOT IN {INDEX_STOP_WORD})"""

TERM_COUNTS = f"""{FILTERED_TOKENS},
term_counts AS (SELECT word, doc, count(*) AS count FROM kept_tokens GROUP BY word, doc)"""

FREQUENCIES = f"""
frequencies AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest({punct_words("text")}) AS word FROM corpus_lines)
    GROUP BY word
)"""

FILTERED_FREQUENCIES = f"""{FREQUENCIES},
kept_frequencies AS (SELECT * FROM frequencies WHERE word NOT IN {ANY_STOP_WORD})"""

LOG_FIELDS = f"""
log_fields AS (
    SELECT line_id, log_file, coalesce(len(f), 0)::INTEGER AS field_count, f[2] AS phone,
           {strict_long("f[8]")} AS up_flow, {strict_long("f[9]")} AS down_flow
    FROM (SELECT *, {NONEMPTY_FIELDS} AS f FROM flow_log)
)"""

LOG_TOTALS = f"""{LOG_FIELDS},
log_totals AS (
    SELECT phone, count(*) AS line_count, {FLOW_SUMS},
           sum(up_flow + down_flow)::BIGINT AS total_flow
    FROM log_fields
    WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
    GROUP BY phone
)"""

ALIGNED_LINES = f"""
aligned_lines AS (
    SELECT * FROM (
        SELECT line_id, f, f[2] AS phone,
               {strict_long("f[8]")} AS up_flow, {strict_long("f[9]")} AS down_flow
        FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM flow_log)
    )
    WHERE phone <> '' AND up_flow IS NOT NULL AND down_flow IS NOT NULL
)"""

SAVED_TERMS = f"""
saved_terms AS (
    SELECT * FROM (
        SELECT run_id, regexp_extract(f[1], '^(.*?)-->(.*)$', 1) AS word,
               regexp_extract(f[1], '^(.*?)-->(.*)$', 2) AS doc, {strict_long("f[2]")} AS count
        FROM (SELECT run_id, {NONEMPTY_FIELDS} AS f FROM archive_term_lines)
    )
    WHERE word <> '' AND doc <> '' AND count IS NOT NULL
)"""

LATEST_CHANGES = """
deciding_changes AS (
    SELECT * FROM corpus_changes
    WHERE action IN ('put', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY folder, doc ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""

TIMED_RECORDS = f"""
timed_records AS (
    SELECT *, event_time::DATE AS day, {VOLUME} AS volume
    FROM flow_records
    WHERE phone IS NOT NULL AND event_time IS NOT NULL
)"""


def sessions_cte(source_cte: str) -> str:
    """Build a `sessions` CTE that sessionizes `source_cte` with a 30-minute inactivity gap."""
    return f"""
sessions AS (
    SELECT phone, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS record_count, {FLOW_SUMS}
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY phone ORDER BY event_time) AS session
        FROM (
            SELECT *, coalesce(
                event_time - lag(event_time) OVER (PARTITION BY phone ORDER BY event_time)
                > INTERVAL 30 MINUTE, false
            )::INTEGER AS opens
            FROM {source_cte}
        )
    )
    GROUP BY phone, session
)"""
