"""Subscriber traffic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.traffic import validate_logs
from tallymill.operators import linkage, logs, sessions, usage
from tallymill.plans.lineage import new_work_folder
from tallymill.queries import sql
from tallymill.sources.tables import read_table


def flow_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarantined log lines that would fail the traffic summary, with reasons."""
    lines = read_table(spark, data_dir, "flow_log")
    return validate_logs(spark, lines, new_work_folder(spark, "bad-log-lines")).drop(
        "line"
    )


BAD_LOG_LINES_SQL = f"""
WITH {sql.LOG_FIELDS}
SELECT line_id, log_file, field_count,
       CASE WHEN field_count = 0 THEN 'blank'
            WHEN field_count < 9 THEN 'short'
            WHEN up_flow IS NULL THEN 'bad_upload'
            ELSE 'bad_download' END AS reason
FROM log_fields
WHERE up_flow IS NULL OR down_flow IS NULL
"""


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and silently misaligned lines per log file to identify failing gateways."""
    return logs.log_file_quality(read_table(spark, data_dir, "flow_log"))


LOG_FILE_QUALITY_SQL = f"""
WITH {sql.LOG_FIELDS},
judged AS (
    SELECT log_file, up_flow IS NOT NULL AND down_flow IS NOT NULL AS is_good,
           list_position(string_split(line, chr(9)), '') BETWEEN 1 AND 9 AS has_gap
    FROM log_fields JOIN flow_log USING (line_id, log_file)
)
SELECT log_file, count(*) AS line_count, count(*) FILTER (NOT is_good) AS bad_lines,
       count(*) FILTER (is_good AND has_gap) AS shifted_lines
FROM judged
GROUP BY log_file
"""


def flow_summary_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw log traffic per subscriber, preserving empty fields when parsing."""
    lines = read_table(spark, data_dir, "flow_log")
    return logs.summarize_log(lines, lenient=True, keep_empty=True)


ALIGNED_FLOW_SUMMARY_SQL = f"""
WITH {sql.ALIGNED_LINES}
SELECT phone, {sql.FLOW_SUMS}, sum(up_flow + down_flow)::BIGINT AS total_flow
FROM aligned_lines
GROUP BY phone
"""


def flow_field_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much dropping empty log fields changes each subscriber's total."""
    return logs.field_shift_audit(read_table(spark, data_dir, "flow_log"))


FIELD_SHIFT_AUDIT_SQL = f"""
WITH {sql.LOG_TOTALS}, {sql.ALIGNED_LINES},
aligned AS (
    SELECT phone, sum(up_flow + down_flow)::BIGINT AS total FROM aligned_lines GROUP BY phone
)
SELECT phone, coalesce(total_flow, 0) AS shifted_total, coalesce(total, 0) AS aligned_total,
       shifted_total - aligned_total AS difference
FROM log_totals FULL JOIN aligned USING (phone)
"""


def subscriber_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subscribers in the raw logs by descending traffic, with a running total."""
    lines = read_table(spark, data_dir, "flow_log")
    return logs.rank_subscribers(logs.summarize_log(lines, lenient=True))


SUBSCRIBER_RANKING_SQL = f"""
WITH {sql.LOG_TOTALS}
SELECT row_number() OVER ranking AS place, phone, total_flow,
       (sum(total_flow) OVER ranking)::BIGINT AS running_total
FROM log_totals
WINDOW ranking AS (ORDER BY total_flow DESC, phone)
"""

_DAILY_VOLUMES = f"""{sql.TIMED_RECORDS},
daily AS (SELECT phone, day, sum(volume)::BIGINT AS volume FROM timed_records GROUP BY ALL)"""


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic per subscriber, with rolling seven-day and month-to-date totals."""
    return usage.daily_usage(read_table(spark, data_dir, "flow_records"))


DAILY_USAGE_SQL = f"""
WITH {_DAILY_VOLUMES}
SELECT phone, day, volume,
       (sum(volume) OVER (
           PARTITION BY phone ORDER BY day RANGE INTERVAL 6 DAY PRECEDING
       ))::BIGINT AS week_volume,
       (sum(volume) OVER (
           PARTITION BY phone, date_trunc('month', day) ORDER BY day
       ))::BIGINT AS month_volume
FROM daily
"""


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a subscriber's traffic exceeded ten times their daily median."""
    return usage.usage_spikes(read_table(spark, data_dir, "flow_records"))


USAGE_SPIKES_SQL = f"""
WITH {_DAILY_VOLUMES}
SELECT phone, day, volume, median(volume::DOUBLE) OVER (PARTITION BY phone) AS median_volume,
       count(*) OVER (PARTITION BY phone) AS active_days
FROM daily
QUALIFY active_days >= 7 AND median_volume > 0 AND volume > 10 * median_volume
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and active subscribers by day and cell, with subtotals and a grand total."""
    return usage.traffic_rollup(read_table(spark, data_dir, "flow_records"))


TRAFFIC_ROLLUP_SQL = f"""
SELECT ['day_cell', 'day', 'cell', 'all'][grouping(day, cell) + 1] AS level, day, cell,
       count(*) AS record_count, count(DISTINCT phone) AS phone_count, {sql.FLOW_SUMS},
       sum(volume)::BIGINT AS total_flow
FROM (SELECT *, event_time::DATE AS day, {sql.VOLUME} AS volume FROM flow_records)
GROUP BY CUBE (day, cell)
HAVING count(*) > 0
"""


def top_hosts_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's top three hosts by traffic volume."""
    return usage.top_hosts(read_table(spark, data_dir, "flow_records"))


TOP_HOSTS_SQL = f"""
WITH volumes AS (
    SELECT phone, lower(host) AS host, sum({sql.VOLUME})::BIGINT AS volume
    FROM flow_records
    WHERE phone IS NOT NULL
    GROUP BY 1, 2
)
SELECT phone, (row_number() OVER ranking)::INTEGER AS place, host, volume,
       CASE WHEN whole > 0 THEN volume / whole END AS share
FROM (SELECT *, sum(volume) OVER (PARTITION BY phone) AS whole FROM volumes)
WHERE host IS NOT NULL
WINDOW ranking AS (PARTITION BY phone ORDER BY volume DESC, host)
QUALIFY place <= 3
"""


def host_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, subscriber count and error rate per host."""
    return usage.host_report(read_table(spark, data_dir, "flow_records"))


HOST_TRAFFIC_SQL = f"""
SELECT lower(host) AS host, count(*) AS record_count, count(DISTINCT phone) AS phone_count,
       {sql.FLOW_SUMS}, avg((status >= 400)::INTEGER) AS error_share
FROM flow_records
GROUP BY 1
"""


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's activity and aggregate traffic per session."""
    return sessions.sessionize(read_table(spark, data_dir, "flow_records"))


SUBSCRIBER_SESSIONS_SQL = f"""
WITH {sql.TIMED_RECORDS}, {sql.sessions_cte("timed_records")}
SELECT * FROM sessions
"""


def subscriber_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most traffic for each subscriber."""
    return sessions.peak_windows(read_table(spark, data_dir, "flow_records"))


PEAK_HOUR_SQL = f"""
WITH {sql.TIMED_RECORDS},
hours AS (
    SELECT phone, event_time AS peak_end, (sum(volume) OVER sliding)::BIGINT AS peak_volume,
           count(*) OVER sliding AS record_count
    FROM timed_records
    WINDOW sliding AS (
        PARTITION BY phone ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING
    )
)
SELECT * FROM hours
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY peak_volume DESC, peak_end) = 1
"""


def monthly_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify new, churned and retained subscribers between successive saved monthly summaries."""
    return usage.monthly_change(read_table(spark, data_dir, "archive_flow_totals"))


MONTHLY_USAGE_CHANGE_SQL = """
WITH totals AS (SELECT phone, month_start, up_flow + down_flow AS total FROM archive_flow_totals),
steps AS (
    SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS month_before
    FROM (SELECT DISTINCT month_start FROM totals)
    QUALIFY month_before IS NOT NULL
),
later AS (
    SELECT month_start, phone, total AS total_flow FROM steps JOIN totals USING (month_start)
),
earlier AS (
    SELECT steps.month_start, phone, total AS previous_total
    FROM steps JOIN totals ON totals.month_start = month_before
)
SELECT month_start, phone, total_flow, previous_total,
       coalesce(total_flow, 0) - coalesce(previous_total, 0) AS difference,
       CASE WHEN previous_total IS NULL THEN 'new'
            WHEN total_flow IS NULL THEN 'gone'
            ELSE 'stayed' END AS movement
FROM later FULL JOIN earlier USING (month_start, phone)
"""


def linked_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's connected component via shared devices, with the component's traffic."""
    return linkage.linked_subscribers(read_table(spark, data_dir, "flow_records"))


LINKED_SUBSCRIBERS_SQL = f"""
WITH RECURSIVE
pairings AS MATERIALIZED (SELECT DISTINCT phone, device FROM flow_records WHERE phone IS NOT NULL),
reach AS (
    SELECT phone, phone AS reached FROM pairings
    UNION
    SELECT reach.phone, other.phone
    FROM reach JOIN pairings AS one ON one.phone = reached
    JOIN pairings AS other ON other.device = one.device
),
volumes AS (SELECT phone, sum({sql.VOLUME}) AS volume FROM flow_records GROUP BY phone)
SELECT phone, group_phone, count(*) OVER members AS group_size,
       (sum(volume) OVER members)::BIGINT AS group_volume
FROM (SELECT phone, min(reached) AS group_phone FROM reach GROUP BY phone)
JOIN volumes USING (phone)
WINDOW members AS (PARTITION BY group_phone)
"""
