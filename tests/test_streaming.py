"""Test streaming queries against plain Python results across micro-batches, crashes and restarts."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from shutil import copytree, ignore_patterns
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.incremental.index import read_file_counts
from tallymill.incremental.store import Store
from tallymill.operators.logs import bad_log_lines, summarize_log
from tallymill.operators.words import word_frequencies
from tallymill.sources.tables import SCHEMAS, read_table
from tallymill.streaming import billing, sources, traffic, words
from tests.support import arrow_table, sort_rows, rows, make_words_df, write_files

MAX_DELAY = timedelta(hours=2)
SESSION_GAP = timedelta(minutes=30)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream rows in four batches, crashing before the second commit and after the third."""
    input_dir = tmp_path / "inbox"
    root = tmp_path / "root"
    input_dir.mkdir()
    original_commit = Store.commit

    def crash_on_commit(after_commit, store):
        if after_commit:
            original_commit(store)
        raise InterruptedError

    def run_batches(start_query, input_rows, *, table=None, open_stream=None):
        open_stream = open_stream or partial(sources.stream_table, table=table)
        for i, after_commit in enumerate([None, False, True, None]):
            batch = input_rows[
                i * len(input_rows) // 4 : (i + 1) * len(input_rows) // 4
            ]
            if table:
                pq.write_table(
                    arrow_table(batch, SCHEMAS[table]), input_dir / f"{i}.parquet"
                )
            else:
                write_files(
                    input_dir,
                    {f"{i}.txt": "".join(f"{line or ''}\n" for line in batch)},
                )
            if after_commit is not None:
                failing_commit = partial(crash_on_commit, after_commit)
                with (
                    patch.object(
                        Store, "commit", autospec=True, side_effect=failing_commit
                    ),
                    pytest.raises(StreamingQueryException, match="InterruptedError"),
                ):
                    start_query(open_stream(spark, input_dir), root).awaitTermination()
            start_query(open_stream(spark, input_dir), root).awaitTermination()
        return root

    return run_batches


@pytest.fixture(scope="module")
def records(spark, awkward_dir):
    return (
        read_table(spark, awkward_dir, "flow_records").orderBy("received_at").collect()
    )


@pytest.fixture(scope="module")
def changes(spark, awkward_dir):
    change_rows = read_table(spark, awkward_dir, "corpus_changes").collect()
    return random.Random(5).sample(change_rows, len(change_rows))


def is_on_time(record):
    return (
        record.event_time is not None
        and record.received_at - record.event_time <= MAX_DELAY
    )


def tokenize_without_stop_words(content):
    return [
        word for word in re.findall("[a-z]+", (content or "").lower()) if word != "the"
    ]


def test_word_frequency(spark, awkward_dir, replay):
    lines = read_table(spark, awkward_dir, "corpus_lines")
    stop_words = make_words_df("the", None)
    start = partial(words.start_word_frequency, stop_words=stop_words)
    root = replay(
        start, [row.text for row in lines.collect()], open_stream=sources.stream_lines
    )
    assert rows(words.read_word_frequency(spark, root)) == rows(
        word_frequencies(lines, stop_words)
    )


def test_flow_summary(spark, awkward_dir, replay):
    log_df = read_table(spark, awkward_dir, "flow_log")
    lines = [row.line for row in log_df.collect()]
    root = replay(
        traffic.start_flow_summary, lines, open_stream=sources.stream_log_lines
    )

    summary_df = traffic.read_flow_summary(spark, root)
    bad_df = traffic.BAD_LINES.read(spark, root)
    assert rows(summary_df.drop("line_count")) == rows(
        summarize_log(log_df, lenient=True)
    )
    assert rows(bad_df.select("reason")) == rows(bad_log_lines(log_df).select("reason"))
    assert sum(row.line_count for row in summary_df.collect()) + bad_df.count() == len(
        lines
    )


def test_hourly_traffic(spark, records, replay):
    root = replay(traffic.start_hourly_traffic, records, table="flow_records")
    groups = defaultdict(list)
    for record in filter(is_on_time, records):
        hour = record.event_time.replace(minute=0, second=0, microsecond=0)
        groups[hour, record.cell].append(
            (1, record.up_flow or 0, record.down_flow or 0)
        )
    expected = [(*key, *map(sum, zip(*metrics))) for key, metrics in groups.items()]
    assert rows(traffic.read_hourly_traffic(spark, root)) == sort_rows(expected)
    late_records = [tuple(record) for record in records if not is_on_time(record)]
    assert rows(traffic.LATE_RECORDS.read(spark, root)) == sort_rows(late_records)


@pytest.mark.parametrize("shuffled", [False, True])
def test_sessions(spark, records, replay, shuffled):
    sessions = []
    eligible = [
        record for record in records if record.phone is not None and is_on_time(record)
    ]
    for record in sorted(
        eligible, key=lambda record: (record.phone, record.event_time)
    ):
        phone = record.phone
        event_time = record.event_time
        start_time, count, volume = event_time, 0, 0
        if (
            sessions
            and sessions[-1][0] == phone
            and event_time - sessions[-1][2] <= SESSION_GAP
        ):
            _, start_time, _, count, volume = sessions.pop()
        volume += (record.up_flow or 0) + (record.down_flow or 0)
        sessions.append((phone, start_time, event_time, count + 1, volume))

    input_rows = random.Random(2).sample(records, len(records)) if shuffled else records
    root = replay(traffic.start_sessions, input_rows, table="flow_records")
    assert rows(traffic.read_sessions(spark, root)) == sessions


def test_first_deliveries_deduplicates_redelivered_records(spark, records, replay):
    first_by_id = {}
    for r in records:
        first_by_id.setdefault(r.record_id, (*r[:4], r.up_flow, r.down_flow))
    root = replay(billing.start_first_deliveries, records * 2, table="flow_records")
    assert rows(billing.FIRST_DELIVERIES.read(spark, root)) == sort_rows(
        first_by_id.values()
    )


def test_first_deliveries_keeps_earliest_record_within_batch(spark, tmp_path, records):
    input_dir = tmp_path / "inbox"
    root = tmp_path / "root"
    input_dir.mkdir()
    pq.write_table(
        arrow_table(records[::-1], SCHEMAS["flow_records"]), input_dir / "all.parquet"
    )
    stream_df = sources.stream_table(spark, input_dir, "flow_records")
    billing.start_first_deliveries(stream_df, root).awaitTermination()
    actual = billing.FIRST_DELIVERIES.read(spark, root).select(
        "record_id", "received_at"
    )
    assert dict(rows(actual)) == {
        record.record_id: record.received_at for record in records[::-1]
    }


def test_quota_alerts(spark, records, replay):
    totals, alert_times = Counter(), {}
    for record in (record for record in records if record.phone is not None):
        phone_month = (record.phone, record.received_at.date().replace(day=1))
        totals[phone_month] += max(record.up_flow or 0, 0) + max(
            record.down_flow or 0, 0
        )
        for limit in (
            limit for limit in billing.QUOTA_LIMITS if totals[phone_month] >= limit
        ):
            alert_times.setdefault((*phone_month, limit), record.received_at)
    root = replay(billing.start_quota_alerts, records, table="flow_records")
    expected = sorted(
        (*alert_key, timestamp) for alert_key, timestamp in alert_times.items()
    )
    assert rows(billing.QUOTA_ALERTS.read(spark, root)) == expected


def test_index_updates(spark, changes, replay):
    valid_changes = [change for change in changes if change.action in ("put", "delete")]
    latest_changes = {
        (change.folder, change.doc): change
        for change in sorted(valid_changes, key=lambda c: (c.changed_at, c.change_id))
    }
    expected = [
        (word, *file_key, count, change.change_id)
        for file_key, change in latest_changes.items()
        if change.action == "put"
        for word, count in Counter(tokenize_without_stop_words(change.content)).items()
    ]
    start = partial(words.start_index_updates, stop_words=make_words_df("the"))
    root = replay(start, changes, table="corpus_changes")
    assert rows(read_file_counts(spark, root)) == sorted(expected)


def test_trending_words(spark, changes, replay):
    daily_counts = defaultdict(Counter)
    for change in {change for change in changes if change.action == "put"}:
        daily_counts[change.changed_at.date()].update(
            tokenize_without_stop_words(change.content)
        )
    expected = []
    for day, counts in daily_counts.items():
        prev_counts = daily_counts.get(day - timedelta(1), Counter())
        top_increases = sorted(
            (counts - prev_counts).items(), key=lambda kv: (-kv[1], kv[0])
        )[:10]
        for rank, (word, _) in enumerate(top_increases, start=1):
            expected.append((day, rank, word, counts[word], prev_counts[word]))
    start = partial(words.start_trending_words, stop_words=make_words_df("the"))
    root = replay(start, changes, table="corpus_changes")
    assert rows(words.read_trending_words(spark, root)) == sorted(expected)


def test_single_key_batch_does_not_rewrite_existing_rows(spark, tmp_path):
    timestamp = datetime(2024, 3, 1)
    streams = {
        "flow_records": (traffic.start_sessions, traffic.SESSIONS),
        "corpus_changes": (words.start_trending_words, words.DAILY_COUNTS),
    }
    for batch_id, key in enumerate(["first", "second"]):
        new_rows = [
            (batch_id, timestamp, timestamp, key),
            (batch_id, timestamp, "put", "f", "d", key),
        ]
        for (source, (start, table)), row in zip(streams.items(), new_rows):
            input_dir = tmp_path / source
            root = tmp_path / table.name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table([row], SCHEMAS[source]), input_dir / f"{batch_id}.parquet"
            )
            start(
                sources.stream_table(spark, input_dir, table=source), root
            ).awaitTermination()
            assert spark.read.parquet(str(root / table.name)).count() == batch_id + 1
    assert words.read_trending_words(spark, root, since=timestamp.date()).count() == 2


def test_running_stream_processes_new_files_without_restart(spark, tmp_path):
    source = write_files(tmp_path / "inbox", {"1.txt": "red"})
    root = tmp_path / "root"
    query = words.start_word_frequency(
        sources.stream_lines(spark, source), root, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert rows(words.read_word_frequency(spark, root)) == [("red", 1)]
        write_files(source, {"_arriving": "Red blue"})
        (source / "_arriving").rename(source / "2.txt")
        query.processAllAvailable()
        assert rows(words.read_word_frequency(spark, root)) == [("blue", 1), ("red", 2)]
    finally:
        query.stop()


def test_stream_with_new_checkpoint_rejects_existing_store(spark, tmp_path):
    lines = sources.stream_lines(
        spark, write_files(tmp_path / "inbox", {"1.txt": "red"})
    )
    words.start_word_frequency(lines, tmp_path / "root").awaitTermination()
    root_copy = copytree(
        tmp_path / "root", tmp_path / "copy", ignore=ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match=r"errors\.ForeignStoreError: "):
        words.start_word_frequency(lines, root_copy).awaitTermination()
    assert rows(words.read_word_frequency(spark, root_copy)) == [("red", 1)]
