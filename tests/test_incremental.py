"""Tests for repeated, out-of-order and interrupted incremental loads. All data is synthetic."""

from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallymill.errors import ConcurrentCommitError
from tallymill.incremental import (
    daily_totals,
    flow_table,
    flow_totals,
    index,
    store,
    word_counts,
)
from tallymill.incremental.store import Store, Table
from tallymill.jobs import stores
from tests.support import make_corpus_df, frame, rows, make_words_df, write_files

COUNTS = Table(
    "counts",
    "word string, count bigint",
    fold=lambda df: df.groupBy("word").agg(F.sum("count").alias("count")),
)


@contextmanager
def stopped_before_commit():
    failing_commit = patch.object(Store, "commit", side_effect=InterruptedError)
    with failing_commit, pytest.raises(InterruptedError):
        yield


def make_log_df(log_file, *flows):
    lines = [
        "1709251200000\t{}\td\tc\th\t1\t1\t{}\t{}\t200".format(*flow) for flow in flows
    ]
    return frame([(log_file, line) for line in lines], "log_file string, line string")


def test_deferred_upserts_are_visible_immediately_and_compaction_skips_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    writer = Store(spark, tmp_path)
    writer.upsert(
        COUNTS, spark.range(20_000).selectExpr("hex(id) AS word", "1 AS count")
    )
    [base_folder] = writer.folders(COUNTS)
    folder_counts = []
    for total in range(2, 7):
        writer.upsert(COUNTS, frame([("A", 1)], COUNTS.schema))
        writer.commit()
        assert rows(Store(spark, tmp_path).read(COUNTS).filter("word = 'A'")) == [
            ("A", total)
        ]
        folder_counts.append(len(writer.folders(COUNTS)))
    assert folder_counts == [2, 3, 2, 3, 2]
    assert writer.folders(COUNTS)[0] == base_folder
    assert len(writer.unused_folders(COUNTS)) == 6


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append(COUNTS, frame([("first", 1)], COUNTS.schema))
    second_writer.append(COUNTS, frame([("second", 1)], COUNTS.schema))
    first_writer.commit()
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit()
    assert rows(Store(spark, tmp_path).read(COUNTS)) == [("first", 1)]


def test_lifetime_totals_count_each_file_once_and_recover_from_interruption(
    spark, tmp_path
):
    monthly_totals = [("1", 10, 10), ("1", 1, 1), ("2", 5, 0)]
    archive_df = frame(monthly_totals, "phone string, up_flow bigint, down_flow bigint")
    mon_df = make_log_df("mon", ("1", 1, 2), ("1", 1, 2), ("9", "x", 1))
    tue_df = make_log_df("tue", ("3", -1, 4))
    for _ in range(2):
        flow_totals.add_archive(archive_df, tmp_path)
        flow_totals.add_logs(mon_df, tmp_path)
    with stopped_before_commit():
        flow_totals.add_logs(tue_df, tmp_path)
    committed = [("1", 13, 15, 28, "updated"), ("2", 5, 0, 5, "unchanged")]
    assert rows(flow_totals.read_totals(spark, tmp_path)) == committed

    flow_totals.add_logs(mon_df.union(tue_df), tmp_path)
    assert rows(flow_totals.read_totals(spark, tmp_path)) == [
        *committed,
        ("3", -1, 4, 3, "inserted"),
    ]


@pytest.mark.parametrize("loads", [[["gw1", "gw2"]], [["gw1"], ["gw2"]]], ids=len)
def test_same_named_logs_in_different_folders_are_each_loaded_once(
    spark, tmp_path, loads
):
    log_dir = tmp_path / "logs"
    store_dir = tmp_path / "root"
    for gateways in [*loads, []]:
        line_template = "1709251200000\t{}\td\tc\th\t1\t1\t1\t2\t200\n"
        write_files(
            log_dir,
            {f"{name}/day 1.log": line_template.format(name) for name in gateways},
        )
        stores.load_logs(spark, log_dir, store_dir)
        stores.add_logs_to_totals(spark, log_dir, store_dir)
    assert rows(flow_table.read_records(spark, store_dir).select("phone")) == [
        ("gw1",),
        ("gw2",),
    ]
    totals_df = flow_totals.read_totals(spark, store_dir)
    assert rows(totals_df.select("phone", "total_flow")) == [("gw1", 3), ("gw2", 3)]
    assert len(Store(spark, store_dir).folders(flow_totals.TOTALS)) == len(loads)
    assert Store(spark, store_dir).unused_folders(flow_totals.TOTALS) == []


def test_store_opens_latest_committed_version(spark, tmp_path):
    for version in range(20):
        writer = Store(spark, tmp_path)
        assert writer.state.version == version
        writer.commit()


def test_tables_sharing_a_store_track_loaded_files_independently(spark, tmp_path):
    flow_table.load_logs(make_log_df("mon", ("1", 1, 2)), tmp_path)
    flow_totals.add_logs(make_log_df("mon", ("1", 1, 2)), tmp_path)
    assert flow_table.read_records(spark, tmp_path).count() == 1
    assert rows(flow_totals.read_totals(spark, tmp_path)) == [
        ("1", 1, 2, 3, "inserted")
    ]


def test_every_log_line_is_loaded_or_quarantined_once(spark, tmp_path):
    lines = [
        (1, "gw", "1709251200001\t007\td\t\th\t1\t1\t+5\t6\t404"),
        (2, "gw", "soon\t007\t\tc\t\t\t\t1\t2"),
        (3, "gw", "1\t\td\tc\th\t1\t1\t5\t6\t200"),
        (4, "gw", None),
    ]
    with stopped_before_commit():
        flow_table.load_logs(frame(lines, "flow_log"), tmp_path)
    for _ in range(2):
        flow_table.load_logs(frame(lines, "flow_log"), tmp_path)

    event_time = datetime(2024, 3, 1, microsecond=1000)
    assert rows(flow_table.read_records(spark, tmp_path).drop("log_file")) == [
        (1, event_time, "007", "d", None, "h", 5, 6, 404, event_time.date()),
        (2, None, "007", None, "c", None, 1, 2, None, None),
    ]
    assert rows(flow_table.read_quarantine(spark, tmp_path)) == [
        ("gw", 3, lines[2][2], "no_phone"),
        ("gw", 4, None, "blank"),
    ]


def test_late_arriving_records_rewrite_only_affected_partition(spark, tmp_path):
    def march_timestamp(day):
        return day and datetime(2024, 3, day)

    def make_batch_df(received_day, *events):
        defaults = ("device", "cell", "host", 2, None, 200)
        records = [
            (1, march_timestamp(received_day), march_timestamp(day), phone, *defaults)
            for day, phone in events
        ]
        return frame(records, "flow_records")

    daily_totals.add_records(
        make_batch_df(2, (1, "1"), (2, "1"), (2, None)), tmp_path, "first"
    )
    initial_folders = set(Store(spark, tmp_path).folders(daily_totals.TOTALS))
    late_df = make_batch_df(5, (2, None), (2, None), (None, "1"))
    with stopped_before_commit():
        daily_totals.add_records(late_df, tmp_path, "second")
    for _ in range(2):
        daily_totals.add_records(late_df, tmp_path, "second")

    [unchanged_folder] = initial_folders & set(
        Store(spark, tmp_path).folders(daily_totals.TOTALS)
    )
    assert unchanged_folder.endswith("day=2024-03-01")
    assert rows(daily_totals.read_totals(spark, tmp_path)) == [
        (date(2024, 3, 1), "1", 1, 2, 0, march_timestamp(2)),
        (date(2024, 3, 2), None, 3, 6, 0, march_timestamp(5)),
        (date(2024, 3, 2), "1", 1, 2, 0, march_timestamp(2)),
    ]
    assert daily_totals.read_quarantine(spark, tmp_path).count() == 1


def test_word_count_merge_is_order_independent_and_idempotent(spark, tmp_path):
    int32_max = 2**31 - 1
    run_counts = [
        (1, "a", int32_max),
        (1, "a", int32_max),
        (2, "a", int32_max),
        (2, "b", -5),
    ]
    archive_df = frame(run_counts, "archive_word_counts")
    for _ in range(2):
        word_counts.add_text(make_corpus_df({"f/d": "A, c"}), tmp_path, "text")
        word_counts.add_saved_counts(archive_df, tmp_path, "runs")
    expected = [("a", 2 * int32_max, 1, 2 * int32_max + 1), ("c", 0, 1, 1)]
    assert rows(word_counts.read_counts(spark, tmp_path)) == expected
    assert rows(word_counts.read_quarantine(spark, tmp_path)) == [(2, "b", -5)]


def test_index_handles_out_of_order_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)

    def make_change(change_id, day, action, path, content=None):
        return (change_id, datetime(2024, 3, day), action, *path.split("/"), content)

    batches = [
        [
            make_change(1, 5, "delete", "one/notes"),
            make_change(2, 5, "put", "one/new", "the first"),
        ],
        [
            make_change(3, 4, "put", "one/notes", "stale"),
            make_change(4, 5, "put", "one/new", "Second\nold"),
        ],
        [make_change(5, 9, "touch", "two/notes"), make_change(6, 1, "put", "two/void")],
        [
            make_change(2, 5, "put", "one/new", "the first"),
            make_change(5, 9, "touch", "two/notes"),
        ],
    ]
    stop_words_df = make_words_df("the")
    lines_df = make_corpus_df(
        {"one/notes": "old gone", "two/notes": "old the", "two/void": "gone"}
    )
    index.initialize_index(lines_df, tmp_path, stop_words_df)
    with stopped_before_commit():
        index.apply_changes(
            frame(batches[0], "corpus_changes"), tmp_path, stop_words_df
        )
    for batch in batches:
        index.apply_changes(frame(batch, "corpus_changes"), tmp_path, stop_words_df)

    expected = [("old", "new", 1), ("old", "notes", 1), ("second", "new", 1)]
    assert rows(index.read_term_counts(spark, tmp_path)) == expected
    assert rows(index.read_quarantine(spark, tmp_path)) == [batches[2][0]]
