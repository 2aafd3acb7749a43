"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tallymill.cli import COMMANDS, main
from tallymill.incremental import flow_totals
from tallymill.streaming.words import read_word_frequency
from tests.support import data_dir, frame, rows, write_files, read_output_lines


def run_cli(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(command, "--help")
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_ranking_with_repeated_options(tmp_path):
    write_files(tmp_path, {"text": "a a a b b c c d", "one": "a", "two": "b"})
    stop_files = ["-skip", tmp_path / "one", "--stop-file", tmp_path / "two"]
    thresholds = ["-greater", 9, "--min-count", 2]
    assert (
        run_cli(
            "rank-words", tmp_path / "text", tmp_path / "out", *stop_files, *thresholds
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["2\tc"]


def test_failure_returns_nonzero_exit_code(tmp_path, capsys):
    write_files(tmp_path, {"text": "a"})
    assert run_cli("word-count", tmp_path / "text", tmp_path / "out") == 0
    assert run_cli("word-count", tmp_path / "text", tmp_path / "out") == 1
    assert "already exists" in capsys.readouterr().err
    assert run_cli("flow-summary", tmp_path / "text", tmp_path / "flows") == 1
    assert run_cli("query", "no_such_query", tmp_path, tmp_path / "result") == 1


def test_log_layout_option(spark, tmp_path):
    write_files(tmp_path, {"log": "555\t1\t2"})
    layout = ["--layout", "phone=0,up_flow=1,down_flow=2"]
    assert (
        run_cli("add-logs-to-totals", tmp_path / "log", tmp_path / "root", *layout) == 0
    )
    assert rows(flow_totals.read_totals(spark, tmp_path / "root")) == [
        ("555", 1, 2, 3, "inserted")
    ]


def snapshot(spark, name, root):
    assert run_cli("snapshot", name, root, f"{root}-snapshot") == 0
    return spark.read.parquet(f"{root}-snapshot")


def test_change_feed_updates_stored_index(spark, tmp_path):
    corpus_dir = write_files(tmp_path / "tree", {"a/x": "old", "b/x": "kept"})
    root = tmp_path / "root"
    changes_df = frame(
        [(1, datetime(2024, 3, 1), "put", "a", "x", "New")], "corpus_changes"
    )
    changes_df.write.parquet(str(tmp_path / "feed"))
    assert run_cli("snapshot", "index", root, tmp_path / "too-early") == 1
    assert run_cli("start-index", corpus_dir, root) == 0
    assert run_cli("apply-index-changes", tmp_path / "feed", root) == 0
    assert rows(snapshot(spark, "index", root)) == [("kept", "x", 1), ("new", "x", 1)]


def test_named_loads_are_idempotent(spark, tmp_path, awkward_dir):
    records_path = f"{awkward_dir}/flow_records.parquet"
    write_files(tmp_path, {"text": "a A"})
    for _ in range(2):
        assert (
            run_cli("add-word-counts", tmp_path / "text", tmp_path / "words", "monday")
            == 0
        )
        assert (
            run_cli("add-daily-records", records_path, tmp_path / "days", "monday") == 0
        )
    assert rows(snapshot(spark, "word_counts", tmp_path / "words")) == [("a", 0, 2, 2)]
    totals = snapshot(spark, "daily_totals", tmp_path / "days").collect()
    timestamped_df = spark.read.parquet(records_path).dropna(subset="event_time")
    assert sum(row.record_count for row in totals) == timestamped_df.count()


def test_named_query(spark, tmp_path):
    assert run_cli("query", "folder_usage", data_dir("sf0.001"), tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_named_stream(spark, tmp_path):
    write_files(tmp_path, {"inbox/1": "a b", "inbox/2": "b c", "stop": "a"})
    options = ["--stop-file", tmp_path / "stop", "--max-batch-bytes", 4]
    assert (
        run_cli(
            "stream", "word_frequency", tmp_path / "inbox", tmp_path / "root", *options
        )
        == 0
    )
    assert rows(read_word_frequency(spark, tmp_path / "root")) == [("b", 2), ("c", 1)]
