"""Tests for the jobs that process raw traffic logs. All log lines are synthetic."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException

from tallymill.errors import OutputExistsError
from tallymill.incremental.flow_table import read_records
from tallymill.jobs import stores, traffic
from tallymill.operators.logs import LogLayout, summarize_log
from tallymill.sources.saved import read_flow_summary
from tests.support import frame, rows, write_files, read_output_lines

VALID_LINES = [
    "t1\t900\ta\tb\tc\td\t3\t10\t100\t200",
    "t2\t900\ta\tb\tc\td\t4\t+5\t50\t200",
    "t3\t1000\ta\tb\tc\t\t2\t7\t70\t200",
    "t4\t007\ta\tb\tc\td\t1\t3000000000\t-1\t200",
]
INVALID_LINE_REASONS = {
    "": "blank",
    "t5\t900\ta": "short",
    "t6\t900\ta\tb\tc\td\t1\t1.5\t2": "bad_upload",
    "t7\t900\ta\tb\tc\td\t1\t 12 \t2": "bad_upload",
    "t8\t900\ta\tb\tc\td\t1\t2\t9223372036854775808": "bad_download",
}
SUMMARY = ["007\t3000000000\t-1\t2999999999", "1000\t70\t200\t270", "900\t15\t150\t165"]


def write_log_folder(tmp_path, lines):
    return write_files(tmp_path / "logs", {"gw.dat": "\n".join(lines) + "\n"})


def test_summary_is_sorted_by_phone_and_never_overwritten(spark, tmp_path):
    log_dir = write_log_folder(tmp_path, VALID_LINES)
    output = tmp_path / "out"
    traffic.flow_summary(spark, log_dir, output)
    with pytest.raises(OutputExistsError):
        traffic.flow_summary(spark, log_dir, output)
    assert read_output_lines(output) == SUMMARY
    assert rows(read_flow_summary(spark, output))[-1] == ("900", 15, 150, 165)


def test_keep_empty_preserves_field_positions(spark, tmp_path):
    traffic.flow_summary(
        spark,
        write_log_folder(tmp_path, VALID_LINES),
        tmp_path / "out",
        keep_empty=True,
    )
    assert "1000\t7\t70\t77" in read_output_lines(tmp_path / "out")


def test_field_positions_are_configurable(spark, tmp_path):
    layout = LogLayout(phone=2, up_flow=0, down_flow=1)
    traffic.flow_summary(
        spark, write_log_folder(tmp_path, ["1\t2\t555"]), tmp_path / "out", layout
    )
    assert read_output_lines(tmp_path / "out") == ["555\t1\t2\t3"]


@pytest.mark.parametrize("line", INVALID_LINE_REASONS)
def test_invalid_line_fails_job_and_leaves_no_output(spark, tmp_path, line):
    with pytest.raises(PySparkException, match=INVALID_LINE_REASONS[line]):
        traffic.flow_summary(
            spark, write_log_folder(tmp_path, [*VALID_LINES, line]), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_validation_survives_column_pruning():
    lines_df = frame(
        [(line,) for line in [*VALID_LINES, *list(INVALID_LINE_REASONS)[2:]]],
        "line string",
    )
    with pytest.raises(PySparkException, match="bad line"):
        summarize_log(lines_df).select("phone").collect()


def test_lenient_mode_drops_exactly_the_quarantined_lines(spark, tmp_path):
    log_dir = write_log_folder(tmp_path, [*VALID_LINES, *INVALID_LINE_REASONS])
    traffic.flow_summary(spark, log_dir, tmp_path / "out", lenient=True)
    assert read_output_lines(tmp_path / "out") == SUMMARY
    quarantined_df = traffic.validate_logs(spark, log_dir, tmp_path / "bad")
    assert dict(rows(quarantined_df.select("line", "reason"))) == INVALID_LINE_REASONS


@pytest.mark.parametrize(
    "modified", [999, 1000, 1001], ids=["older", "as old", "younger"]
)
def test_load_logs_skips_already_ingested_files(spark, tmp_path, modified):
    log_dir = write_files(
        tmp_path / "logs", {"old log.gz": gzip.compress(VALID_LINES[0].encode())}
    )
    stores.load_logs(spark, log_dir, tmp_path / "root")
    write_files(log_dir, {"old log.gz": "no longer readable", "new": VALID_LINES[1]})
    os.utime(log_dir / "new", (0, 1000))
    os.utime(log_dir / "old log.gz", (0, modified))
    stores.load_logs(spark, log_dir, tmp_path / "root")
    loaded_df = read_records(spark, tmp_path / "root").select("log_file", "up_flow")
    assert rows(loaded_df) == [
        (f"file:{log_dir}/new", 5),
        (f"file:{log_dir}/old log.gz", 10),
    ]


@pytest.mark.parametrize("flows", [[(2**62, 0), (2**62, 0)], [(2**62, 2**62)]])
def test_int64_sum_overflow_fails_job(flows):
    lines = [(f"t\t900\ta\tb\tc\td\t1\t{up}\t{down}",) for up, down in flows]
    with pytest.raises(PySparkException, match="overflow"):
        summarize_log(frame(lines, "line string")).collect()
