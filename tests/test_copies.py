"""Tests for copying directory trees."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.errors import CopyMismatchError, OverlappingPathsError
from tallymill.jobs import files
from tallymill.plans.lineage import get_checkpoint_folder
from tallymill.plans.ordering import repartition_by_cost
from tallymill.plans.tasks import task_count
from tallymill.sinks import copies
from tallymill.sources.storage import publish_at
from tests.support import rows, write_files

# The corrupt gzip file and the invalid UTF-8 are intentional test inputs.
CONTENTS = {
    "a.txt": b"one\r\ntwo",
    "deep/er/a.txt": b"one\r\ntwo",
    "empty": b"",
    "_hidden/.also": b"\xff\xfe",
    "é +%20/12:30 [x]*": b"odd name",
    "real.gz": gzip.compress(b"packed"),
    "broken.gz": b"not packed",
    "large": random.Random(0).randbytes(3_000_000),
}


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", CONTENTS)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "not yet" / "target"


def read_file_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def expected_report(rewritten_paths):
    return sorted(
        (path, len(data), hashlib.sha256(data).hexdigest(), path in rewritten_paths)
        for path, data in CONTENTS.items()
    )


def test_every_file_and_folder_is_copied_unchanged(spark, source, target, as_if_large):
    (source / "no/files").mkdir(parents=True)
    assert rows(files.copy_files(spark, source, target)) == expected_report(CONTENTS)
    assert read_file_contents(target) == read_file_contents(source) == CONTENTS
    assert (target / "no/files").is_dir()
    assert not list(
        Path(get_checkpoint_folder(spark).removeprefix("file:")).glob("copy-*/0")
    )


def test_rerun_rewrites_only_missing_or_changed_files(spark, source, target):
    overrides = {
        "a.txt": b"one\r\ntwO",
        "large": CONTENTS["large"][:1000],
        "theirs": b"stays",
    }
    existing_files = {
        path: data for path, data in (CONTENTS | overrides).items() if path != "empty"
    }
    original_stat = (write_files(target, existing_files) / "real.gz").stat()
    assert rows(files.copy_files(spark, source, target)) == expected_report(
        {"a.txt", "large", "empty"}
    )
    assert rows(files.copy_files(spark, source, target)) == expected_report(set())
    assert read_file_contents(target) == CONTENTS | {"theirs": b"stays"}
    assert (target / "real.gz").stat().st_mtime_ns == original_stat.st_mtime_ns


def test_rerun_recovers_from_partial_temp_file_of_killed_task(spark, source, target):
    temp_file_id = hashlib.sha256(str(target / "large").encode()).hexdigest()
    write_files(target, {f"_draft-{temp_file_id}": CONTENTS["large"][:1000]})
    files.copy_files(spark, source, target)
    assert read_file_contents(target) == CONTENTS


def test_corrupt_copy_fails_verification(spark, source, target, monkeypatch):
    def publish_corrupted(fs, path, chunks, draft_id):
        publish_at(
            fs, path, (chunk.replace(b"odd name", b"") for chunk in chunks), draft_id
        )

    monkeypatch.setattr(copies, "publish_at", publish_corrupted)
    with pytest.raises(CopyMismatchError, match="1 of 8 copies differ, such as é"):
        files.copy_files(spark, source, target)


def test_conflicting_folder_fails_job_and_is_preserved(spark, source, target):
    write_files(target, {"a.txt/theirs": b"stays"})
    with pytest.raises(Exception, match="a.txt"):
        files.copy_files(spark, source / "deep/er", target)
    assert read_file_contents(target) == {"a.txt/theirs": b"stays"}


def test_source_is_never_modified(spark, source, target, tmp_path):
    (tmp_path / "alias").symlink_to(source)
    for overlapping_path in (
        source,
        source / "inside",
        tmp_path,
        tmp_path / "alias/inside",
    ):
        with pytest.raises(OverlappingPathsError):
            files.copy_files(spark, source, overlapping_path)

    target.mkdir(parents=True)
    (target / "deep").symlink_to(source)
    with pytest.raises(Exception, match="link into the source"):
        files.copy_files(spark, source, target)
    assert read_file_contents(source) == CONTENTS and not (source / "er").exists()


def test_missing_source_fails_and_empty_source_creates_empty_target(
    spark, target, tmp_path
):
    with pytest.raises(NotADirectoryError):
        files.copy_files(spark, tmp_path / "nothing", target)
    assert not target.exists()
    (tmp_path / "nothing").mkdir()
    assert rows(files.copy_files(spark, tmp_path / "nothing", target)) == []
    assert list(target.iterdir()) == []


def test_repartition_by_cost_balances_skewed_costs(spark):
    skewed_df = spark.range(1000).withColumn(
        "cost", F.when(F.col("id") < 100, 1000).otherwise(1)
    )
    repartitioned_df = repartition_by_cost(skewed_df, ["id"], F.col("cost"))
    partition_costs = [
        cost
        for _, cost in rows(
            repartitioned_df.groupBy(F.spark_partition_id()).sum("cost")
        )
    ]
    assert sum(partition_costs) == 100_900
    assert max(partition_costs) <= sum(partition_costs) / task_count(spark) + 1000
