"""Tests for reading, listing, ingesting and exporting files."""

import gzip
import random
import re
from datetime import datetime
from os import utime

import pytest

from tallymill.errors import OutputExistsError, OverlappingPathsError
from tallymill.jobs import files, index
from tallymill.session import session_settings
from tallymill.sources.text import read_lines, read_stop_words
from tallymill.sources.trees import list_entries, read_tree_lines
from tests.plain_files import expected_lines, expected_texts, stored_files
from tests.support import frame, rows, write_files, read_output_lines


@pytest.fixture(scope="module")
def contents(awkward_dir):
    return stored_files(awkward_dir)


@pytest.fixture(scope="module")
def tree(tmp_path_factory, contents):
    return write_files(
        tmp_path_factory.mktemp("tree") / "_a root+%20é" / "files", contents
    )


@pytest.fixture(params=[1 << 20, 0], ids=["whole files", "split files"])
def either_reader(request, monkeypatch):
    monkeypatch.setattr("tallymill.sources.text._SMALL_FILE_BYTES", request.param)


def test_read_lines_handles_all_line_endings_and_skips_hidden_files(
    spark, tmp_path, either_reader
):
    # The invalid UTF-8 byte is synthetic test data.
    texts = {
        "a": b"x\r\ny\rz\n\nw\xff",
        "b.gz": gzip.compress(b"packed"),
        "_h": "no",
        ".h": "no",
    }
    lines_df = read_lines(spark, write_files(tmp_path, texts | {"_k=v": "no"})).select(
        "doc", "text"
    )
    assert rows(lines_df) == [
        *(("a", text) for text in ["", "w\N{REPLACEMENT CHARACTER}", "x", "y", "z"]),
        ("b.gz", "packed"),
    ]


def test_stop_words_are_read_without_normalization(spark, tmp_path):
    write_files(tmp_path, {"stop": "The\nbe \n\n"})
    assert rows(read_stop_words(spark, tmp_path / "stop")) == [
        ("",),
        ("The",),
        ("be ",),
    ]
    assert read_stop_words(spark, []) is None


def test_explicit_hidden_file_path_raises(spark, tmp_path):
    write_files(tmp_path, {".stopwords": "the"})
    with pytest.raises(ValueError, match="hidden"):
        read_stop_words(spark, tmp_path / ".stopwords")


def test_read_tree_lines_with_and_without_line_numbers(spark, tree, contents):
    expected = expected_lines(contents)
    assert rows(read_tree_lines(spark, tree)) == expected
    unnumbered = sorted((path, doc, text) for path, doc, _, text in expected)
    assert rows(read_tree_lines(spark, tree, numbered=False)) == unnumbered


def test_read_tree_lines_accepts_file_or_glob(spark, tree, contents):
    single_file = {"bom.txt": contents["lib/bom.txt"]}
    assert rows(read_tree_lines(spark, tree / "lib/bom.txt")) == expected_lines(
        single_file
    )
    glob_matches = {path: contents[path] for path in ["lib/bom.txt", "lib/bom.txt.gz"]}
    assert rows(read_tree_lines(spark, tree / "l?b/bom*")) == expected_lines(
        glob_matches
    )


def test_files_with_unusual_names_are_not_skipped_or_decompressed(spark, tmp_path):
    names = [
        "b.bz2",
        "b.deflate",
        "c.GZ",
        "c.txt._COPYING_",
        "12:30.txt",
        "a:b/[x]*.zst",
    ]
    contents = dict.fromkeys(names, b"plain\ntext") | {
        "real.gz": gzip.compress(b"plain")
    }
    tree = write_files(tmp_path / "tree", contents)
    assert rows(read_tree_lines(spark, tree)) == expected_lines(contents)

    index.index_folder(spark, tree, tmp_path / "direct", tmp_path / "work")
    ingested_df = files.ingest_files(spark, tree, tmp_path / "table")
    index.inverted_index(spark, ingested_df, tmp_path / "loaded")
    assert read_output_lines(tmp_path / "direct") == read_output_lines(
        tmp_path / "loaded"
    )
    assert read_output_lines(tmp_path / "direct")[0].count("-->1 ") == len(contents)


def test_read_tree_lines_raises_when_no_path_matches(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tree_lines(spark, tmp_path / "missing*")


def test_line_numbers_are_consecutive_in_large_files(spark, tmp_path, as_if_large):
    # Synthetic random bytes with many line endings and invalid UTF-8 sequences.
    alphabet = b"ab\r\n\n\xc3\xa9\xe2\x82\xed\xa0\xf0\x9f\xf4\x90\xff"
    contents = {
        name: bytes(random.Random(name).choices(alphabet, k=30_000)) for name in "ab"
    }
    contents["long lines"] = b"x" * 9214 + b"\r\n" + b"y" * 20_000
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        lines_df = read_tree_lines(spark, write_files(tmp_path, contents))
        assert rows(lines_df) == expected_lines(contents)


def test_inventory_lists_empty_and_hidden_files(spark, tree, contents):
    expected = [
        (
            path,
            path.split("/")[-1],
            len(data),
            bool(data) and not re.search("(^|/)[_.]", path),
        )
        for path, data in contents.items()
    ]
    assert rows(files.file_inventory(spark, tree)) == sorted(expected)


def test_list_entries_is_independent_of_batch_size(spark, tree):
    utime(tree / "top.txt", (0, 1_700_000_000))
    entries = rows(list_entries(spark, tree, folders_per_step=1))
    assert entries == rows(list_entries(spark, tree))
    assert (
        "top.txt",
        "top.txt",
        9,
        datetime(2023, 11, 14, 22, 13, 20),
        False,
    ) in entries
    assert {entry[0] for entry in entries} == {
        str(p.relative_to(tree)) for p in tree.rglob("*")
    }


def test_inventory_of_missing_or_empty_folder(spark, tmp_path):
    assert rows(files.file_inventory(spark, tmp_path)) == []
    with pytest.raises(NotADirectoryError):
        files.file_inventory(spark, tmp_path / "missing")


def test_ingest_is_idempotent_and_preserves_source_files(
    spark, tmp_path, tree, contents
):
    for _ in range(2):
        assert rows(
            files.ingest_files(spark, tree, tmp_path / "table")
        ) == expected_texts(contents)
    with pytest.raises(OverlappingPathsError):
        files.ingest_files(spark, tree, tree / "lib")
    assert {path: (tree / path).read_bytes() for path in contents} == contents


def test_export_partitions_by_exact_key_value(tmp_path):
    records = [
        ("a", 'é "q"'),
        ("a", ""),
        ("a", None),
        ("01", "x"),
        ("b/%", "y"),
        ("gone", None),
    ]
    df = frame(records, "kind string, text string")
    output_dir = tmp_path / "out"
    report_df = files.export_files(df, "kind", output_dir)
    assert rows(report_df) == [("01", 1, 2), ("a", 2, 8), ("b/%", 1, 2)]
    assert sorted(read_output_lines(output_dir / "kind=a")) == ["", 'é "q"']

    with pytest.raises(OutputExistsError):
        files.export_files(df, "kind", output_dir)
    new_report_df = files.export_files(
        df.filter("kind = '01'"), "kind", output_dir, overwrite=True
    )
    assert rows(new_report_df) == [("01", 1, 2)]


def test_export_rejects_destination_containing_source_table(spark, tmp_path):
    folder = tmp_path / "my data"
    frame([("a", "x")], "kind string, text string").write.parquet(str(folder / "table"))
    with pytest.raises(OverlappingPathsError):
        files.export_table(spark, folder / "table", "kind", folder, overwrite=True)
