"""End-to-end tests for the word and index jobs, from input files to output files."""

import gzip
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tallymill.errors import (
    CountOverflowError,
    OutputExistsError,
    OverlappingPathsError,
)
from tallymill.jobs import index, words
from tallymill.operators.index import build_postings, explode_postings
from tallymill.operators.words import count_words
from tallymill.sinks.sequence import write_sequence_counts
from tallymill.sinks.text import write_index, write_word_counts
from tallymill.sources import saved
from tallymill.sources.text import read_lines
from tests.support import frame, rows, write_files, read_output_lines

RANKING = ["5\tbe", "4\tto"] + [
    f"1\t{w}" for w in "42 [exit café er king met o well x_y".split()
]
INDEX = [
    "be\ta.txt-->2 b.txt-->1 henry-v.txt-->2 ",
    "caf\tb.txt-->1 ",
    "er\ta.txt-->1 ",
    "exit\ta.txt-->1 ",
    "king\thenry-v.txt-->1 ",
    "met\ta.txt-->1 ",
    "o\ta.txt-->1 ",
    "to\ta.txt-->2 b.txt-->1 henry-v.txt-->1 ",
    "well\ta.txt-->1 ",
    "x\tb.txt-->1 ",
    "y\tb.txt-->1 ",
]


@pytest.fixture
def texts(tmp_path):
    return write_files(
        tmp_path / "in put",
        {
            "a.txt": "To be, or not to be\n\n[Exit] O'er well-met 42!\n",
            "b.txt": "to\tbe  Café x_y\r\n",
            "sub/henry-v.txt": "Be the king to be",
            "_hidden": "never read",
        },
    )


@pytest.fixture
def stop_files(tmp_path):
    stop_lists = {"one.txt": "the\nor\nthe\n", "two.txt": "not\nTO\no'er\nbe \n"}
    return sorted(write_files(tmp_path / "stop", stop_lists).iterdir())


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_word_count_is_sorted_by_bytes_across_part_files(
    spark, texts, output, as_if_large
):
    write_files(texts, {"c.txt": "🌿 ｚ"})
    words.word_count(spark, texts, output)
    singletons = "42!|Be|Café|O'er|To|[Exit]|be,|king|not|or|the|to\tbe|well-met|x_y|ｚ|🌿".split(
        "|"
    )
    expected = sorted([(word, 1) for word in singletons] + [("be", 2), ("to", 2)])
    assert len(list(output.glob("part-*"))) > 1
    assert read_output_lines(output) == [f"{word}\t{count}" for word, count in expected]
    assert rows(saved.read_word_counts(spark, output)) == expected


def test_word_count_does_not_overwrite_existing_output(spark, texts, output):
    write_files(output, {"part-0": "earlier\n"})
    with pytest.raises(OutputExistsError):
        words.word_count(spark, texts, output)
    assert read_output_lines(output) == ["earlier"]


def test_missing_input_fails_job(spark, tmp_path, output):
    with pytest.raises(AnalysisException):
        words.word_count(spark, tmp_path / "missing", output)
    assert not output.exists()


def test_ranking_overwrites_partial_output_with_single_file(
    spark, texts, stop_files, output, as_if_large
):
    write_files(output, {"part-9": "stale\n", "_temporary/0/part-1": "half"})
    words.rank_words(spark, texts, output, stop_files)
    assert read_output_lines(output) == RANKING
    assert len(list(output.glob("part-*"))) == 1
    assert not (output / "_temporary").exists()


def test_multi_file_ranking_round_trip_preserves_ranks(
    spark, texts, stop_files, output, as_if_large
):
    words.rank_words(spark, texts, output, stop_files, single_file=False)
    actual = [
        (rank, f"{n}\t{word}")
        for rank, n, word in rows(saved.read_ranking(spark, output))
    ]
    assert actual == list(enumerate(RANKING, start=1))


def test_min_count_is_inclusive(spark, texts, stop_files, output):
    words.rank_words(spark, texts, output, stop_files, min_count=4)
    assert read_output_lines(output) == RANKING[:2]


@pytest.mark.parametrize("job", [words.rank_words, index.inverted_index])
def test_missing_stop_word_file_fails_before_modifying_output(
    spark, texts, output, job
):
    write_files(output, {"part-0": "earlier\n"})
    with pytest.raises(AnalysisException):
        job(spark, texts, output, [texts.parent / "missing.txt"])
    assert read_output_lines(output) == ["earlier"]


@pytest.mark.parametrize("job", [words.rank_words, index.inverted_index])
def test_corrupt_input_preserves_existing_output(spark, texts, output, job):
    # Simulate a corrupt input with a truncated gzip file.
    write_files(texts, {"cut.gz": gzip.compress(b"word " * 9000)[:-12]})
    write_files(output, {"part-0": "earlier\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, texts, output)
    assert read_output_lines(output) == ["earlier"]


@pytest.mark.parametrize("job", [words.rank_words, index.inverted_index])
def test_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, texts, stop_files, job
):
    (tmp_path / "link").symlink_to(texts)
    overlapping_paths = [
        (texts, texts),
        (texts / "a.txt", f"file://{texts}/"),
        (texts, tmp_path),
        (texts, texts / "sub"),
        (texts, texts / "sub" / ".."),
        (texts, tmp_path / "link"),
        (tmp_path / "in*" / "*.txt", texts),
        (texts, stop_files[0].parent),
    ]
    for source, destination in overlapping_paths:
        with pytest.raises(OverlappingPathsError):
            job(spark, source, destination, stop_files)
    assert (texts / "a.txt").exists() and stop_files[0].exists()


def test_standalone_writer_rejects_overwriting_its_input(spark, texts):
    with pytest.raises(OverlappingPathsError):
        write_word_counts(count_words(read_lines(spark, texts)), texts, overwrite=True)
    assert (texts / "a.txt").exists()


def test_sibling_path_with_shared_prefix_does_not_overlap(spark, texts):
    words.rank_words(spark, texts, f"{texts}2")


def test_inverted_index_matches_two_stage_pipeline(
    spark, tmp_path, texts, stop_files, output
):
    index.inverted_index(spark, texts, output, stop_files)
    assert read_output_lines(output) == INDEX

    counts_dir = tmp_path / "counts"
    index.count_terms(spark, texts, counts_dir, stop_files)
    assert read_output_lines(counts_dir)[:3] == [
        "be-->a.txt\t2",
        "be-->b.txt\t1",
        "be-->henry-v.txt\t2",
    ]
    postings_df = explode_postings(saved.read_index(spark, output))
    assert rows(postings_df) == rows(saved.read_term_counts(spark, counts_dir))

    index.index_saved_counts(spark, counts_dir, output)
    assert read_output_lines(output) == INDEX


def test_index_preserves_file_names_and_merges_duplicate_names(spark, tmp_path, output):
    name = "a+b %c é-1.txt"
    input_dir = write_files(
        tmp_path / "in", {f"d1/{name}": "x", f"d2/{name}": "X x", "%20": "x"}
    )
    index.inverted_index(spark, input_dir, output)
    assert read_output_lines(output) == [f"x\t%20-->1 {name}-->3 "]


def test_index_splits_long_posting_lists_across_lines(spark, texts, stop_files, output):
    index.inverted_index(spark, texts, output, stop_files, postings_per_line=2)
    assert read_output_lines(output)[:2] == [
        "be\ta.txt-->2 b.txt-->1 ",
        "be\thenry-v.txt-->2 ",
    ]


def test_long_posting_list_is_streamed_to_single_line(output, as_if_large):
    postings = [("hot", f"d{n % 900}", n) for n in range(1000)] + [
        (w, "d", 1) for w in "az"
    ]
    counts_df = frame(postings, "word string, doc string, count bigint")
    write_index(counts_df, output, piece_size=7)
    assert read_output_lines(output) == [
        "\t".join(row) for row in rows(build_postings(counts_df))
    ]


@pytest.mark.parametrize("job", [words.rank_words, index.inverted_index])
def test_interrupted_run_and_reruns_leave_no_temporary_data(spark, texts, output, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    with patch("tallymill.sinks.text.write_streamed", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            job(spark, texts, output)
    for _ in range(2):
        job(spark, texts, output)
    assert set(checkpoint_dir.glob("*/*")) <= existing_checkpoints
    assert {path.name for path in output.glob("[!.]*")} == {
        "_SUCCESS",
        "part-00000.txt",
    }


def test_doc_names_containing_delimiters_round_trip(spark, output):
    names = ["a\t7", "b-->c\t", "\td"]
    lines_df = frame([(doc, "x") for doc in names], "doc string, text string")
    index.count_terms(spark, lines_df, output)
    assert rows(saved.read_term_counts(spark, output)) == [
        ("x", doc, 1) for doc in sorted(names)
    ]


def test_first_word_in_part_file_keeps_byte_order_mark(spark, output):
    word = "\N{BYTE ORDER MARK}marked"
    words.word_count(spark, frame([("d", word)], "doc string, text string"), output)
    assert rows(saved.read_word_counts(spark, output)) == [(word, 1)]


def test_proposed_stop_words_are_usable_as_stop_list(
    spark, tmp_path, texts, stop_files, output
):
    words.propose_stop_words(spark, texts, output, stop_files)
    assert read_output_lines(output) == ["be", "to"]
    assert (
        rows(words.propose_stop_words(spark, texts, tmp_path / "next", [output])) == []
    )


def test_index_saved_counts_keeps_duplicates_and_validates_lines(
    spark, tmp_path, output
):
    lines = [
        "red-->b.txt\t1",
        "red-->a.txt\t+10",
        "red-->a.txt\t\t02\tmore",
        "blue-->x-y-->z\t-4",
    ]
    counts_dir = write_files(
        tmp_path / "counts", {"run": "\n".join([*lines, "broken"])}
    )
    expected = ["blue\tx-y-->z-->-4 ", "red\ta.txt-->2 a.txt-->10 b.txt-->1 "]

    index.index_saved_counts(spark, counts_dir, output, lenient=True)
    assert read_output_lines(output) == expected
    with pytest.raises(PySparkException, match=r"bad line \(bad_key\): broken"):
        index.index_saved_counts(spark, counts_dir, output)
    assert read_output_lines(output) == expected


def test_folder_index_reuses_completed_stage_and_recomputes_partial_stage(
    spark, tmp_path, texts, stop_files, output
):
    work_dir = tmp_path / "work"
    index.count_folder_terms(spark, texts, work_dir, stop_files)
    write_files(texts, {"later.txt": "zebra"})
    index.index_folder(spark, texts, output, work_dir, stop_files)
    assert read_output_lines(output) == INDEX

    [stage_dir] = work_dir.iterdir()
    (stage_dir / index.FINISHED_MARKER).unlink()
    # Simulate a truncated Parquet file left by an interrupted write.
    write_files(
        next(stage_dir.glob("attempt-*")), {"part-99999.parquet": b"PAR1 cut short"}
    )
    index.index_folder(spark, texts, output, work_dir, stop_files)
    assert read_output_lines(output) == [*INDEX, "zebra\tlater.txt-->1 "]


def test_folder_index_does_not_reuse_stage_from_different_inputs(
    spark, tmp_path, texts, stop_files, output
):
    index.count_folder_terms(spark, texts, tmp_path / "work")
    index.index_folder(spark, texts, output, tmp_path / "work", stop_files)
    assert read_output_lines(output) == INDEX


def test_compaction_quarantines_bad_lines_unchanged(spark, tmp_path, output):
    lines = [
        (1, 1, "a-->d\t2"),
        (2, 1, "a-->d\t2"),
        (3, 2, "a-->d\t-1"),
        (4, 2, "a-->d\t 1"),
    ]
    archive_df = frame([*lines, (5, 2, None)], "archive_term_lines")
    compacted_df = index.compact_saved_counts(archive_df, output, tmp_path / "bad")
    assert rows(compacted_df) == [("a", "d", 3, 3, 2)]
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        (4, 2, "a-->d\t 1", "bad_count"),
        (5, 2, None, "blank"),
    ]


def test_ranking_from_sequence_files(spark, tmp_path, texts, stop_files, output):
    counts_dir = tmp_path / "counts"
    words.save_sequence_counts(spark, texts, counts_dir, stop_files)
    header = next(counts_dir.glob("part-*")).read_bytes()
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.IntWritable" in header
    )
    words.rank_sequence_counts(spark, counts_dir, output)
    assert read_output_lines(output) == RANKING


def test_sequence_file_counts_are_limited_to_int32_range(spark, tmp_path):
    schema = "word string, count bigint"
    boundary_rows = [("", -(2**31)), ("🌿", 2**31 - 1)]
    write_sequence_counts(frame(boundary_rows, schema), tmp_path / "fits")
    assert rows(saved.read_sequence_counts(spark, tmp_path / "fits")) == boundary_rows
    with pytest.raises(CountOverflowError, match="huge"):
        write_sequence_counts(
            frame([("a", 1), ("huge", 2**31)], schema), tmp_path / "too-big"
        )
    assert not (tmp_path / "too-big").exists()
