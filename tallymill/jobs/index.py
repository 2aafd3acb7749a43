"""Jobs that build the inverted index or run one of its two stages."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import Location, PathLike, Paths, to_path_list
from tallymill.jobs.inputs import Corpus, corpus_lines
from tallymill.operators.index import term_counts
from tallymill.operators.saved_counts import compact_term_counts, parse_term_lines
from tallymill.operators.validation import filter_invalid_rows, filter_valid_rows
from tallymill.sinks.destinations import check_destination, check_no_overlap
from tallymill.sinks.tables import write_table
from tallymill.sinks.text import write_index, write_term_counts
from tallymill.sources.saved import read_saved_runs
from tallymill.sources.text import read_stop_words
from tallymill.sources.trees import read_tree_lines

FINISHED_MARKER = "_FINISHED"
_TERM_COUNTS_SCHEMA = "word string, doc string, count bigint"


def count_terms(
    spark: SparkSession,
    corpus: Corpus,
    output: PathLike,
    stop_files: Paths = (),
    *,
    ordered: bool = True,
) -> None:
    """Write per-document term counts to a new directory."""
    check_destination(spark, output, [corpus, stop_files], overwrite=False)
    counts = term_counts(
        corpus_lines(spark, corpus), read_stop_words(spark, stop_files)
    )
    write_term_counts(counts, output, ordered=ordered)


def inverted_index(
    spark: SparkSession,
    corpus: Corpus,
    output: PathLike,
    stop_files: Paths = (),
    *,
    postings_per_line: int | None = None,
) -> None:
    """Write an inverted index that maps each word to its documents and term frequencies.

    Files with the same base name count as one document. An existing index is overwritten only
    after counting succeeds, and the intermediate counts are then deleted. `postings_per_line`
    splits a word's posting list across multiple lines, for readers that cannot stream a line.
    """
    check_destination(spark, output, [corpus, stop_files], overwrite=True)
    counts = term_counts(
        corpus_lines(spark, corpus), read_stop_words(spark, stop_files)
    )
    _replace_index(counts, output, postings_per_line, distinct=True)


def index_saved_counts(
    spark: SparkSession,
    inputs: Paths,
    output: PathLike,
    *,
    lenient: bool = False,
    postings_per_line: int | None = None,
) -> None:
    """Build the index from saved term counts without rereading the corpus.

    Unless `lenient` is set, a malformed line fails the job and leaves any existing index intact.
    """
    check_destination(spark, output, [inputs], overwrite=True)
    _replace_index(
        read_saved_runs(spark, inputs, lenient=lenient), output, postings_per_line
    )


def index_folder(
    spark: SparkSession,
    root: PathLike,
    output: PathLike,
    work_dir: PathLike,
    stop_files: Paths = (),
    *,
    postings_per_line: int | None = None,
) -> None:
    """Index a raw directory tree in two stages, resuming from `work_dir` after an interruption.

    `work_dir` is specific to one indexing run: use a new one to pick up changes to the tree.
    """
    check_destination(spark, output, [root, stop_files, work_dir], overwrite=True)
    counts = count_folder_terms(spark, root, work_dir, stop_files)
    _replace_index(counts, output, postings_per_line)


def count_folder_terms(
    spark: SparkSession, root: PathLike, work_dir: PathLike, stop_files: Paths = ()
) -> DataFrame:
    """Compute and save term counts, or reuse completed ones (the first stage of `index_folder`).

    The stage directory is keyed by a hash of the input paths. Each attempt writes to its own
    subdirectory, and a completion marker, written last, records which attempt succeeded.
    """
    check_no_overlap(spark, work_dir, [root, stop_files])
    inputs_json = json.dumps(
        [str(Location(spark, path)) for path in [root, *to_path_list(stop_files)]]
    )
    stage_dir = f"{work_dir}/term-counts-{hashlib.sha256(inputs_json.encode()).hexdigest()[:16]}"
    marker = Location(spark, f"{stage_dir}/{FINISHED_MARKER}")
    if not marker.exists():
        lines = read_tree_lines(spark, root, numbered=False)
        attempt_id = f"attempt-{uuid.uuid4().hex}"
        write_table(
            term_counts(lines, read_stop_words(spark, stop_files)),
            f"{stage_dir}/{attempt_id}",
        )
        marker.publish_text(attempt_id)
    return spark.read.schema(_TERM_COUNTS_SCHEMA).parquet(
        f"{stage_dir}/{marker.read_text()}"
    )


def compact_saved_counts(
    lines: DataFrame, output: PathLike, quarantine: PathLike
) -> DataFrame:
    """Compact `(run_id, line)` rows from multiple runs into a new table and return it.

    Malformed lines are written unchanged to `quarantine` with their rejection reasons. The saved
    runs are not modified.
    """
    spark = lines.sparkSession
    check_destination(spark, output, [lines, quarantine], overwrite=False)
    check_destination(spark, quarantine, [lines], overwrite=False)
    parsed = parse_term_lines(lines)
    write_table(
        filter_invalid_rows(parsed).select(*lines.columns, "reason"), quarantine
    )
    return write_table(
        compact_term_counts(filter_valid_rows(parsed, lenient=True)), output
    )


def _replace_index(
    counts: DataFrame,
    output: PathLike,
    postings_per_line: int | None,
    *,
    distinct: bool = False,
) -> None:
    write_index(
        counts,
        output,
        postings_per_line=postings_per_line,
        distinct=distinct,
        overwrite=True,
        checked=True,
    )
