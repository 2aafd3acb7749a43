"""Jobs that count and rank words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import PathLike, Paths
from tallymill.jobs.inputs import Corpus, corpus_lines
from tallymill.operators.index import term_counts
from tallymill.operators.stop_words import stop_word_candidates
from tallymill.operators.words import count_words, word_frequencies
from tallymill.plans.lineage import materialize
from tallymill.sinks.destinations import check_destination
from tallymill.sinks.sequence import write_sequence_counts
from tallymill.sinks.text import write_ranking, write_stop_words, write_word_counts
from tallymill.sources.saved import read_sequence_counts
from tallymill.sources.text import read_stop_words


def word_count(spark: SparkSession, corpus: Corpus, output: PathLike) -> None:
    """Count space-delimited words and write the counts to a new directory, sorted by word."""
    check_destination(spark, output, [corpus], overwrite=False)
    write_word_counts(count_words(corpus_lines(spark, corpus)), output)


def rank_words(
    spark: SparkSession,
    corpus: Corpus,
    output: PathLike,
    stop_files: Paths = (),
    min_count: int = 0,
    *,
    single_file: bool = True,
) -> None:
    """Write words in descending order of frequency, overwriting any existing ranking.

    Case and punctuation are ignored. Stop words and words that occur fewer than `min_count`
    times are filtered out.
    """
    check_destination(spark, output, [corpus, stop_files], overwrite=True)
    stop_words = read_stop_words(spark, stop_files)
    counts = word_frequencies(corpus_lines(spark, corpus), stop_words, min_count)
    write_ranking(counts, output, single_file=single_file, overwrite=True, checked=True)


def propose_stop_words(
    spark: SparkSession,
    corpus: Corpus,
    output: PathLike,
    stop_files: Paths | DataFrame = (),
) -> DataFrame:
    """Write stop word candidates to a new directory.

    Candidates occur in at least half of the documents and are not already in `stop_files`.
    """
    check_destination(spark, output, [corpus, stop_files], overwrite=False)
    existing_stop_words = (
        stop_files
        if isinstance(stop_files, DataFrame)
        else read_stop_words(spark, stop_files)
    )
    counts = materialize(term_counts(corpus_lines(spark, corpus)))
    candidates = materialize(stop_word_candidates(counts, existing_stop_words))
    write_stop_words(candidates, output)
    return candidates


def save_sequence_counts(
    spark: SparkSession,
    corpus: Corpus,
    output: PathLike,
    stop_files: Paths = (),
    min_count: int = 0,
) -> None:
    """Write the unsorted word counts used for ranking to a new directory as SequenceFiles."""
    check_destination(spark, output, [corpus, stop_files], overwrite=False)
    stop_words = read_stop_words(spark, stop_files)
    counts = word_frequencies(corpus_lines(spark, corpus), stop_words, min_count)
    write_sequence_counts(counts, output)


def rank_sequence_counts(
    spark: SparkSession, inputs: Paths, output: PathLike, *, single_file: bool = False
) -> None:
    """Rank saved SequenceFile records without reaggregating, overwriting any existing ranking."""
    check_destination(spark, output, [inputs], overwrite=True)
    records = read_sequence_counts(spark, inputs)
    write_ranking(
        records, output, single_file=single_file, overwrite=True, checked=True
    )
