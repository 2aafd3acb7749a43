"""Input types and loading for the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import Paths
from tallymill.sources.text import read_lines

# Text files, directories or globs, or a `(doc, text)` DataFrame such as `ingest_files` produces.
Corpus = Paths | DataFrame


def corpus_lines(spark: SparkSession, corpus: Corpus) -> DataFrame:
    return corpus if isinstance(corpus, DataFrame) else read_lines(spark, corpus)
