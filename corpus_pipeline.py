"""Turn raw documents into packed training sequences using five `tallymill.llm` stages.

Each stage has the signature `(spark, docs, sf_dir)`, where `docs` is the previous stage's output.
All but the last preserve the `documents` schema. `run` applies them in order.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.frames import read_table
from tallymill.llm.hashing import WORD_PATTERN
from tallymill.llm.mixing import mix_sources
from tallymill.llm.near_duplicates import drop_near_duplicates, similarity_join
from tallymill.llm.packing import pack_sequences
from tallymill.llm.quality import classify_quality, drop_rejected
from tallymill.llm.queries import rotating_weights, trusted_documents
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.tokens import token_count
from tallymill.plans.lineage import new_work_folder
from tallymill.plans.workspace import temporary_checkpoints
from tallymill.session import build_session
from tallymill.sinks.tables import write_table

# Low enough that almost every 50-word passage meets the threshold.
MIN_PASSAGE_BYTES = 250


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or a far lower likelihood than the trusted text in `labels`."""
    return drop_rejected(docs, classify_quality(docs, trusted_documents(spark, sf_dir)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs, similarity_join(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, update `n_chars`, and drop documents left with no words."""
    return (
        remove_repeats(docs, MIN_PASSAGE_BYTES)
        .filter(F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match each source's target share of words."""
    return mix_sources(docs, rotating_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token, including those of upsampled rows, a position in a training sequence."""
    return pack_sequences(docs, token_count("text"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the last stage's result.

    Each stage's table is written under its name in `output`, by default a new shared work folder.
    Token positions in the last stage refer to the text produced by the previous stage.
    """
    output = output or new_work_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_checkpoints(spark, name):
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training data."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
