"""Named queries that take `(spark, data_dir)` and run the operators on full Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.frames import read_table
from tallymill.llm.language import identify_languages, train_languages
from tallymill.llm.mixing import count_repeats, word_count
from tallymill.llm.near_duplicates import similarity_join
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.llm.packing import pack_sequences
from tallymill.llm.quality import classify_quality
from tallymill.llm.repeats import find_repeats, remove_spans
from tallymill.llm.sharding import assign_shards, line_size
from tallymill.llm.tokens import token_count
from tallymill.plans.ordering import number_rows

NUM_SHARDS = 8
QUERY_SPACING = 50


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)).eqNullSafe(
        2
    )
    model = train_languages(documents.filter(~is_held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model trained on trusted text."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, trusted_documents(spark, data_dir)).drop(
        "checksum"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of equal byte size, with a checksum per text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        line_size().alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's remaining text and stats.

    Counts and the digest are computed on bytes. `text` keeps only whole characters, so it also
    drops any character that partially overlaps a removed span. Null texts stay null.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    num_bytes = F.octet_length(_text_or_empty()).cast("long")
    return find_repeats(documents).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        remove_spans(F.col("text"), F.col("spans")).alias("text"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mixture weighted by `rotating_weights`."""
    documents = read_table(spark, data_dir, "documents")
    word_counts = documents.select("doc_id", "source", word_count().alias("size"))
    return count_repeats(word_counts, rotating_weights(documents), size="size").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
        "source",
        "repeats",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at Jaccard similarity >= 0.8."""
    return similarity_join(read_table(spark, data_dir, "documents")).drop("digest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), token_count("text"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the `labels` table that are marked high quality and not flagged toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_table(spark, data_dir, "labels").filter(is_trusted).select("doc_id")


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Assign cyclic weights 1, 2, 3, 1, ... to sources sorted by name, nulls last."""
    sources = documents.select("source").distinct()
    ranked_sources = number_rows(sources, [F.asc_nulls_last("source")], "place")
    return ranked_sources.select(
        "source", ((F.col("place") - 1) % 3 + 1).alias("weight")
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
