"""Tests for each pipeline stage, using generated documents plus injected test cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm.frames import read_table
from tests.llm.samples import edge_case_rows, words_of
from tests.support import data_dir, frame, rows

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
)
CLEAN, ORIGINAL, COPY, NEAR_COPY, FIRST_HOST, SECOND_HOST, JUNK = range(5000, 5007)
WORDLESS_DOC_IDS = {6000, 6001, 6002}


@pytest.fixture(scope="module")
def generated(spark):
    return rows(read_table(spark, data_dir("sf0.01"), "documents"))


@pytest.fixture(scope="module")
def planted(generated):
    """Synthetic texts by document ID, built from words sampled from the generated English texts."""
    rng = random.Random(16)
    english_texts = (text for _, text, lang, _, _ in generated[:200] if lang == "en")
    words = [
        word for text in english_texts for word in words_of(text) if word.isalpha()
    ]
    clean, original, passage, first, second = (
        " ".join(rng.choices(words, k=size)) for size in (300, 300, 60, 200, 200)
    )
    return {
        CLEAN: clean,
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} of the",
        FIRST_HOST: f"{first} [{passage}]",
        SECOND_HOST: f"({passage}) {second}",
        JUNK: "buy!! now!! " * 100,
    }


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory, generated, planted):
    extra_rows = [
        (doc_id, text, "en", "src1") for doc_id, text in planted.items()
    ] + edge_case_rows(6000)
    input_rows = generated + [(*row, len(row[1] or "")) for row in extra_rows]
    docs_df = frame([(*row, "mine") for row in input_rows], SCHEMA)
    results = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        path = str(tmp_path_factory.mktemp("stages") / name)
        stage(spark, docs_df, data_dir("sf0.01")).write.parquet(path)
        docs_df = spark.read.parquet(path)
        results.append(docs_df.collect())
    return results


def get_doc_ids(stage_rows):
    return {row.doc_id for row in stage_rows}


def test_quality_filter_drops_junk_and_keeps_clean_documents(outputs, planted):
    assert get_doc_ids(outputs[0]) & (
        planted.keys() | WORDLESS_DOC_IDS
    ) == planted.keys() - {JUNK}


def test_deduplication_keeps_one_document_per_group(outputs, planted):
    assert get_doc_ids(outputs[1]) & planted.keys() == {
        CLEAN,
        ORIGINAL,
        FIRST_HOST,
        SECOND_HOST,
    }
    assert set(outputs[1]) < set(outputs[0])
    assert len({row.text for row in outputs[1]}) == len(outputs[1])


def test_removes_only_repeated_passages(outputs, planted):
    texts = {row.doc_id: row.text for row in outputs[2]}
    assert (texts[CLEAN], texts[ORIGINAL]) == (planted[CLEAN], planted[ORIGINAL])
    assert texts[FIRST_HOST] == planted[FIRST_HOST].partition("[")[0] + "[]"
    assert texts[SECOND_HOST] == "()" + planted[SECOND_HOST].partition(")")[2]
    assert all(row.n_chars == len(row.text) > 0 for row in outputs[2])


def test_mixing_preserves_total_word_count(outputs):
    before, after = (
        sum(len(words_of(row.text)) for row in outputs[stage]) for stage in (2, 3)
    )
    assert after == pytest.approx(before, rel=0.03)
    assert set(outputs[3]) < set(outputs[2])
    assert 1 < max(Counter(outputs[3]).values()) <= 3


def test_packing_includes_every_sampled_copy(outputs):
    packed_counts = Counter(row.doc_id for row in outputs[4] if row.start == 0)
    assert packed_counts == Counter(row.doc_id for row in outputs[3])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    frame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = frame([], "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
