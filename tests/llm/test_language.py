"""Tests for PPM language identification, using a bytewise reference coder and held-out data."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.language import identify_languages, train_languages
from tests.llm.samples import SYLLABLES, documents, edge_case_rows, random_text
from tests.support import data_dir, rows

ORDER = 3


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (n, random_text(rng, 40, lang), lang, "web")
        for lang in SYLLABLES
        for n in range(10)
    ]


@pytest.fixture(scope="module")
def model(training):
    ignored_rows = [
        (1, None, "en", "web"),
        (2, "", "xx", "web"),
        (3, "no label", None, "web"),
    ]
    return train_languages(
        documents([*training, *training[:3], *ignored_rows]), order=ORDER
    )


def contexts_and_bytes(text):
    padded = b"\xff" * ORDER + text.encode()
    for i in range(ORDER, len(padded)):
        yield [padded[i - length : i] for length in range(ORDER, -1, -1)], padded[i]


def reference_code_length(training_texts, text):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for sample in training_texts for step in contexts_and_bytes(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0
    for contexts, byte in contexts_and_bytes(text):
        excluded = set()
        for context in contexts:
            candidates = {
                b: count
                for b, count in context_counts[context].items()
                if b not in excluded
            }
            if candidates:
                bits -= math.log2(candidates.get(byte, len(candidates)))
                bits += math.log2(sum(candidates.values()) + len(candidates))
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(255 - len(excluded))
    return bits


def test_code_lengths_match_reference(training, model):
    texts = ["thing ouster", "", "einsch\0ung \N{GRINNING FACE}", "q", "постый thß"]
    for text, actual in zip(texts, model.code_lengths(pa.array(texts))):
        texts_by_lang = {
            lang: [row[1] for row in training if row[2] == lang] for lang in model.trees
        }
        assert list(actual) == pytest.approx(
            [reference_code_length(texts_by_lang[lang], text) for lang in texts_by_lang]
        )


def test_long_text_is_scored_without_truncation(model):
    bits_once, bits_twice, bits_full = model.code_lengths(
        pa.array(["thing " * n for n in (1, 2, 800_000)])
    )
    assert bits_full == pytest.approx(bits_once + 799_999 * (bits_twice - bits_once))
    mixed_lang_df = documents(
        [(1, "thing " * 50_000 + "einsch " * 400_000, "en", "web")]
    )
    assert (
        identify_languages(mixed_lang_df, model).select("lang_pred").first()[0] == "de"
    )


def test_edge_case_rows_get_valid_predictions(model, as_if_large):
    input_rows = [
        *edge_case_rows(0),
        (20, "123 ?!", "en", "web"),
        (21, "ниов", "en", "web"),
    ]
    predictions = identify_languages(documents(input_rows), model).collect()
    assert len(predictions) == len(input_rows) and all(
        row["size"] == "mine" for row in predictions
    )
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
    assert [row.lang_pred for row in predictions if row.doc_id == 21] == ["ru"]


def test_training_byte_limit_keeps_every_language(training):
    assert list(
        train_languages(documents(training), training_bytes=10).trees
    ) == sorted(SYLLABLES)


def test_ties_are_broken_alphabetically():
    docs_df = documents([(1, "same", "zz", None), (2, "same", "aa", None)])
    predictions_df = identify_languages(docs_df, train_languages(docs_df))
    assert rows(predictions_df.select("lang_pred", "score")) == [("aa", 0.5)] * 2


def test_empty_tables(model):
    assert identify_languages(documents([]), model).collect() == []
    empty_model = train_languages(documents([]))
    predictions_df = identify_languages(
        documents([(1, "text", "en", None)]), empty_model
    )
    assert rows(predictions_df.select("lang_pred", "score")) == [("und", 0)]


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    labels = dict(
        rows(read_table(spark, input_dir, "documents").select("doc_id", "lang"))
    )
    predictions = queries.document_languages(spark, input_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)
