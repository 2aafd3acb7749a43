"""Test models and approximations against brute force, synthetic ground truth and holdout data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.models import genres, subscribers, topics
from tallymill.operators import similarity
from tallymill.operators.index import term_counts
from tallymill.plans.lineage import materialize
from tallymill.queries import index
from tallymill.sources.tables import read_table
from tests.support import make_corpus_df, data_dir, frame, rows

THEMES = {
    theme: [theme + letter for letter in "abcdefghijkl"]
    for theme in ("sea", "war", "law")
}
COUNTS = "word string, doc string, count bigint"


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_dir):
    if request.param == "generated":
        return data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return awkward_dir


@pytest.fixture(scope="module")
def themed_lines():
    """Return synthetic single-theme documents, plus a blank and a single-word document."""
    rng = random.Random(6)
    texts = {
        f"f/{theme}{n}": "\n".join(" ".join(rng.choices(words, k=8)) for _ in range(6))
        for theme, words in THEMES.items()
        for n in range(20)
    }
    return make_corpus_df(texts | {"f/blank": None, "f/lonely": "unique"})


def dense_unit_vectors(counts_df):
    """Return the documents with non-zero TF-IDF vectors, in byte order, and their unit vectors."""
    tf = (
        counts_df.toPandas()
        .pivot(index="doc", columns="word", values="count")
        .fillna(0)
    )
    tfidf = tf.to_numpy() * np.log(len(tf) / (tf.to_numpy() > 0).sum(axis=0))
    norms = np.linalg.norm(tfidf, axis=1)
    return list(tf.index[norms > 0]), tfidf[norms > 0] / norms[norms > 0, None]


def assert_good_neighbours(result_df, counts_df):
    docs, vectors = dense_unit_vectors(counts_df)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    result_df = result_df.toPandas().sort_values(["doc", "place"])
    for doc, neighbours in result_df.groupby("doc"):
        assert list(neighbours.place) == list(range(1, len(neighbours) + 1))[:5]
        assert (
            neighbours.other_doc.is_unique
            and neighbours.similarity.is_monotonic_decreasing
        )
        expected = [
            cosines[docs.index(doc), docs.index(other)]
            for other in neighbours.other_doc
        ]
        assert (
            list(neighbours.similarity) == pytest.approx(expected) and min(expected) > 0
        )
    assert result_df.similarity.sum() >= 0.85 * np.sort(cosines)[:, -5:].sum()


def test_related_documents(spark, folder):
    related_df = index.related_documents(spark, folder)
    assert_good_neighbours(related_df, index.index_term_counts(spark, folder))


def test_similarity_search_increases_breadth_without_rescoring_pairs(
    spark, monkeypatch
):
    pair_batches = []
    original_cosines = similarity._cosines

    def spy_cosines(pairs_df, *args):
        pair_batches.append({frozenset(pair) for pair in pairs_df.collect()})
        return original_cosines(pairs_df, *args)

    monkeypatch.setattr(similarity, "_cosines", spy_cosines)
    counts_df = materialize(index.index_term_counts(spark, data_dir("sf0.01")))
    assert_good_neighbours(
        similarity.related_documents(counts_df, breadth=2), counts_df
    )
    assert len(pair_batches) > 1 and sum(map(len, pair_batches)) == len(
        set().union(*pair_batches)
    )


def test_holdout_labels_are_evaluated_but_excluded_from_training():
    lines_df = make_corpus_df(
        {"f/a": "sail", "f/b": "sword", "f/c": "sail", "f/d": "sword sword"}
    )
    labels = [
        ("a", "sea", False),
        ("b", "war", False),
        ("c", "sea", True),
        ("d", "law", True),
    ]
    labels_df = frame(labels, "doc_genres")
    result_df = genres.classify_genres(
        term_counts(lines_df), lines_df.select("doc"), labels_df
    )
    assert rows(result_df.where(~F.col("trained"))) == [
        ("c", False, "sea"),
        ("d", False, "war"),
    ]
    assert rows(genres.holdout_accuracy(result_df, labels_df)) == [(2, 0.5)]


def test_class_prior_outweighs_weak_evidence_with_thousands_of_genres():
    counts = [(f"w{n}", f"d{n}", 50) for n in range(3000)] + [
        ("w7", "new", 3),
        ("rare", "d0", 1),
    ]
    labels = [(f"d{n}", f"g{n}", False) for n in range(3000)]
    labels += [(f"blank{n}", "common", False) for n in range(9)]
    counts_df = frame([*counts, ("rare", "faint", 1)], COUNTS)
    docs_df = frame(
        [("new",), ("faint",), *(label[:1] for label in labels)], "doc string"
    )
    result_df = genres.classify_genres(counts_df, docs_df, frame(labels, "doc_genres"))
    assert rows(result_df.where("NOT trained")) == [
        ("faint", False, "common"),
        ("new", False, "g7"),
    ]


def test_topic_model_recovers_rare_word_topic_in_large_vocabulary(as_if_large):
    common_terms = [
        (f"w{n}", f"d{(n + step) % 7}", 1) for n in range(10_500) for step in range(3)
    ]
    rare_terms = [
        (f"rare{n}", f"special{doc}", 2000) for n in range(10) for doc in range(2)
    ]
    model = topics.fit_topic_model(
        frame(common_terms + rare_terms, COUNTS), k=2, iterations=4
    )
    top_words = model.words.toPandas().groupby("topic").word.agg(set)
    assert {word for word, _, _ in rare_terms} in list(top_words)


def test_topic_model_recovers_synthetic_themes(themed_lines):
    model = topics.fit_topic_model(
        materialize(term_counts(themed_lines)), k=3, leading_words=5
    )
    topic_themes = {(row.topic, row.word[:3]) for row in model.words.collect()}
    assert sorted(theme for _, theme in topic_themes) == sorted(THEMES)

    mixtures_pdf = model.mixtures.toPandas().pivot(
        index="doc", columns="topic", values="weight"
    )
    np.testing.assert_allclose(mixtures_pdf.sum(axis=1), 1)
    themed_pdf = mixtures_pdf.drop("lonely")
    assert len(themed_pdf) == 60
    assert all(
        doc.startswith(dict(topic_themes)[topic])
        for doc, topic in themed_pdf.idxmax(axis=1).items()
    )


def make_flow_record(phone, days_ago, volume):
    received_at = datetime(2024, 3, 31, 12) - timedelta(days_ago)
    return (1, received_at, None, phone, None, None, None, volume, None, None)


def test_identical_subscribers_share_a_segment():
    records_df = frame(
        [make_flow_record(phone, 0, 5) for phone in "abc"], "flow_records"
    )
    assert (
        len(
            {
                row.segment
                for row in subscribers.segment_subscribers(records_df).collect()
            }
        )
        == 1
    )


def test_fewer_subscribers_than_segments():
    records_df = frame(
        [make_flow_record("a", 0, 5), make_flow_record("b", 0, 500)], "flow_records"
    )
    assert {
        row.segment for row in subscribers.segment_subscribers(records_df).collect()
    } == {0, 1}


def test_forecast_beats_naive_baseline_without_data_leakage(spark):
    records_df = read_table(spark, data_dir("sf0.1"), "flow_records")
    forecasts_df = subscribers.forecast_usage(records_df)
    metrics = subscribers.forecast_errors(forecasts_df).first()
    assert (
        metrics.phones >= 1000 and metrics.model_error <= 0.95 * metrics.last_week_error
    )

    last_day = records_df.agg(F.max(F.to_date("received_at"))).first()[0]
    is_train = F.to_date("received_at") <= last_day - timedelta(7)
    perturbed_df = records_df.withColumn(
        "up_flow", F.when(is_train, F.col("up_flow")).otherwise(10**12)
    )
    actual = dict(
        rows(subscribers.forecast_usage(perturbed_df).select("phone", "forecast"))
    )
    assert actual == pytest.approx(dict(rows(forecasts_df.select("phone", "forecast"))))


def test_forecast_falls_back_to_last_week_without_training_history():
    usage = [("a", 6, 7), ("a", 7, 3), ("a", 13, -1), ("new", 1, 9), (None, 0, 1)]
    records_df = frame(
        [make_flow_record(*row) for row in [*usage, ("idle", 12, None)]], "flow_records"
    )
    assert rows(subscribers.forecast_usage(records_df)) == [
        ("a", 3, 7, pytest.approx(3)),
        ("idle", 0, 0, 0),
    ]


def test_forecast_fits_small_dataset_using_full_history():
    def run_forecast(oldest_week_volume):
        growing_usage = [
            make_flow_record(f"p{n}", 7 * week, 3 ** (n // 4 + 14 - 2 * week))
            for n in range(36)
            for week in range(8)
        ]
        df = frame(
            [*growing_usage, make_flow_record("p0", 49, oldest_week_volume)],
            "flow_records",
        )
        return subscribers.forecast_usage(df)

    metrics = subscribers.forecast_errors(run_forecast(0)).first()
    assert metrics.phones == 36 and metrics.model_error < 0.5 * metrics.last_week_error
    assert rows(run_forecast(10**9))[0] != pytest.approx(rows(run_forecast(0))[0])
