"""Test Kneser-Ney perplexity against a reference model, and the quality filter against labels."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm import queries
from tallymill.llm.frames import read_table
from tallymill.llm.kneser_ney import discounts, load_ngram_model, train_ngram_model
from tallymill.llm.perplexity import compute_perplexity
from tallymill.llm.quality import classify_quality, drop_rejected
from tests.llm.samples import documents, edge_case_rows, random_text, words_of
from tests.support import data_dir, frame, sort_rows, rows


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney model that scores each n-gram recursively."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *discounts([counts_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = []
        for word in [" start"] * (self.order - 1) + words_of(text) + [" end"]:
            tokens.append(
                (word, tokens[-1][1] + 1 if tokens and tokens[-1][0] == word else 0)
            )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(n, 3)] for word, n in followers.items()
        }
        discounted_count = followers.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if words_of(text) else None


def ids(*doc_ids):
    return frame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([9, 0, 1, 1]) == discounts([10, 1, 50, 1]) == (0.5, 1.0, 1.5)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel([random_text(random.Random(1), 500)], 3)
    vocabulary = [*reference.followers[()], ("unknown", 0)]
    for ngram in reference.grams("th er never seen"):
        assert sum(
            reference.probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_perplexity_matches_reference_model(spark, tmp_path, order, as_if_large):
    rng = random.Random(order)
    training_rows = [
        (n, random_text(rng, 80), "en", "web") for n in range(60)
    ] + edge_case_rows(100)
    train_ngram_model(
        documents(training_rows), tmp_path / "model", order=order, shard_bytes=6000
    )
    unseen = [random_text(rng, 50), random_text(rng, 50, "de"), "th th th th th", "th"]
    input_rows = training_rows[50:] + [
        (200 + n, text, "en", "web") for n, text in enumerate(unseen)
    ]

    model = load_ngram_model(spark, tmp_path / "model")
    result_df = compute_perplexity(documents(input_rows), model, passes=2)
    reference = ReferenceKneserNeyModel([row[1] for row in training_rows], order)
    expected = sort_rows(
        (n, len(words_of(text)), reference.perplexity(text))
        for n, text, *_ in input_rows
    )
    assert model.shards > 3 and result_df.first()["a.b"] == "mine"
    assert rows(result_df.select("doc_id", "words", "perplexity")) == [
        (n, word_count, value and pytest.approx(value, rel=1e-4))
        for n, word_count, value in expected
    ]


def test_each_language_has_its_own_threshold(as_if_large):
    rng = random.Random(3)
    clean = [
        (n, random_text(rng, 150, lang), lang, "web")
        for n, lang in enumerate(["en", "de"] * 100)
    ]
    unlabelled = [(300 + n, random_text(rng, 150, "ru"), "ru", "web") for n in range(5)]
    long_clean = random_text(rng, 300_000)
    junk = [
        "th " * 200,
        " | ".join(words_of(random_text(rng, 100))),
        clean[0][1] + " $$$" * 300_000,
    ]
    docs_df = documents(
        [*clean, *unlabelled, (400, long_clean, "en", "web"), *edge_case_rows(600)]
        + [(500 + n, text, "en", "web") for n, text in enumerate(junk)]
    )
    classified_df = classify_quality(docs_df, ids(None, 0, *range(120))).persist()
    actual = classified_df.collect()
    assert len(actual) == docs_df.count()
    rejected_ids = {row.doc_id for row in actual if not row.keep}
    assert rejected_ids >= {500, 501, 502, 600, 601, 602} and not rejected_ids & set(
        range(500)
    )
    thresholds = {(row.lang, row.threshold) for row in actual}
    assert len(thresholds) == len({threshold for _, threshold in thresholds}) == 4

    accepted_df = drop_rejected(docs_df, classified_df)
    assert accepted_df.columns == docs_df.columns
    assert rows(accepted_df.select("doc_id")) == sort_rows(
        (row.doc_id,) for row in actual if row.keep
    )
    classified_df.unpersist()


def test_empty_trusted_set_keeps_all_documents_with_words():
    actual = classify_quality(documents(edge_case_rows(0)), ids()).collect()
    assert len(actual) == 10 and all(row.keep == (row.words > 0) for row in actual)


def test_empty_table():
    assert classify_quality(documents([]), ids(1)).collect() == []


def test_accuracy_on_holdout_labels(spark):
    folder = data_dir("sf0.1")
    trusted_df = queries.trusted_documents(spark, folder).filter("doc_id % 2 = 0")
    classified_df = classify_quality(read_table(spark, folder, "documents"), trusted_df)
    holdout_df = read_table(spark, folder, "labels").filter("doc_id % 2 = 1")
    confusion = Counter(
        rows(classified_df.join(holdout_df, "doc_id").select("quality", "keep"))
    )
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.95 * (confusion[0, True] + confusion[0, False])
