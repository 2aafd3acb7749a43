from string import ascii_lowercase

from tallymill.operators.phrases import recurring_phrases
from tests.scaling.costs import random_lines, recorded_costs
from tests.support import make_corpus_df, rows


def test_short_phrases_are_found_with_bounded_shuffle(spark, tmp_path):
    with recorded_costs(spark, tmp_path) as metrics:
        assert recurring_phrases(random_lines(100, 10, 19)).collect()
    assert 0 < metrics.shuffled_rows < 2 * 100 * 10 * 20


def test_phrases_of_each_length_are_reported_once_without_subphrases(as_if_large):
    phrases = [
        [ascii_lowercase[n] + suffix for suffix in ascii_lowercase[:n]]
        for n in range(3, 22)
    ]
    phrase_text = "\n".join(" ".join(words) for words in phrases)
    subphrase_text = "\n".join(
        " ".join(part) for words in phrases for part in (words[1:], words[:-1])
    )
    lines_df = make_corpus_df(
        {"f/a": phrase_text, "f/b": phrase_text, "f/c": subphrase_text}
    )
    assert rows(recurring_phrases(lines_df, 2)) == [
        (" ".join(words), len(words), 2) for words in phrases
    ]
