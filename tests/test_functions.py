"""Tests for column expressions."""

import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions import layouts, paths, text, times
from tallymill.functions.columns import floor_div
from tallymill.functions.numbers import checked_sum, parse_long
from tallymill.functions.text import Tokenizer, extract_words
from tallymill.session import session_settings
from tests.support import frame

ALPHABET = "abZ É\t\n\r\f\v\xa0!\"#$%&'()*+,-./:;<?@[\\]_019é日🌿"


def evaluate(expression, *values, kind="string"):
    df = frame([(value,) for value in values], f"value {kind}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        (Tokenizer.RAW, ["[Exit]", "O'er", "42!", "Café\tx_y", "3.14\va"]),
        (Tokenizer.PUNCT, ["[exit", "o", "er", "42", "café", "x_y", "3", "14\va"]),
        (Tokenizer.ALPHA, ["exit", "o", "er", "caf", "x", "y", "a"]),
    ],
)
def test_tokenizers(tokenizer, expected):
    line = "[Exit]  O'er 42!\r\nCafé\tx_y 3.14\va"
    assert evaluate(extract_words("value", tokenizer), line, "", " ", None) == [
        expected,
        [],
        [],
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=40), min_size=20, max_size=40))
def test_tokenizers_match_equivalent_cleaning_pipelines(lines):
    lowercased = F.lower("value")
    pipelines = {
        Tokenizer.RAW: text.split_nonempty("value", " \r\n"),
        Tokenizer.PUNCT: text.split_whitespace(text.strip_punctuation(lowercased)),
        Tokenizer.ALPHA: text.split_nonempty(text.letters_only(lowercased), " "),
    }
    actual = evaluate(
        F.array(*(extract_words("value", mode) for mode in pipelines)), *lines
    )
    assert actual == evaluate(F.array(*pipelines.values()), *lines)
    assert [row[2] for row in actual] == [
        re.findall("[a-z]+", line.lower()) for line in lines
    ]


def test_strip_punctuation_replaces_exactly_eighteen_characters():
    printable = "".join(map(chr, range(0x21, 0x7F)))
    [stripped] = evaluate(text.strip_punctuation("value"), printable)
    removed = "".join(
        char for char, output_char in zip(printable, stripped) if output_char == " "
    )
    assert removed == "!\"#$%&'()*+,-.:;?]"


def test_split_nonempty_treats_separators_as_literals():
    assert evaluate(text.split_nonempty("value", "^-]"), "a^b--c]d.e") == [
        ["a", "b", "c", "d.e"]
    ]


def test_parse_long_is_strict():
    valid = {
        "12": 12,
        "+5": 5,
        "-0": 0,
        "007": 7,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    assert evaluate(parse_long("value"), *valid) == list(valid.values())
    invalid = ["", "+", " 12 ", "12\n", "1.0", "1e3", "5L", "١٢", str(2**63), None]
    assert evaluate(parse_long("value"), *invalid) == [None] * len(invalid)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_overflow(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(checked_sum("value"), 2**62, None, 1, kind="bigint") == [
            2**62 + 1
        ]
        assert evaluate(checked_sum("value"), 2**63 - 1, 5, -5, kind="bigint") == [
            2**63 - 1
        ]
        with pytest.raises(PySparkException, match="overflow"):
            evaluate(checked_sum("value"), 2**62, 2**62, kind="bigint")


def test_floor_div_is_exact_and_rounds_down():
    values = [-11, -10, -1, 0, 9, 2**62 + 7]
    assert evaluate(floor_div("value", 10), *values, kind="bigint") == [
        v // 10 for v in values
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_period_start_ignores_session_time_zone(spark, zone):
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 7), datetime(1969, 12, 31, 23, 59)]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        hour_start = times.period_start("value", timedelta(hours=1))
        actual = evaluate(hour_start, *timestamps, kind="timestamp_ntz")
    assert actual == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_path_functions():
    assert evaluate(paths.ancestor_folders("value"), "a/b/c.txt", "c.txt") == [
        ["a", "a/b"],
        [],
    ]
    assert evaluate(paths.is_hidden("value"), "_a/b", "a/.b", "a_/b.c") == [
        True,
        True,
        False,
    ]
    assert evaluate(paths.percent_decode("value"), "a+b%20%25c%20é") == ["a+b %c é"]


def test_join_with_tabs_writes_null_as_empty_field():
    assert evaluate(layouts.join_with_tabs("value", F.lit(1)), None, "a") == [
        "\t1",
        "a\t1",
    ]
