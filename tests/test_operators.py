"""Tests for operator edge cases and physical query plans."""

import random
import re
from datetime import datetime, timedelta
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallymill.operators import index, positions, spelling, words
from tallymill.operators.logs import summarize_log
from tallymill.operators.phrases import recurring_phrases
from tallymill.operators.sessions import peak_windows, sessionize
from tallymill.operators.usage import top_hosts
from tallymill.sources.tables import read_table
from tests.support import (
    make_corpus_df,
    data_dir,
    frame,
    get_executed_plan,
    rows,
    make_words_df,
)


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/corpus_lines.parquet")


def count_shuffles(plan):
    return len(re.findall(r"(?<![A-Za-z])Exchange ", plan))


def test_merge_stop_words_deduplicates_without_normalizing():
    merged_df = words.merge_stop_words(
        make_words_df("the", "or", "the"), make_words_df("or", "TO", "be ")
    )
    assert rows(merged_df) == [("TO",), ("be ",), ("or",), ("the",)]


def test_frequencies_read_one_column_tokenize_once_and_shuffle_once(lines):
    plan = get_executed_plan(
        words.word_frequencies(lines, make_words_df("the"), min_count=2)
    )
    assert count_shuffles(plan) == 1
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("regexp_extract_all") == 1


def test_small_stop_list_uses_broadcast_anti_join_before_shuffle(lines):
    plan = get_executed_plan(index.term_counts(lines, make_words_df("the")))
    assert count_shuffles(plan) == 1
    assert re.search(r"partial_count.*BroadcastHashJoin.*LeftAnti", plan, re.DOTALL)


def test_large_stop_list_uses_anti_join_after_aggregation(lines, as_if_large):
    plan = get_executed_plan(words.word_frequencies(lines, make_words_df("the")))
    assert re.search(r"LeftAnti.*partial_count", plan, re.DOTALL)


def test_summarize_log_splits_once_and_shuffles_once(spark):
    plan = get_executed_plan(
        summarize_log(read_table(spark, data_dir("sf0.001"), "flow_log"), lenient=True)
    )
    assert (count_shuffles(plan), plan.count("split(")) == (1, 1)
    assert "Python" not in plan


def test_top_hosts_scans_records_once(spark, as_if_large):
    plan = get_executed_plan(
        top_hosts(read_table(spark, data_dir("sf0.001"), "flow_records"))
    )
    assert plan.count("FileScan") == 1


def test_long_postings_lists_are_built_in_chunks(lines, as_if_large):
    counts_df = index.term_counts(lines)
    with_duplicates_df = counts_df.union(counts_df.filter(F.col("word") == "the"))
    chunked_df = index.build_postings(with_duplicates_df, piece_size=7)
    assert rows(chunked_df) == rows(index.build_postings(with_duplicates_df))


def test_sorted_index_shuffles_once_after_counting(lines):
    assert (
        count_shuffles(
            get_executed_plan(
                index.build_postings(index.term_counts(lines)).orderBy("word")
            )
        )
        == 1
    )


def test_posting_blocks_round_trip_term_counts(lines):
    counts_df = index.term_counts(lines)
    blocks_df = index.posting_blocks(counts_df, 5)
    assert rows(index.explode_postings(blocks_df)) == rows(counts_df)
    assert blocks_df.agg(F.max("doc_count")).first()[0] == 5


def test_positional_index_does_not_retokenize_lines(lines):
    assert "regexp_extract_all" not in get_executed_plan(
        positions.positional_index(lines)
    )


@pytest.mark.parametrize(
    "search", [positions.phrase_search, positions.proximity_search]
)
def test_searches_do_not_shuffle_text_columns(lines, search, as_if_large, capsys):
    search(lines, frame([(1, "king queen", None)], "search_requests")).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(r"\b(text|words)#", "".join(shuffle_inputs))


@pytest.mark.parametrize("section_lines", [1, 2, 1000])
def test_positions_and_phrases_span_line_and_section_boundaries(section_lines):
    lines_df = make_corpus_df(
        {"one/d": "la la\n\n42\nLa, di\nla", "two/d": "di la", "two/e": None}
    )
    index_df = positions.positional_index(
        lines_df, make_words_df("di"), section_lines=section_lines
    )
    assert rows(index_df) == [
        ("la", "one", "d", 4, "1,2,3,5"),
        ("la", "two", "d", 1, "2"),
    ]

    phrases = ["la la", "la di la", "la", "la di la di", None]
    requests_df = frame(enumerate(phrases), "request_id bigint, terms string")
    matches_df = positions.phrase_search(
        lines_df, requests_df, section_lines=section_lines
    )
    assert rows(matches_df) == [(0, "one", "d", 2, 1), (1, "one", "d", 1, 3)]


def make_timed_records(*offsets_and_volumes):
    start = datetime(2024, 3, 1)
    usage = [
        ("1", start + offset, volume, None) for offset, volume in offsets_and_volumes
    ]
    return frame(
        usage,
        "phone string, event_time timestamp_ntz, up_flow bigint, down_flow bigint",
    )


def test_gap_equal_to_timeout_does_not_start_new_session():
    offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ]
    sessions_df = sessionize(make_timed_records(*((offset, 1) for offset in offsets)))
    assert [row[3] for row in rows(sessions_df)] == [2, 1]


def test_peak_window_excludes_start_and_breaks_ties_by_earliest_end(as_if_large):
    events = [(0, 5), (0, 2), (60, 7), (200, 9), (200, -4), (259, 2)]
    df = make_timed_records(
        *((timedelta(minutes=offset), volume) for offset, volume in events)
    )
    assert rows(peak_windows(df)) == [("1", datetime(2024, 3, 1), 7, 2)]


@cache
def edit_distance(first, second):
    if not first or not second:
        return len(first) + len(second)
    sub_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        sub_cost,
        1 + edit_distance(first[1:], second),
        1 + edit_distance(first, second[1:]),
    )


def test_suggestions_include_all_words_within_edit_distance_two():
    rng = random.Random(4)

    def mutate(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "x", "a"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    query_words = [
        "".join(rng.choices("abcdefg", k=length)) for length in [*range(1, 15), 40]
    ]
    vocab = {mutate(word) for word in query_words for _ in range(120)} - {
        "",
        *query_words,
    }
    counts_df = frame([(word, 1) for word in vocab], "word string, count bigint")
    result_df = spelling.spelling_suggestions(
        make_words_df(*query_words), counts_df, k=len(vocab)
    )
    assert rows(result_df.select("word", "suggestion")) == sorted(
        (word, candidate)
        for word, candidate in product(query_words, vocab)
        if abs(len(word) - len(candidate)) <= 2 and edit_distance(word, candidate) <= 2
    )


def test_spelling_variants_merge_transitively():
    counts = {
        "stone": 125,
        "stones": 25,
        "stoves": 5,
        "stove": 26,
        "stovesx": 1,
        "tone": 900,
    }
    merged_df = spelling.merge_spelling_variants(
        frame(counts.items(), "word string, count bigint")
    )
    assert rows(merged_df) == [
        ("stone", 125, "stone", 0, 150),
        ("stones", 25, "stone", 1, 150),
        ("stove", 26, "stove", 0, 32),
        ("stoves", 5, "stove", 1, 32),
        ("stovesx", 1, "stove", 2, 32),
    ]


@pytest.mark.parametrize("length", [48, 49, 5000])
def test_spelling_variants_of_long_words_are_merged(length):
    word = "".join(random.Random(length).choices("abc", k=length))
    middle = length // 2
    variants = [word[1:], word + "x", word[:middle] + "x" + word[middle + 1 :]]
    counts = [(word, 5), *((variant, 1) for variant in variants), (f"x{word}x", 1)]
    merged_df = spelling.merge_spelling_variants(
        frame(counts, "word string, count bigint")
    )
    assert {row.word for row in merged_df.collect() if row.root == word} == {
        word,
        *variants,
    }


def test_long_words_with_shared_prefix_avoid_all_pairs_comparison(spark):
    word = F.concat(F.repeat(F.lit("x"), 60), F.md5(F.col("id").cast("string")))
    canonical_df = spark.range(5000).select(word.alias("word"), F.lit(5).alias("count"))
    variants_df = canonical_df.select(F.concat("word", F.lit("s")), F.lit(1))
    merged_df = spelling.merge_spelling_variants(canonical_df.union(variants_df))
    assert rows(merged_df.groupBy("folded_count").count()) == [(6, 10_000)]


def brute_force_phrases(texts, min_docs):
    docs_by_phrase = {}
    for doc, text in texts.items():
        for tokens in map(str.split, text.split("\n")):
            for start in range(len(tokens)):
                for end in range(start + 3, len(tokens) + 1):
                    docs_by_phrase.setdefault(" ".join(tokens[start:end]), set()).add(
                        doc
                    )
    recurring = {
        phrase for phrase, docs in docs_by_phrase.items() if len(docs) >= min_docs
    }
    subphrases = {
        part for p in recurring for part in (p.partition(" ")[2], p.rpartition(" ")[0])
    }
    return sorted(
        (p, p.count(" ") + 1, len(docs_by_phrase[p])) for p in recurring - subphrases
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_recurring_phrases_in_overlapping_excerpts_and_periodic_text(seed):
    rng = random.Random(seed)
    passage = rng.choices("abcd", k=330)

    def generate_text():
        excerpt = passage[rng.randrange(12) : rng.choice([20, 40, 300, 320, 330])]
        lines = [
            excerpt,
            ["la"] * rng.randrange(60),
            rng.choices("xy", k=30),
            passage[100:119],
        ]
        return "\n".join(map(" ".join, lines))

    texts = {f"f/{n}": generate_text() for n in range(9)}
    assert rows(recurring_phrases(make_corpus_df(texts), 3)) == brute_force_phrases(
        texts, 3
    )
