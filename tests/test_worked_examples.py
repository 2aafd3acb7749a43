"""Test queries on small synthetic datasets against hand-computed results.

These cover cases that a query and its SQL equivalent could both get wrong: ties, thresholds and
formulas.
"""

from datetime import date, datetime
from math import log
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tallymill.jobs.named import QUERIES
from tallymill.sources.tables import SCHEMAS
from tests.support import arrow_table, rows

STOP_LISTS = [
    ("stopword.txt", 1, "the"),
    ("stopword.txt", 2, "the"),
    ("extra.txt", 1, "the"),
    ("extra.txt", 2, "of"),
    ("extra.txt", 3, "King"),
    ("extra.txt", 4, None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table, table_rows in {"stop_lists": STOP_LISTS, **tables}.items():
            pq.write_table(
                arrow_table(table_rows, SCHEMAS[table]), tmp_path / f"{table}.parquet"
            )
        return rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def text(*file_specs):
    """Build `corpus_lines` rows from `"folder/name=line|line"` specs, with IDs starting at 1."""
    files = [spec.split("=") for spec in file_specs]
    lines = [
        (*path.rsplit("/", 1), line)
        for path, content in files
        for line in content.split("|")
    ]
    return {"corpus_lines": [(line_id, *line) for line_id, line in enumerate(lines, 1)]}


def make_search_requests(*queries):
    """Build `search_requests` rows from `"terms"` or `"terms -excluded"`. IDs start at 1."""
    return {
        "search_requests": [
            (n, *q.partition(" -")[::2]) for n, q in enumerate(queries, 1)
        ]
    }


def make_flow_record(
    phone, up, down=None, day=1, month=3, device=None, cell=None, host=None, status=None
):
    event_time = day and datetime(2024, month, day)
    return (
        1,
        event_time or datetime(2024, 3, 1),
        event_time,
        phone,
        device,
        cell,
        host,
        up,
        down,
        status,
    )


def make_flow_log(*flows):
    lines = ["0\t{}\td\tc\t{}\t1\t2\t{}\t{}\t200".format(*flow) for flow in flows]
    return {"flow_log": [(line_id, "gw", line) for line_id, line in enumerate(lines)]}


def test_boolean_search(run):
    corpus = text("x/a=king king sea", "y/a=the war", "x/b=king sea", "x/c=king")
    requests = make_search_requests(
        "Sea the KING sea", "sea king -war the", "the", "king -king"
    )
    assert run("boolean_search", **corpus, **requests) == [
        (1, "a", 3),
        (1, "b", 2),
        (2, "b", 2),
    ]


def test_bm25_scores(run):
    # Three documents have a mean length of 2; the fourth is empty after stop word removal.
    corpus = text("f/a=sea sea war", "f/b=the sea", "f/c=law law", "f/d=the")
    sea_idf = log(1 + 1.5 / 2.5)
    war_idf = log(1 + 2.5 / 1.5)
    assert run("bm25_search", **corpus, **make_search_requests("sea war sea -war")) == [
        (1, 1, "a", approx(sea_idf * 4.4 / 3.65 + war_idf * 2.2 / 2.65)),
        (1, 2, "b", approx(sea_idf * 2.2 / 1.75)),
    ]


def test_bm25_returns_top_10_with_ties_broken_by_doc_name(run):
    corpus = text(*(f"f/{doc}=sea" for doc in "jihgfedcbaZ"))
    actual = run("bm25_search", **corpus, **make_search_requests("sea"))
    assert [row[1:3] for row in actual] == list(enumerate("Zabcdefghi", 1))


def test_proximity_search(run):
    corpus = text(
        "f/tie=sea x x war x|sea x war",
        "f/widest=war" + " x" * 18 + " sea",
        "f/too wide=war" + " the" * 19 + " sea",
    )
    assert run(
        "proximity_search",
        **corpus,
        **make_search_requests("the sea war", "sea the sea"),
    ) == [
        (1, "f", "tie", 3, 4),
        (1, "f", "widest", 20, 1),
    ]


def test_keyword_in_context(run):
    corpus = text("f/a=Sea, a b c d e the SEA|war")
    assert run(
        "keyword_in_context", **corpus, **make_search_requests("sea!", "sea sea", "the")
    ) == [
        (1, 1, 1, "a", "", "a b c d e"),
        (1, 1, 8, "a", "b c d e the", ""),
    ]


def test_word_ranking(run):
    corpus = text("f/a=" + "King, b of the " * 5 + "[a " * 6 + "rare " * 4)
    assert run("word_ranking", **corpus) == [(1, 6, "[a"), (2, 5, "b"), (3, 5, "king")]


def test_normalize_lines(run):
    assert run("normalize_lines", **text("f/a=[É] O'er  4.2x|7")) == [
        (1, "[é] o'er  4.2x", "[é  o er  4 2x", "o er x"),
        (2, "7", "7", ""),
    ]


def test_tokenizer_comparison(run):
    assert run("tokenizer_comparison", **text("f/a=O'er o'er\t42 café", "f/b=")) == [
        ("a", "alpha", 5, 3, 3),
        ("a", "punct", 6, 4, 4),
        ("a", "raw", 3, 3, 7),
        *(("b", tokenizer, 0, 0, 0) for tokenizer in ("alpha", "punct", "raw")),
    ]


def test_document_statistics(run):
    assert run(
        "document_statistics", **text("x/a=The sea of|", "y/a=the war", "x/b=42")
    ) == [
        ("a", 2, 3, 5, 4, 3, 0.4),
        ("b", 1, 1, 0, 0, 0, None),
    ]


def test_stop_list_audit(run):
    actual = run("stop_list_audit", **text("f/a=The King of_x [the"))
    assert actual == [("King", 1, 0, 0), ("of", 1, 0, 1), ("the", 2, 1, 2)]


def test_stop_word_candidates(run):
    corpus = text(
        "f/a=king king of", "f/b=king of", "f/c=sea", "f/d=the", "f/wordless=42"
    )
    assert run("stop_word_candidates", **corpus) == [("king", 2, 0.5, 3)]


def test_min_count_sweep(run):
    actual = run("min_count_sweep", **text("f/a=a b c c c of of"))
    assert actual == [(1, 2, 3, 5, 1.0), (3, 1, 1, 3, 0.6)]


def test_top_words_by_source(run):
    documents = [
        (1, " ".join(ascii_lowercase), "web"),
        (2, "z Z of", "web"),
        (3, "sea", None),
    ]
    assert run("top_words_by_source", documents=documents) == [
        (None, 1, "sea", 1, 1),
        ("web", 1, "z", 3, 2),
        *(
            ("web", rank, word, 1, 1)
            for rank, word in enumerate(ascii_lowercase[:19], 2)
        ),
    ]


def test_collection_keywords(run):
    # `the` is equally frequent in both collections, so it is not overrepresented in either.
    assert run(
        "collection_keywords", **text("x/sub/a=sea sea war the", "y/b=sea war war the")
    ) == [
        ("x", 1, "sea", 2, 1, approx(2 * (2 * log(2 / 1.5) + log(1 / 1.5)))),
        ("y", 1, "war", 2, 1, approx(2 * (2 * log(2 / 1.5) + log(1 / 1.5)))),
    ]


def test_collection_keywords_returns_top_25_with_ties_broken_by_word(run):
    actual = run(
        "collection_keywords", **text("x/a=" + " ".join(ascii_lowercase), "y/b=sea")
    )
    assert actual[:-1] == [
        ("x", rank, word, 1, 0, approx(2 * log(27 / 26)))
        for rank, word in enumerate(ascii_lowercase[:25], 1)
    ]


def test_zipf_law_fit(run):
    corpus = text("x/a=" + "the " * 6 + "b " * 3 + "c " * 2, "flat/a=a b")
    assert run("zipf_law_fit", **corpus) == [
        ("x", 3, approx(-1), approx(log(6)), approx(1))
    ]


def test_ngram_counts(run):
    corpus = text("f/a=The,the the the the|x y|x y", "f/b=the the the the|x y|x y|x|y")
    assert run("ngram_counts", **corpus) == [
        ("the the", 2, 7, 2),
        ("the the the", 3, 5, 2),
    ]


def test_word_collocations(run):
    # After stop word removal, five `a` tokens fall within the window of `b`.
    # The (`a`, `c`) pair occurs only four times.
    corpus = text("f/a=b the a a a a a a|c a a a a")
    assert run("word_collocations", **corpus) == [
        ("a", "b", 5, approx(log(2 * 9 * 5 / (9 * 5))))
    ]


def test_term_dictionary(run):
    actual = run("term_dictionary", **text("f/a=war sea the", "f/Z=sea", "f/c=war war"))
    assert actual == [("sea", 1, 2, 2, "Z"), ("war", 2, 2, 3, "c")]


def test_prefix_completions(run):
    actual = run("prefix_completions", **text("f/a=tf te td tc tb tzzzz tzzzz the"))
    assert actual == [
        ("t", 1, "tzzzz", 2),
        *(
            ("t", rank, word, 1)
            for rank, word in enumerate(["tb", "tc", "td", "te"], 2)
        ),
        *((word, 1, word, 1) for word in ["tb", "tc", "td", "te", "tf"]),
        *((prefix, 1, "tzzzz", 2) for prefix in ["tz", "tzz", "tzzz"]),
    ]


def test_tfidf_keywords(run):
    corpus = text("f/a=z z sea " + " ".join("abcdefghij"), "f/b=sea", "f/c=the")
    assert run("tfidf_keywords", **corpus) == [
        ("a", 1, "z", 2, approx(2 * log(2))),
        *(
            ("a", rank, word, 1, approx(log(2)))
            for rank, word in enumerate("abcdefghi", 2)
        ),
        ("b", 1, "sea", 1, 0),
    ]


def test_log_file_quality(run):
    lines = make_flow_log(
        ("1", "h", 5, 6), ("1", "", 5, 6), ("1", "h", "x", 6), ("1", "", 5, "x")
    )
    assert run("log_file_quality", **lines) == [("gw", 4, 2, 1)]


def test_flow_field_shift_audit(run):
    lines = make_flow_log(("1", "h", 5, 6), ("2", "", 5, 6), ("", "h", 1, 2))
    actual = run("flow_field_shift_audit", **lines)
    assert actual == [("1", 11, 11, 0), ("2", 206, 11, 195), ("d", 202, 0, 202)]


def test_subscriber_ranking(run):
    lines = make_flow_log(
        ("9", "h", 1, 1), ("9", "h", 1, 1), ("10", "h", 0, 4), ("0", "h", -3, 0)
    )
    assert run("subscriber_ranking", **lines) == [
        (1, "10", 4, 4),
        (2, "9", 4, 8),
        (3, "0", -3, 5),
    ]


def test_subscriber_daily_usage(run):
    records = [
        make_flow_record("1", 1, day=29, month=2),
        make_flow_record("1", 10, day=6),
        make_flow_record("1", 101, -1, day=7),
    ]
    assert run(
        "subscriber_daily_usage",
        flow_records=[*records, make_flow_record("1", 5, day=None)],
    ) == [
        ("1", date(2024, 2, 29), 1, 1, 1),
        ("1", date(2024, 3, 6), 10, 11, 10),
        ("1", date(2024, 3, 7), 100, 110, 110),
    ]


def test_usage_spikes(run):
    daily_usage = {
        "even": [1, 1, 1, 2, 3, 4, 25, 26],
        "seven days": [1] * 6 + [11],
        "six days": [1] * 5 + [99],
        "idle": [0] * 6 + [99],
    }
    records = [
        make_flow_record(p, v, day=day)
        for p, volumes in daily_usage.items()
        for day, v in enumerate(volumes, 1)
    ]
    assert run("usage_spikes", flow_records=records) == [
        ("even", date(2024, 3, 8), 26, 2.5, 8),
        ("seven days", date(2024, 3, 7), 11, 1, 7),
    ]


def test_traffic_rollup(run):
    records = [
        make_flow_record("1", 1, 2, cell="c"),
        make_flow_record("1", 10, day=None),
        make_flow_record(None, -4, cell="c"),
    ]
    event_date = date(2024, 3, 1)
    assert run("traffic_rollup", flow_records=records) == [
        ("all", None, None, 3, 1, 7, 2, 9),
        ("cell", None, None, 1, 1, 10, 0, 10),
        ("cell", None, "c", 2, 1, -3, 2, -1),
        ("day", None, None, 1, 1, 10, 0, 10),
        ("day", event_date, None, 2, 1, -3, 2, -1),
        ("day_cell", None, None, 1, 1, 10, 0, 10),
        ("day_cell", event_date, "c", 2, 1, -3, 2, -1),
    ]


def test_top_hosts_per_subscriber(run):
    records = [
        make_flow_record("1", 1, host=host)
        for host in ["z", "Z", "c", "b", "a", None, None, None]
    ]
    assert run(
        "top_hosts_per_subscriber",
        flow_records=[*records, make_flow_record("2", -1, host="a")],
    ) == [
        ("1", 1, "z", 2, 0.25),
        ("1", 2, "a", 1, 0.125),
        ("1", 3, "b", 1, 0.125),
        ("2", 1, "a", -1, None),
    ]


def test_host_traffic_report(run):
    visits = [("1", "a", 399), ("1", "A", 400), (None, "a", None), ("2", None, None)]
    records = [
        make_flow_record(phone, 1, host=host, status=status)
        for phone, host, status in visits
    ]
    actual = run("host_traffic_report", flow_records=records)
    assert actual == [(None, 1, 1, 1, 0, None), ("a", 3, 1, 3, 0, 0.5)]


def test_monthly_usage_change(run):
    november = date(2023, 11, 1)
    january = date(2024, 1, 1)
    totals = [("1", november, 1, 2), ("1", january, 5, 5), ("2", november, 4, 0)]
    assert run(
        "monthly_usage_change", archive_flow_totals=[*totals, ("3", january, 0, 0)]
    ) == [
        (january, "1", 10, 3, 7, "stayed"),
        (january, "2", None, 4, -4, "gone"),
        (january, "3", 0, None, 0, "new"),
    ]


def test_linked_subscribers(run):
    edges = [
        ("9", "x"),
        ("5", "x"),
        ("5", "y"),
        ("10", "y"),
        ("9", None),
        ("7", "9"),
        ("7", None),
    ]
    assert run(
        "linked_subscribers",
        flow_records=[make_flow_record(p, 1, device=d) for p, d in edges],
    ) == [
        ("10", "10", 3, 5),
        ("5", "10", 3, 5),
        ("7", "7", 1, 2),
        ("9", "10", 3, 5),
    ]


def test_approx_heavy_subscribers(run):
    records = [
        make_flow_record("most", 4986, -9),
        make_flow_record("edge", 10),
        make_flow_record("small", 4),
        make_flow_record(None, 99),
    ]
    assert run(
        "approx_heavy_subscribers",
        flow_records=[*records, make_flow_record("idle", 0, day=2)],
    ) == [
        (date(2024, 3, 1), "edge", 10, 5000),
        (date(2024, 3, 1), "most", 4986, 5000),
    ]


def test_folder_usage(run):
    earlier = datetime(2024, 3, 1)
    later = datetime(2024, 3, 2)
    files = [
        ("a/b/x", earlier, b"x" * 1024),
        ("a/_y", later, b"y" * 1023),
        ("top", later, b""),
    ]
    actual = run("folder_usage", stored_files=files)
    assert actual == [("a", 2, 2047, 1, later), ("a/b", 1, 1024, 0, earlier)]
