from unittest.mock import patch

import pytest

from tallymill.jobs.index import inverted_index
from tallymill.operators import index
from tallymill.sinks.text import write_index
from tests.scaling.costs import random_lines, recorded_costs
from tests.support import frame, rows, read_output_lines

COUNTS = "word string, doc string, count bigint"


def test_materialized_counts_are_scanned_only_for_sorting(spark, tmp_path):
    lines_df = random_lines(50, 5, 100)
    with recorded_costs(spark, tmp_path) as metrics:
        inverted_index(spark, lines_df, tmp_path / "out")
    assert 0 < metrics.rows_read <= 2 * index.term_counts(lines_df).count()


@pytest.mark.parametrize("distinct", [True, False])
def test_unskewed_posting_lists_are_not_split_into_blocks(tmp_path, distinct):
    counts_df = index.term_counts(random_lines(50, 5, 100))
    with patch.object(
        index, "posting_blocks", wraps=index.posting_blocks
    ) as blocks_spy:
        write_index(counts_df, tmp_path / "out", piece_size=7, distinct=distinct)
    blocks_spy.assert_not_called()
    expected = rows(index.build_postings(counts_df))
    assert read_output_lines(tmp_path / "out") == ["\t".join(row) for row in expected]


@pytest.mark.parametrize("docs", [[f"d{n:03}" for n in range(300)], ["d"] * 300])
def test_skewed_posting_list_is_split_into_blocks(tmp_path, docs):
    counts_df = frame([("hot", doc, 1) for doc in docs] + [("rare", "d", 2)], COUNTS)
    with patch.object(
        index, "posting_blocks", wraps=index.posting_blocks
    ) as blocks_spy:
        write_index(
            counts_df,
            tmp_path / "out",
            piece_size=7,
            distinct=len(set(docs)) == len(docs),
        )
    assert blocks_spy.call_count == 1
    postings = "".join(f"{doc}-->1 " for doc in docs)
    assert read_output_lines(tmp_path / "out") == [f"hot\t{postings}", "rare\td-->2 "]


@pytest.mark.parametrize(
    "lines, expected",
    [
        ([], []),
        ([("a", None), ("a", ""), (None, "42")], []),
        ([("a", None), ("b", "X x"), ("b", "X x"), ("", "x")], ["x\t-->1 b-->4 "]),
    ],
)
def test_index_handles_wordless_and_duplicate_lines(spark, tmp_path, lines, expected):
    inverted_index(spark, frame(lines, "doc string, text string"), tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == expected
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_empty_counts_produce_no_postings():
    assert rows(index.build_postings(frame([], COUNTS))) == []
