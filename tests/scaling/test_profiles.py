from tallymill.operators import profiles
from tests.scaling.costs import random_lines, recorded_costs
from tests.support import make_corpus_df, rows


def test_shuffle_rows_per_task_do_not_exceed_line_count(spark, tmp_path):
    lines_df = random_lines(50, 20, 5000).checkpoint().coalesce(2)
    with recorded_costs(spark, tmp_path) as metrics:
        assert {
            row.word_count for row in profiles.compare_tokenizers(lines_df).collect()
        } == {400}
    assert 0 < metrics.most_rows_from_a_task <= lines_df.count()


def test_splitting_document_across_tasks_preserves_statistics(monkeypatch):
    lines_df = random_lines(2, 50, 300).union(
        make_corpus_df({"f/short": "O'er 42", "f/blank": None})
    )
    expected = rows(profiles.compare_tokenizers(lines_df))
    monkeypatch.setattr(profiles, "_TEXT_BYTES_PER_TASK", 800)
    assert rows(profiles.compare_tokenizers(lines_df)) == expected
