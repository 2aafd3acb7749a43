from tallymill.operators.positions import positional_index
from tests.scaling.costs import random_lines, recorded_costs
from tests.support import rows


def test_short_files_shuffle_lines_but_not_postings(spark, tmp_path):
    lines_df = random_lines(50, 20, 500)
    with recorded_costs(spark, tmp_path) as metrics:
        index_rows = rows(positional_index(lines_df))
    assert index_rows == rows(positional_index(lines_df, section_lines=7))
    assert 0 < metrics.shuffled_rows < 2 * lines_df.count()
