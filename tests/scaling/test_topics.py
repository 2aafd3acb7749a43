from tallymill.models.topics import fit_topic_model
from tallymill.operators.index import term_counts
from tallymill.plans.lineage import materialize_with_stats
from tests.scaling.costs import random_lines, recorded_costs


def test_iterations_do_not_shuffle_term_counts(spark, tmp_path, as_if_large):
    counts = materialize_with_stats(term_counts(random_lines(100, 20, 200)))
    with recorded_costs(spark, tmp_path) as metrics:
        assert (
            len(fit_topic_model(counts.frame, k=2, iterations=3).mixtures.collect())
            == 200
        )
    assert 0 < metrics.shuffled_rows < 5 * counts.rows
