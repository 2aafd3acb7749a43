from tallymill.models.clusters import cluster_documents
from tallymill.operators.index import term_counts
from tallymill.plans.lineage import materialize_with_stats
from tallymill.session import session_settings
from tests.scaling.costs import random_lines, recorded_costs


def test_centroids_too_large_to_broadcast_do_not_reshuffle_documents(spark, tmp_path):
    counts = materialize_with_stats(term_counts(random_lines(150, 20, 200)))
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}),
        recorded_costs(spark, tmp_path) as metrics,
    ):
        assert len(cluster_documents(counts.frame).collect()) == 150
    assert 0 < metrics.shuffled_rows < 4 * counts.rows
