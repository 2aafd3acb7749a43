from tallymill.models.genres import classify_genres
from tallymill.operators.index import term_counts
from tallymill.plans.lineage import materialize_with_stats
from tallymill.session import session_settings
from tests.scaling.costs import random_lines, recorded_costs
from tests.support import frame


def test_model_too_large_to_broadcast_shuffles_term_counts_once(spark, tmp_path):
    counts = materialize_with_stats(term_counts(random_lines(150, 40, 400)))
    genres_df = frame(
        [(str(n), f"g{n % 2}", n >= 100) for n in range(150)], "doc_genres"
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}),
        recorded_costs(spark, tmp_path) as metrics,
    ):
        predictions = classify_genres(
            counts.frame, genres_df.select("doc"), genres_df
        ).collect()
    assert {row.predicted_genre for row in predictions} == {"g0", "g1"}
    assert 0 < metrics.shuffled_rows < 1.5 * counts.rows
