"""Test checkpointing, joins, ranking and graph algorithms against brute-force implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill.errors import MissingSharedFolderError
from tallymill.plans.graphs import (
    connected_components,
    resolve_roots,
    weighted_page_rank,
)
from tallymill.plans.joins import HotKeySalter, get_broadcast_threshold, lookup_join
from tallymill.plans.lineage import (
    materialize,
    materialize_with_stats,
    new_work_folder,
    get_checkpoint_folder,
)
from tallymill.plans.ordering import number_rows, running_totals, top_k
from tallymill.plans.workspace import Workspace
from tallymill.session import session_settings
from tests.support import frame, sort_rows, get_executed_plan, rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with a skewed join key: half are 0 and some are null."""
    key = F.when(F.col("id") < 15_000, 0).when(F.col("id") > 15_100, F.col("id"))
    return spark.range(30_000, numPartitions=64).withColumn("key", key)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_work_folder(spark, "job")
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_cluster_session_requires_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(MissingSharedFolderError):
        get_checkpoint_folder(session)


def test_materialized_df_reads_from_checkpoint_after_source_is_deleted(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("kept\n")
    old_checkpoints = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))
    df = materialize(spark.read.text(str(source)))
    source.unlink()
    assert rows(df) == [("kept",)]
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))
        - old_checkpoints
    )


def test_size_estimate_includes_string_and_array_bytes():
    df = frame(
        [("é" * 500, [1.0] * 100), (None, None)], "text string, vector array<double>"
    )
    stats = materialize_with_stats(df, texts=F.count("text"))
    assert (stats.rows, stats.totals.texts) == (2, 1)
    assert 1800 <= stats.size_in_bytes < 2000


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("64MB", 64 << 20)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == limit


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed):
    lookup_df = spark.range(20_000).select(F.col("id").alias("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, "key")
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(skewed, lookup_df, "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(skewed, as_if_large, how):
    lookup_df = frame(
        [(0, "a"), (0, "b"), (20_000, "c"), (None, "d")], "key bigint, tag string"
    )
    assert rows(lookup_join(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salting_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, columns
):
    facts_df = skewed.select(columns)
    assert len(HotKeySalter.for_facts(facts_df, ["key"]).hot_hashes) == 1
    joined_df = lookup_join(
        facts_df, spark.range(30_000).select(F.col("id").alias("key")), "key"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_hot_keys_are_detected_across_task_groups(skewed, monkeypatch):
    monkeypatch.setattr("tallymill.plans.tasks._TASKS_PER_MERGE", 5)
    plans, original_take = [], type(skewed).take

    def spy_take(df, num_rows):
        plans.append(get_executed_plan(df))
        return original_take(df, num_rows)

    monkeypatch.setattr(type(skewed), "take", spy_take)
    salter = HotKeySalter.for_facts(skewed, ["key"])
    assert (len(salter.hot_hashes), salter.salts) == (1, 16)
    assert "hashpartitioning(group" in plans[0] and "SinglePartition" not in plans[0]


def test_workspace_is_cleaned_up_on_job_failure(spark):
    with pytest.raises(InterruptedError), Workspace(spark, "doomed") as workspace:
        assert rows(workspace.table(spark.range(2))) == [(0,), (1,)]
        raise InterruptedError
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/doomed-*"))


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, "key", "full")


def test_row_numbers_and_running_totals_span_partitions(as_if_large):
    values = random.Random(3).sample(range(-500, 500), 700)
    df = frame([(value,) for value in values], "value bigint")
    descending = sorted(values, reverse=True)

    numbered_df = number_rows(df, [F.desc("value")], "place")
    assert rows(numbered_df) == sorted(zip(descending, range(1, 701)))
    totals_df = running_totals(df, [F.desc("value")], {"total": F.col("value")})
    assert rows(totals_df) == sorted(zip(descending, accumulate(descending)))
    assert "SinglePartition" not in get_executed_plan(numbered_df) + get_executed_plan(
        totals_df
    )
    assert get_executed_plan(totals_df).count("Exchange") == 1


def test_top_k_applies_limit_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [F.desc("id")], 2)
    assert rows(top_df.filter("key = 0")) == [(14_998, 0, 2), (14_999, 0, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_connected_components_of_long_chains_hubs_and_cycles(as_if_large):
    components = [[f"{n:04}-{chain}" for n in range(400)] for chain in "ab"]
    edges = [edge for chain in components for edge in pairwise(chain)]
    components += [["", *(f"leaf{n}" for n in range(300))], ["x", "y", "🌿"]]
    edges += [(leaf, "") for leaf in components[2][1:]]
    edges += [("x", "y"), ("y", "x"), ("y", "🌿"), ("🌿", "x"), ("alone", "alone")]

    result_df = connected_components(frame(edges, "source string, target string"))
    actual = (
        result_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, components))
    assert all(component in nodes for component, nodes in actual)


def test_resolve_roots_returns_root_and_depth():
    parents = [(f"n{n}", f"n{n - 1}") for n in range(1, 12)] + [("leaf", "other")]
    expected = [(f"n{n}", "n0", n) for n in range(1, 12)] + [("leaf", "other", 1)]
    assert rows(
        resolve_roots(frame(parents, "node string, parent string"))
    ) == sort_rows(expected)


def test_page_rank_with_hub_node(as_if_large):
    edges = [("hub", f"n{n}", n % 5 + 1) for n in range(60)] + [
        ("n1", "n2", 7),
        ("p", "q", 2),
    ]
    directed_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    strength = Counter()
    for source, _, weight in directed_edges:
        strength[source] += weight
    scores = dict.fromkeys(strength, 1.0)
    for _ in range(7):
        contributions = Counter()
        for source, target, weight in directed_edges:
            contributions[target] += scores[source] * weight / strength[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    edges_df = frame(edges, "source string, target string, weight bigint")
    actual = weighted_page_rank(edges_df, 7, 0.85).collect()
    assert {row.node: row.strength for row in actual} == strength
    assert {row.node: row.score for row in actual} == pytest.approx(scores)
