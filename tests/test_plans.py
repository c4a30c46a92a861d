"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from txnlens.operators.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from txnlens.plans.catalog import all_queries
from txnlens.schema import TREE_FEATURES
from txnlens.session import checkpoint
from txnlens.sources.tables import read_table
from txnlens.trees.multiway import TreeSettings, fit_multiway_trees

SHUFFLE = re.compile(r"\bExchange (hash|range|Single|RoundRobin)")


@pytest.fixture
def plan_of(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield lambda name: get_physical_plan(all_queries()[name](spark, tiny_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    [
        "random_split",
        "holdout_split",
        "quantile_buckets",
        "bucket_subset",
        "score_observed_ranges",
        "alert_decision_paths",
        "score_forest",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not SHUFFLE.search(plan)
    assert "NestedLoop" not in plan
    assert ("Python" in plan) == (name == "score_forest")


def test_forest_above_local_node_limit_is_scored_without_shuffle(
    spark, tiny_dir, monkeypatch
):
    expected = all_queries()["score_forest"](spark, tiny_dir).collect()
    plans = []

    def checkpoint_spy(df):
        if "txn_id" in df.columns:
            plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("txnlens.trees.nodes.MAX_LOCAL_NODES", 800)
    monkeypatch.setattr("txnlens.trees.forest.checkpoint", checkpoint_spy)
    assert_same_rows(
        checkpoint_spy(all_queries()["score_forest"](spark, tiny_dir)).collect(),
        expected,
    )
    assert len(plans) > 1
    assert not any("Exchange" in plan for plan in plans)


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(isfraud,1)" in plan_of("fraud_rows")
    assert "GreaterThanOrEqual(amount," in plan_of("bucket_subset")
    assert "ReadSchema: struct<step:int,isfraud:int>" in plan_of(
        "label_entropy_by_step"
    )
    assert "nameorig" not in plan_of("tree_node_traffic")


def test_expensive_expressions_are_evaluated_once(plan_of):
    assert plan_of("score_observed_ranges").count("lambdafunction(") == 1
    assert plan_of("fraud_profile_end_to_end").count("split(line") == 1


def test_daily_review_queue_applies_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 20, Partial", plan_of("daily_review_queue"))


@pytest.mark.parametrize("name", ["roc_curve", "roc_area_of_scores"])
def test_score_windows_are_partitioned_by_slice(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*?)value#\d+ (?:ASC|DESC)", plan_of(name)
    )
    assert windows
    assert all("slice" in partition for partition in windows)
    assert "FileScan" not in plan_of(
        name
    ), "all further work starts from the stored counts"


@pytest.mark.parametrize(
    "name", ["receiver_branch_entropy", "model_agreement", "confusion_matrix"]
)
def test_totals_and_pairwise_aggregations_avoid_joins(plan_of, name):
    assert not re.search("Join|Cartesian", plan_of(name))


def test_join_side_above_row_limit_is_not_broadcast(spark):
    large_df = spark.range(10**9)
    for row_count, is_broadcast in [
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ]:
        plan = get_physical_plan(
            large_df.join(broadcast_if_small(spark.range(10**8), row_count), "id")
        )
        assert ("Broadcast" in plan) == is_broadcast


def test_training_job_count_does_not_scale_with_nodes_or_trees(spark, tiny_dir):
    def count_jobs_and_nodes(job_group, variants):
        spark.sparkContext.setJobGroup(job_group, job_group)
        roots = fit_multiway_trees(
            read_table(spark, tiny_dir, "txn_log"), TREE_FEATURES, variants
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        return len(job_ids), sum(1 for root in roots for _ in root.walk())

    baseline_jobs, baseline_nodes = count_jobs_and_nodes(
        "one", [("true", TreeSettings(2, 2))]
    )
    jobs, nodes = count_jobs_and_nodes(
        "many", [(f"step > {i}", TreeSettings(10, 2)) for i in range(8)]
    )
    assert nodes > 10 * baseline_nodes
    assert jobs <= baseline_jobs + 1
