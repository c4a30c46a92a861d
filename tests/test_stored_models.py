"""Tests for storing models by name, scoring with stored models, and pruning."""

import math
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.plans import stored_trees, training
from txnlens.schema import MONEY_COLUMNS, NUMERIC_FEATURES, Features
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import read_table, get_table_path
from txnlens.trees.forest import compute_forest_node_counts
from txnlens.trees.mllib import binary_tree, fit_classifiers, random_forest
from txnlens.trees.nodes import Node, RangeColumns
from txnlens.trees.store import ModelStore
from txnlens.trees.structure import check_structure


def read_table_rows(data_dir, name):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def matches_child_split(row, feature, child):
    if feature == "type":
        return row["type"] == child["category"]
    if feature not in MONEY_COLUMNS or not brute_force.is_finite(row[feature]):
        return False
    low = child["lower_bound"]
    high = child["upper_bound"]
    return (low is None or row[feature] >= low) and (
        high is None or row[feature] < high
    )


def prune(node, rows, nodes):
    """Recursively prune the subtree at `node` and return its report rows in preorder."""
    errors_as_leaf = sum(row["isfraud"] != node["prediction"] for row in rows)
    unmatched_rows, child_reports = rows, []
    for child in (
        candidate for candidate in nodes if candidate["parent_id"] == node["node_id"]
    ):
        child_rows = [
            row
            for row in unmatched_rows
            if matches_child_split(row, node["split_feature"], child)
        ]
        unmatched_rows = [
            row
            for row in unmatched_rows
            if not matches_child_split(row, node["split_feature"], child)
        ]
        child_reports.append(prune(child, child_rows, nodes))
    unmatched_errors = sum(
        row["isfraud"] != node["prediction"] for row in unmatched_rows
    )
    errors_before, errors_after = (
        unmatched_errors + sum(report[0][column] for report in child_reports)
        for column in (3, 4)
    )
    if errors_after < errors_as_leaf:
        return [
            (node["node_id"], False, len(rows), errors_before, errors_after),
            *sum(child_reports, []),
        ]
    return [(node["node_id"], True, len(rows), errors_before, errors_as_leaf)]


@pytest.mark.parametrize("fixture", ["sample_dir", "hostile_dir"])
def test_pruning_report_and_error_count_match_recursive_reference(
    spark, request, tmp_path, fixture
):
    data_dir = request.getfixturevalue(fixture)
    nodes = sorted(
        read_table_rows(data_dir, "tree_nodes"), key=lambda node: node["node_id"]
    )
    root = next(
        node for node in nodes if node["model"] == "wide" and node["parent_id"] is None
    )
    labelled_rows = [
        row for row in read_table_rows(data_dir, "txn_log") if row["isfraud"] in (0, 1)
    ]
    expected = prune(root, labelled_rows, nodes)
    report_df = stored_trees.prune_stored_tree(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(report_df) == sorted(expected)

    store = ModelStore(spark, str(tmp_path))
    log_df = read_table(spark, data_dir, "txn_log")
    misclassified_df = store.score("wide_pruned", log_df).filter(
        "isfraud = 1 - prediction"
    )
    assert misclassified_df.count() == expected[0][4]


def test_stored_models_match_fitted_models(spark, sample_dir, tmp_path):
    train_df = filter_trainable_rows(
        read_table(spark, sample_dir, "txn_log"), NUMERIC_FEATURES
    )
    learners = [binary_tree(), random_forest(trees=9)]
    columns = ("txn_id", "prediction", "probability")
    for model in fit_classifiers(train_df, NUMERIC_FEATURES, "txn_id", learners):
        nodes_df = ModelStore(spark, str(tmp_path)).save(
            "mine", model.trees(spark), NUMERIC_FEATURES
        )
        structure_df = check_structure(nodes_df, NUMERIC_FEATURES)
        assert collect_sorted_rows(structure_df, "nodes", "is_valid") == [
            (model.size, True)
        ]
        scored_df = ModelStore(spark, str(tmp_path)).score(
            "mine", model.score(train_df)
        )
        assert_same_rows(
            collect_sorted_rows(scored_df, *columns),
            collect_sorted_rows(model.score(train_df), *columns),
        )


def test_held_out_rows_are_counted_at_every_stored_node(spark, sample_dir):
    log_rows = read_table_rows(sample_dir, "txn_log")
    trainable_rows = [
        row for row in log_rows if brute_force.is_trainable(row, NUMERIC_FEATURES)
    ]
    trainable_rows.sort(
        key=lambda row: (brute_force.draw(row["txn_id"], 0), row["txn_id"])
    )
    nodes = sorted(
        training.tree_and_forest_store_and_score(spark, sample_dir).collect()
    )
    trees = [
        ("binary_tree", 0),
        *(("random_forest", tree_index) for tree_index in range(100)),
    ]
    rows_by_node = {
        (*tree, "r"): trainable_rows[: math.ceil(len(trainable_rows) / 10)]
        for tree in trees
    }
    for node in nodes:
        rows = rows_by_node.pop(node[:3])
        assert (node.test_rows, node.test_frauds) == (
            len(rows),
            sum(r["isfraud"] for r in rows),
        )
        for side in "LR" if node.split_feature else "":
            child_rows = [
                r
                for r in rows
                if (r[node.split_feature] <= node.threshold) == (side == "L")
            ]
            rows_by_node[*node[:2], node.node_id + side] = child_rows
    assert not rows_by_node


def test_forest_node_counts_are_unchanged_above_local_node_limit(
    spark, hostile_dir, monkeypatch
):
    nodes_df, log_df = (
        read_table(spark, hostile_dir, name) for name in ("tree_nodes", "txn_log")
    )
    expected = collect_sorted_rows(compute_forest_node_counts(nodes_df, "wide", log_df))
    monkeypatch.setattr("txnlens.trees.nodes.MAX_LOCAL_NODES", 20)
    assert (
        collect_sorted_rows(compute_forest_node_counts(nodes_df, "wide", log_df))
        == expected
    )


def make_stump():
    root = Node.from_counts(4, 1, split_feature="type")
    root.add_child(Node.from_counts(3, 0, category="PAYMENT"), ".0000")
    root.add_child(Node.from_counts(1, 1, category=None), ".0001")
    return root


@pytest.mark.parametrize(
    "root", [make_stump(), Node.from_counts(0, 0)], ids=["trained", "untrained"]
)
def test_tree_is_written_once_and_read_once(
    spark, hostile_dir, tmp_path, monkeypatch, root
):
    monkeypatch.setattr("txnlens.jobs.models.fit_multiway_tree", lambda *_: root)
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        scored_df = training.train_and_score_new_txns(spark, hostile_dir, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert scored_df.isEmpty() == (root.n == 0)
    assert len(context.statusTracker().getJobIdsForGroup(tmp_path.name)) == 2


def test_edge_case_scores_are_unchanged_with_features_only_metadata(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    features = Features(("type",), ("type",))
    edge_case_rows = [(1, "PAYMENT"), (1, "PAYMENT"), (None, None), (2, "")]
    input_df = create_df(spark, "txn_id long, type string", edge_case_rows)
    nodes_df = store.save("mine", [make_stump()], features)
    full_metadata_scores_df = store.score("mine", input_df, RangeColumns.OBSERVED)
    assert store.score("mine", input_df.limit(0), RangeColumns.OBSERVED).isEmpty()

    PublishedTable(spark, str(tmp_path / "mine")).publish(
        nodes_df, note=asdict(features)
    )
    assert (store.training_rows("mine", 0), store.training_rows("mine")) == ([4], None)
    assert store.load("mine", 0)[0].schema == store.load("mine")[0].schema
    for scored_df in (
        full_metadata_scores_df,
        store.score("mine", input_df, RangeColumns.OBSERVED),
    ):
        assert collect_sorted_rows(scored_df, "txn_id", "prediction") == [
            (None, 1),
            (1, 0),
            (1, 0),
            (2, None),
        ]


def test_load_rejects_unknown_and_unsafe_model_names(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load("unknown")
    with pytest.raises(ValueError, match="name"):
        store.load("../elsewhere")
