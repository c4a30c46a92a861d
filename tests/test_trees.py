"""Tests for decision tree training, storage and scoring."""

import math
import random

import pytest

from tests import brute_force
from tests.helpers import create_df, collect_sorted_rows
from tests.hostile_tables import generate_edge_case_tables
from txnlens.jobs.experiments import compare_models
from txnlens.operators.frames import project
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.schema import MONEY_FEATURES, TREE_FEATURES, Features
from txnlens.session import session_setting
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import read_table
from txnlens.trees import blocks
from txnlens.trees.binary import fit_binary_tree, fit_binary_trees
from txnlens.trees.diagnostics import compute_node_counts
from txnlens.trees.mllib import (
    THRESHOLD_BINS,
    binary_tree,
    fit_classifiers,
    random_forest,
)
from txnlens.trees.multiway import TreeSettings, fit_multiway_tree, fit_multiway_trees
from txnlens.trees.nodes import Node, RangeColumns, build_node_table
from txnlens.trees.scoring import TreeScorer, predict_tree
from txnlens.trees.structure import check_structure
from txnlens.trees.training import BlockTrainingSet

TWO_FEATURES = Features(("type", "amount"), categorical=("type",))
TRAINING_SCHEMA = "type string, amount double, isfraud int"
TRAINING_ROWS = [
    ("PAYMENT", 10, 0),
    ("PAYMENT", 20, 0),
    ("PAYMENT", 30, 0),
    ("TRANSFER", 40, 0),
    ("CASH_OUT", 50, 0),
    ("TRANSFER", 60, 1),
    ("CASH_OUT", 70, 1),
    ("TRANSFER", 80, 1),
]


def shape_of(root):
    return {
        node.name: (node.split_feature, node.n, node.frauds) for node in root.walk()
    }


@pytest.fixture(scope="module")
def small_tree(spark):
    return fit_multiway_tree(
        create_df(spark, TRAINING_SCHEMA, TRAINING_ROWS), TWO_FEATURES, TreeSettings(2)
    )


@pytest.fixture
def log(spark, hostile_dir):
    return read_table(spark, hostile_dir, "txn_log")


def test_tree_matches_hand_computed_example(small_tree):
    nodes = [
        (
            n.name,
            n.split_feature or n.stop_reason,
            n.category or n.observed_min,
            n.prediction,
        )
        for n in small_tree.walk()
    ]
    assert small_tree.gain == pytest.approx(0.360073, abs=1e-6)
    assert nodes == [
        ("r", "type", None, 0),
        ("r.0000", "amount", "CASH_OUT", 0),
        ("r.0001", "pure", "PAYMENT", 0),
        ("r.0002", "amount", "TRANSFER", 1),
        ("r.0000.0000", "no_features", 50, 0),
        ("r.0002.0000", "pure", 40, 0),
        ("r.0002.0001", "pure", 60, 1),
    ]


@pytest.mark.parametrize("joined", [False, True])
def test_scoring_with_gapless_and_observed_ranges(spark, small_tree, request, joined):
    if joined:
        request.getfixturevalue("tight_limits")
    cases = [
        ("TRANSFER", 60, 1, 1),
        ("TRANSFER", 80, 1, 1),
        ("TRANSFER", 50, 0, None),
        ("TRANSFER", 90, 1, None),
        ("TRANSFER", None, 1, None),
        ("TRANSFER", -math.inf, 1, None),
        ("DEBIT", 10, 0, None),
    ]
    df = create_df(
        spark, "type string, amount double, GAPLESS int, OBSERVED int", cases
    )
    scorer = TreeScorer.trained(spark, {"small": small_tree}, TWO_FEATURES)
    for ranges in RangeColumns:
        results = collect_sorted_rows(
            scorer.score(df, ranges), ranges.name, "prediction"
        )
        assert len(results) == len(cases)
        assert all(expected == predicted for expected, predicted in results)


def test_identical_splits_in_different_subtrees_are_scored_independently(spark):
    df = create_df(
        spark, TRAINING_SCHEMA, [("A", 1, 0), ("A", 2, 1), ("B", 1, 1), ("B", 2, 0)]
    )
    root = fit_multiway_tree(df, TWO_FEATURES)
    scored_df = TreeScorer.trained(spark, {"xor": root}, TWO_FEATURES).score(df)
    assert (root.split_feature, root.gain) == ("type", 0)
    assert collect_sorted_rows(scored_df, "isfraud", "prediction") == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
    ]


def test_single_class_produces_single_leaf_that_scores_any_row(spark):
    df = create_df(spark, TRAINING_SCHEMA, [("A", 1, 1), ("B", 2, 1), ("B", 3, 2)])
    root = fit_multiway_tree(df, TWO_FEATURES)
    scorer = TreeScorer.trained(spark, {"stub": root}, TWO_FEATURES)
    scored_df = scorer.score(
        create_df(spark, TRAINING_SCHEMA, [(None, None, None)]), RangeColumns.OBSERVED
    )
    assert shape_of(root) == {"r": (None, 2, 2)}
    assert collect_sorted_rows(scored_df, "prediction", "probability") == [(1, 1.0)]


def test_jointly_fitted_multiway_trees_match_brute_force(log):
    rows = [
        r
        for r in generate_edge_case_tables()["txn_log"]
        if brute_force.is_trainable(r, TREE_FEATURES)
    ]
    subsets = {
        "true": rows,
        "txn_id > 900": [row for row in rows if row["txn_id"] > 900],
    }
    param_grid = [
        (3, 12, 900),
        (3, 2, 900),
        (3, 12, 30),
        (3, 12, 1),
        (3, 12, 0),
        (40, 12, 150),
    ]
    variants = [
        (predicate, TreeSettings(*params))
        for predicate in subsets
        for params in param_grid
    ]
    for (predicate, settings), root in zip(
        variants, fit_multiway_trees(log, TREE_FEATURES, variants)
    ):
        assert shape_of(root) == brute_force.multiway_tree(
            subsets[predicate], TREE_FEATURES, settings
        )


@pytest.mark.usefixtures("tight_limits")
def test_multiple_categorical_features_with_high_cardinality(spark):
    rng = random.Random(5)
    rows = [
        {
            "a": f"a{rng.randrange(150)}",
            "b": rng.choice([None, "", "b"]),
            "isfraud": rng.randrange(2),
        }
        for _ in range(600)
    ]
    features = Features(("a", "b"), categorical=("b", "a"))
    df = create_df(
        spark, "a string, b string, isfraud int", [row.values() for row in rows]
    )
    expected = brute_force.multiway_tree(rows, features, TreeSettings())
    assert shape_of(fit_multiway_tree(df, features)) == expected


def test_cache_eviction_during_training_does_not_change_tree(spark, log, monkeypatch):
    settings = TreeSettings(max_depth=2)
    original_rows_at = BlockTrainingSet.rows_at
    expected = shape_of(fit_multiway_tree(log, settings=settings))

    def clear_cache_and_get_rows(training_set, nodes):
        spark.catalog.clearCache()
        return original_rows_at(training_set, nodes)

    monkeypatch.setattr(BlockTrainingSet, "rows_at", clear_cache_and_get_rows)
    assert shape_of(fit_multiway_tree(log, settings=settings)) == expected


@pytest.mark.parametrize(("few_values", "passes"), [(10**6, 1), (100, 2), (0, 3)])
def test_category_counts_and_totals_need_no_extra_scan(
    spark, monkeypatch, few_values, passes
):
    valid_rows = [
        {"type": txn_type, "amount": i / 7, "isfraud": int(i % 5 < type_index)}
        for type_index, txn_type in enumerate([None, "", "=", "=", "é "])
        for i in range(200)
    ]
    invalid_rows = [
        ("A", None, 1),
        ("B", math.nan, 0),
        (None, 1.0, None),
        ("A", 1.0, 2),
    ]
    df = create_df(
        spark, TRAINING_SCHEMA, [*(row.values() for row in valid_rows), *invalid_rows]
    )
    rows_routed = spark.sparkContext.accumulator(0)
    original_scan = blocks._scan

    def spy(packed, paths, count_fn, ddl):
        def track_and_count(chunk, node_id, node_rows):
            rows_routed.add(len(node_rows))
            return count_fn(chunk, node_id, node_rows)

        return original_scan(packed, paths, track_and_count, ddl)

    monkeypatch.setattr(blocks, "_scan", spy)
    monkeypatch.setattr("txnlens.operators.histogram._FEW_VALUES", few_values)
    settings = TreeSettings(max_depth=1)
    root, empty_root = fit_multiway_trees(
        df, TWO_FEATURES, [("true", settings), ("NULL", settings)]
    )
    assert shape_of(root) == brute_force.multiway_tree(
        valid_rows, TWO_FEATURES, settings
    )
    assert [child.category for child in root.children] == ["", "=", "é ", None]
    assert shape_of(empty_root) == {"r": (None, 0, 0)}
    assert rows_routed.value == passes * len(valid_rows)


def test_folds_are_counted_in_arrow_batches_without_unpivoting(spark, monkeypatch):
    rng = random.Random(5)
    features = Features(("type", "a", "b"), categorical=("type",))
    rows = [
        {
            "fold": i % 3,
            "type": rng.choice(["x", "y", "", None]),
            "a": rng.uniform(-50, 50),
            "b": rng.choice([0.0, 1e300, rng.uniform(1000, 1001)]),
            "isfraud": rng.randint(0, 1),
        }
        for i in range(900)
    ]
    ddl = "fold int, type string, a double, b double, isfraud int"
    df = create_df(spark, ddl, [row.values() for row in rows])
    settings = TreeSettings(3, 2)
    monkeypatch.setattr("txnlens.operators.histogram._FEW_VALUES", 0)
    monkeypatch.delattr("txnlens.operators.buckets.stack_columns")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        roots = fit_multiway_trees(
            df, features, [(f"fold != {f}", settings) for f in range(3)]
        )
    for fold, root in enumerate(roots):
        train_rows = [row for row in rows if row["fold"] != fold]
        assert shape_of(root) == brute_force.multiway_tree(
            train_rows, features, settings
        )


def test_each_of_20_000_categories_gets_own_branch(spark):
    df = project(
        spark.range(40_000), type="string(id % 20000)", amount="1D", isfraud="id % 2"
    )
    root = fit_multiway_tree(df, TWO_FEATURES)
    categories = sorted(map(str, range(20_000)))
    assert [(child.category, child.n) for child in root.children] == [
        (c, 2) for c in categories
    ]


def test_approximate_tree_is_invariant_to_row_replication(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "txn_log")
    settings = TreeSettings(max_depth=2)
    replicated_df = project(log_df, "*", copy="explode(sequence(1, 40))")
    base_shape = shape_of(
        fit_multiway_tree(log_df, TREE_FEATURES, settings, relative_error=0.01)
    )
    replicated_shape = shape_of(
        fit_multiway_tree(replicated_df, TREE_FEATURES, settings, relative_error=0.01)
    )
    assert replicated_shape == {
        name: (split, 40 * n, 40 * f) for name, (split, n, f) in base_shape.items()
    }
    assert base_shape != shape_of(fit_multiway_tree(log_df, TREE_FEATURES, settings))


def test_entropy_terms_can_be_rounded_in_training(spark):
    df = create_df(spark, TRAINING_SCHEMA, TRAINING_ROWS)
    root = fit_multiway_tree(
        df, TWO_FEATURES, TreeSettings(2, max_depth=1), term_digits=1
    )
    # Unrounded, `type` has the highest information gain. With terms rounded to one decimal,
    # its gain drops to 0.9 - (2 * 1.0 + 3 * 0.9) / 8.
    assert (root.split_feature, root.gain) == (
        "amount",
        pytest.approx(0.9 - 5 * 0.9 / 8),
    )


def test_invalid_settings_are_rejected(log):
    with pytest.raises(ValueError, match="two buckets"):
        TreeSettings(buckets=1)
    with pytest.raises(ValueError, match="numeric features"):
        fit_binary_tree(log, TREE_FEATURES)


def test_stored_trees_are_valid_and_reproduce_training_node_counts(
    spark, log, tmp_path
):
    trees = {
        "multiway": fit_multiway_tree(log),
        "binary": fit_binary_tree(log, MONEY_FEATURES),
    }
    PublishedTable(spark, str(tmp_path)).publish(build_node_table(spark, trees))
    nodes_df = PublishedTable(spark, str(tmp_path)).read()
    train_df = filter_trainable_rows(log, TREE_FEATURES)

    assert collect_sorted_rows(check_structure(nodes_df), "is_valid") == [
        (True,),
        (True,),
    ]
    node_counts_df = compute_node_counts(
        TreeScorer.stored(nodes_df, list(trees)), train_df
    )
    assert collect_sorted_rows(
        node_counts_df, "node_id", "n", "frauds"
    ) == collect_sorted_rows(nodes_df, "node_id", "n", "frauds")
    scored_df = predict_tree(nodes_df, "multiway", train_df, RangeColumns.OBSERVED)
    assert scored_df.filter("prediction IS NULL").isEmpty()


def test_jointly_fitted_binary_trees_match_individual_fits(log):
    predicates = ["step < 300", "false", "step >= 200"]
    joint_trees = fit_binary_trees(log, MONEY_FEATURES, predicates, max_depth=2)
    individual_trees = [
        fit_binary_tree(log.filter(p).repartition(3), MONEY_FEATURES, 2)
        for p in predicates
    ]
    assert list(map(shape_of, joint_trees)) == list(map(shape_of, individual_trees))


def test_deep_tree_scoring_falls_back_to_joins(spark):
    root = node = Node(0, 0.0)
    for depth in range(1, 28):
        node.split_feature = "amount"
        node.add_child(Node(0, depth / 100, lower_bound=depth), "R")
        node = node.children[0]
    scorer = TreeScorer.trained(spark, {"chain": root}, TWO_FEATURES)
    scored_df = scorer.score(
        create_df(spark, TRAINING_SCHEMA, [("A", 0, 0), ("A", 13.5, 0), ("A", 99, 0)])
    )
    assert scorer.inline_roots is None
    assert collect_sorted_rows(scored_df, "probability") == [(0,), (0.13,), (0.27,)]


def test_mllib_models_are_independent_of_partitioning_and_score_unseen_types(
    spark, log
):
    unseen_df = project(
        filter_trainable_rows(log, TREE_FEATURES).drop("type"), "*", type="'VOUCHER'"
    )

    def fit_and_score(train_df):
        learners = [binary_tree(), random_forest(trees=5)]
        models = fit_classifiers(train_df, TREE_FEATURES, "txn_id", learners)
        return [
            collect_sorted_rows(model.score(unseen_df), "txn_id", "probability")
            for model in models
        ]

    baseline_scores = fit_and_score(log)
    assert baseline_scores == fit_and_score(
        log.repartition(3).sortWithinPartitions("amount")
    )
    assert [len(rows) for rows in baseline_scores] == [unseen_df.count()] * 2


@pytest.mark.parametrize("labels", [[], [1], [0, 0], [1, 1]])
def test_mllib_models_handle_empty_or_single_class_training_data(spark, labels):
    ddl = f"id long, {TRAINING_SCHEMA}"
    train_df = create_df(
        spark, ddl, [(i, "A", i, label) for i, label in enumerate(labels)]
    )
    (model,) = fit_classifiers(train_df, TWO_FEATURES, "id", [binary_tree()])
    scored_df = model.score(create_df(spark, ddl, [(9, None, 1, None)]))
    assert collect_sorted_rows(scored_df, "prediction", "probability") == [
        (max(labels, default=0),) * 2
    ]
    assert not any(model.importances().values())


@pytest.mark.usefixtures("tight_limits")
def test_mllib_max_bins_is_independent_of_type_cardinality(spark):
    type_expr = "if(id % 3 = 0, string(id), if(id % 2 = 0, 'PAYMENT', NULL))"
    df = project(
        spark.range(1500), "id", type=type_expr, amount="1D", isfraud="int(id % 2)"
    )
    (tree,) = fit_classifiers(df, TWO_FEATURES, "id", [binary_tree()])
    assert tree.model.getMaxBins() == THRESHOLD_BINS
    assert collect_sorted_rows(
        tree.score(df), "id", "prediction"
    ) == collect_sorted_rows(df, "id", "isfraud")


def test_compare_models_handles_five_rows_with_distinct_types(spark):
    money_exprs = dict.fromkeys(MONEY_FEATURES.names, "double(id)")
    df = project(
        spark.range(5),
        txn_id="id",
        type="string(id)",
        isfraud="int(id % 2)",
        **money_exprs,
    )
    assert compare_models(df).count() == 3
