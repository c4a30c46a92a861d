"""Jobs that train or prune a model, save it by name and work with the saved model."""

from pyspark.sql import DataFrame

from txnlens.operators.frames import project, union_all
from txnlens.operators.prepare import select_features, filter_trainable_rows
from txnlens.operators.splits import holdout_split
from txnlens.schema import NUMERIC_FEATURES, TREE_FEATURES, Features
from txnlens.session import checkpoint
from txnlens.trees.forest import compute_forest_node_counts
from txnlens.trees.mllib import binary_tree, fit_classifiers, random_forest
from txnlens.trees.multiway import TreeSettings, fit_multiway_tree
from txnlens.trees.pruning import build_pruning_report, apply_pruning
from txnlens.trees.scoring import TreeScorer
from txnlens.trees.store import ModelStore


def train_tree(
    history_df: DataFrame,
    store: ModelStore,
    model_name: str,
    settings: TreeSettings = TreeSettings(),
    relative_error: float = 0.0,
    term_digits: int | None = None,
    features: Features = TREE_FEATURES,
) -> DataFrame:
    """Train a multiway tree, save it as ``model_name`` and return its nodes."""
    root = fit_multiway_tree(
        history_df, features, settings, relative_error, term_digits
    )
    return store.save(model_name, [root], features)


def train_tree_and_forest(
    history_df: DataFrame,
    store: ModelStore,
    model_names: tuple[str, str] = ("binary_tree", "random_forest"),
    key: str = "txn_id",
    features: Features = NUMERIC_FEATURES,
    test_fraction: float = 0.1,
) -> DataFrame:
    """Train and save a binary tree and a random forest, then run the saved models on a holdout set.

    Returns the nodes of both models with per-node ``test_rows`` and ``test_frauds`` counts.
    """
    trainable_df = select_features(
        filter_trainable_rows(history_df, features), features, [key]
    )
    split_df = holdout_split(trainable_df, key, test_fraction)
    train_df = split_df.filter("split = 'train'")
    test_df = checkpoint(split_df.filter("split = 'test'"))
    fitted_models = fit_classifiers(
        train_df, features, key, [binary_tree(), random_forest()]
    )
    reports = []
    for model_name, model in zip(model_names, fitted_models, strict=True):
        nodes_df = store.save(
            model_name, model.trees(history_df.sparkSession), features
        )
        node_counts_df = compute_forest_node_counts(
            nodes_df, model_name, test_df, features
        )
        test_counts_df = project(
            node_counts_df, "node_id", test_rows="n", test_frauds="frauds"
        )
        reports.append(nodes_df.join(test_counts_df, "node_id", "left"))
    return union_all(reports).fillna(0, ["test_rows", "test_frauds"])


def prune_tree(
    nodes_df: DataFrame,
    model_name: str,
    validation_df: DataFrame,
    store: ModelStore,
    pruned_name: str,
    features: Features = TREE_FEATURES,
) -> DataFrame:
    """Prune a tree on labelled holdout rows, save it as ``pruned_name`` and return the report."""
    report_df = checkpoint(
        build_pruning_report(
            TreeScorer.stored(nodes_df, [model_name], features), validation_df
        )
    )
    store.save_nodes(pruned_name, apply_pruning(nodes_df, report_df), features)
    return report_df
