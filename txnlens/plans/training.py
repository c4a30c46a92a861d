"""Queries that train individual models or run training experiments on ``txn_log``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.jobs import experiments, models
from txnlens.operators.evaluation import drop_unscored
from txnlens.operators.frames import create_local_df, project
from txnlens.operators.messages import get_new_transactions
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.splits import holdout_split, random_split
from txnlens.schema import LABEL, NUMERIC_FEATURES, TREE_FEATURES
from txnlens.session import new_run_folder
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import read_table
from txnlens.trees.binary import fit_binary_tree
from txnlens.trees.mllib import Learner, binary_tree, fit_classifiers, random_forest
from txnlens.trees.multiway import TreeSettings, fit_multiway_tree
from txnlens.trees.nodes import RangeColumns, build_node_table, publish_trees
from txnlens.trees.scoring import TreeScorer
from txnlens.trees.store import ModelStore

_BRANCH_COLUMNS = ("split_feature", "category", "observed_min", "observed_max")
_COUNTS = ("n", "frauds", "prediction")


def multiway_tree_fit(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a multiway tree on the full log with exact quantiles, store it and return its nodes."""
    folder = folder or new_run_folder(spark, "multiway-tree")
    root = fit_multiway_tree(
        read_table(spark, data_dir, "txn_log"), TREE_FEATURES, settings
    )
    nodes_df = publish_trees(PublishedTable(spark, folder), {"multiway_tree": root})
    return project(
        nodes_df.filter("n > 0"), "name AS node_id", *_BRANCH_COLUMNS, *_COUNTS
    )


def multiway_tree_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiway tree in fewer scans using approximate quantiles (1% relative rank error)."""
    root = fit_multiway_tree(
        read_table(spark, data_dir, "txn_log"), relative_error=0.01
    )
    nodes_df = build_node_table(spark, {"multiway_tree": root}).filter("n > 0")
    return project(
        nodes_df,
        "name AS node_id",
        "parent_name AS parent_id",
        *_BRANCH_COLUMNS,
        *_COUNTS
    )


def multiway_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiway tree on the training set of an 80:20 split and score the test set."""
    trainable_df = filter_trainable_rows(
        read_table(spark, data_dir, "txn_log"), TREE_FEATURES
    )
    split_df = random_split(trainable_df, "txn_id")
    root = fit_multiway_tree(split_df.filter("split = 'train'"))
    scored_df = TreeScorer.trained(spark, {"multiway_tree": root}).score(
        split_df.filter("split = 'test'")
    )
    return project(scored_df, "txn_id", "prediction", "probability")


def train_and_score_new_txns(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    name: str = "fraud_tree",
) -> DataFrame:
    """Fit a tree on the log, store it and score new transactions within its observed ranges."""
    store = ModelStore(spark, folder or new_run_folder(spark, "models"))
    log_df = read_table(spark, data_dir, "txn_log")
    feed_df = read_table(spark, data_dir, "txn_feed")
    models.train_tree(log_df, store, name, term_digits=5)
    is_untrained = not any(store.training_rows(name))
    new_txns_df = get_new_transactions(
        feed_df.limit(0) if is_untrained else feed_df, log_df, TREE_FEATURES.names
    )
    scored_df = store.score(name, new_txns_df, RangeColumns.OBSERVED)
    return project(drop_unscored(scored_df), "txn_id", "prediction", "probability")


def binary_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact depth-4 binary tree on the seven numeric features and return its nodes."""
    root = fit_binary_tree(read_table(spark, data_dir, "txn_log"), NUMERIC_FEATURES)
    nodes_df = build_node_table(spark, {"binary_tree": root}).filter("n > 0")
    return project(nodes_df, "name AS node_id", "split_feature", "threshold", *_COUNTS)


def binary_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 10% holdout set with a depth-4 entropy tree trained on the rest of the log."""
    return _predict_holdout(read_table(spark, data_dir, "txn_log"), binary_tree())


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 10% holdout set with a 100-tree random forest trained on the rest of the log."""
    return _predict_holdout(read_table(spark, data_dir, "txn_log"), random_forest())


def tree_and_forest_store_and_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and store a binary tree and a random forest, then count holdout rows per node."""
    store = ModelStore(spark, folder or new_run_folder(spark, "models"))
    nodes_df = models.train_tree_and_forest(
        read_table(spark, data_dir, "txn_log"), store
    )
    node_columns = (
        "split_feature",
        "threshold",
        "probability",
        "test_rows",
        "test_frauds",
    )
    return project(
        nodes_df.filter("n > 0"), "model", "tree_no", "name AS node_id", *node_columns
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by random forest importance to cross-check the gain ranking."""
    log_df = read_table(spark, data_dir, "txn_log")
    (forest,) = fit_classifiers(log_df, NUMERIC_FEATURES, "txn_id", [random_forest()])
    ranked = sorted(
        forest.importances().items(), key=lambda item: item[1], reverse=True
    )
    rows = [
        {
            "feature": name,
            "n": forest.train_rows,
            "importance": importance,
            "feature_rank": rank,
        }
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(
        spark, rows, "feature string, n bigint, importance double, feature_rank int"
    )


def tree_settings_sweep(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sweep bucket count, depth limit and node limit, summarizing each multiway tree by level."""
    folder = folder or new_run_folder(spark, "settings-sweep")
    log_df = read_table(spark, data_dir, "txn_log")
    return experiments.run_parameter_sweep(log_df, folder)


def split_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the multiway tree's test metrics for 80:20 and 90:10 train/test splits."""
    return experiments.split_ratio_sweep(read_table(spark, data_dir, "txn_log"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a multiway tree, a binary tree and a random forest under the same conditions."""
    return experiments.compare_models(read_table(spark, data_dir, "txn_log"))


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five-fold train and test ROC AUC for three tree configs to detect overfitting."""
    return experiments.cross_validate(read_table(spark, data_dir, "txn_log"))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining: evaluate each week with a binary tree fitted on prior weeks."""
    return experiments.run_weekly_backtest(read_table(spark, data_dir, "txn_log"))


def _predict_holdout(log_df: DataFrame, learner: Learner) -> DataFrame:
    split_df = holdout_split(filter_trainable_rows(log_df, NUMERIC_FEATURES), "txn_id")
    (model,) = fit_classifiers(
        split_df.filter("split = 'train'"), NUMERIC_FEATURES, "txn_id", [learner]
    )
    scored_df = model.score(split_df.filter("split = 'test'"))
    return project(scored_df, "txn_id", LABEL, "prediction", "probability")
