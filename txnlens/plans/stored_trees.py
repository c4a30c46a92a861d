"""Queries that inspect the models in ``tree_nodes`` or apply them to ``txn_log``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.values import HOURS_PER_DAY, period_number
from txnlens.jobs.models import prune_tree
from txnlens.jobs.scoring import publish_scores, score_and_evaluate
from txnlens.jobs.upserts import ScoreTable
from txnlens.operators.evaluation import select_prediction_pairs
from txnlens.operators.frames import project
from txnlens.schema import TREE_FEATURES
from txnlens.session import new_run_folder
from txnlens.sources.tables import read_table
from txnlens.trees import diagnostics, structure
from txnlens.trees.forest import predict_forest
from txnlens.trees.nodes import RangeColumns
from txnlens.trees.scoring import TreeScorer, predict_tree
from txnlens.trees.store import ModelStore

# Default stored model for scoring transactions.
LIVE_MODEL = "wide"
MULTIWAY_MODELS = ("wide", "medium", "small", "stub")


def tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaves of all stored trees with their depth, prediction and fraud probability."""
    leaves_df = structure.tree_leaves(read_table(spark, data_dir, "tree_nodes"))
    return project(leaves_df, "node_id", "model", "depth", "prediction", "probability")


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the split conditions on each root-to-leaf path."""
    return structure.extract_leaf_rules(read_table(spark, data_dir, "tree_nodes"))


def tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every edge with its split condition, for visualizing the trees."""
    return structure.tree_edges(read_table(spark, data_dir, "tree_nodes"))


def tree_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model for orphan nodes, cycles, invalid splits and overlapping ranges."""
    return structure.check_structure(read_table(spark, data_dir, "tree_nodes"))


def score_all_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score every transaction with the live tree and publish the scores."""
    folder = folder or new_run_folder(spark, "scores")
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    return publish_scores(log_df, nodes_df, LIVE_MODEL, folder)


def score_and_evaluate_trees(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each multiway model's predictions for the labelled log, and report its metrics."""
    folder = folder or new_run_folder(spark, "evaluated")
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    return score_and_evaluate(log_df, nodes_df, MULTIWAY_MODELS, folder)


def score_observed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction-label pairs for rows within the 'medium' model's training ranges."""
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    return select_prediction_pairs(
        predict_tree(nodes_df, "medium", log_df, RangeColumns.OBSERVED), ["txn_id"]
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by averaging the probabilities of the stored forest's trees."""
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    scored_df = predict_forest(
        nodes_df, "forest", project(log_df, "txn_id", *TREE_FEATURES.names)
    )
    return scored_df.drop(*TREE_FEATURES.names)


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled transactions per node of the live tree to find unused or stale branches."""
    return diagnostics.compute_node_counts(*_load_live_tree_and_log(spark, data_dir))


def tree_depth_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live tree truncated at depths 0 to 6 to measure each level's contribution."""
    scorer, log_df = _load_live_tree_and_log(spark, data_dir)
    return diagnostics.evaluate_by_depth(scorer, log_df, max_depth=6).drop("model")


def prune_stored_tree(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply reduced-error pruning to the live tree using ``txn_log``, and store the result."""
    store = ModelStore(spark, folder or new_run_folder(spark, "models"))
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    return prune_tree(nodes_df, LIVE_MODEL, log_df, store, f"{LIVE_MODEL}_pruned")


def unscored_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and frauds unscored under the live tree's observed ranges, by node and reason."""
    return diagnostics.count_unscored_rows(*_load_live_tree_and_log(spark, data_dir))


def alert_decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision path of each transaction that the live tree flags as fraud."""
    return diagnostics.explain_alerts(
        *_load_live_tree_and_log(spark, data_dir), key="txn_id"
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 highest-risk transactions for analyst review."""
    scorer, log_df = _load_live_tree_and_log(spark, data_dir)
    with_day_df = project(
        log_df.filter("step IS NOT NULL"),
        "*",
        day_no=period_number("step", HOURS_PER_DAY),
    )
    queue_df = diagnostics.rank_top_risk_rows(
        scorer.score(with_day_df), "day_no", 20, "txn_id"
    )
    return project(queue_df, "day_no", "queue_rank", "txn_id", "probability")


def rescore_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store ``txn_log`` scores, upsert ``txn_feed`` scores, and return old and new predictions."""
    folder = folder or new_run_folder(spark, "current-scores")
    scorer, log_df = _load_live_tree_and_log(spark, data_dir)
    score_table = ScoreTable(spark, folder, scorer)
    score_table.create(log_df)
    score_table.apply(read_table(spark, data_dir, "txn_feed"))
    return score_table.rescored()


def _read_log_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "txn_log"), read_table(
        spark, data_dir, "tree_nodes"
    )


def _load_live_tree_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[TreeScorer, DataFrame]:
    log_df, nodes_df = _read_log_and_nodes(spark, data_dir)
    return TreeScorer.stored(nodes_df, [LIVE_MODEL]), log_df
