"""Apply stored trees to a table and publish the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions.values import is_binary_label
from txnlens.operators.evaluation import (
    OUTCOMES,
    REPORT_METRICS,
    outcome_counts_by_model,
    with_metrics,
)
from txnlens.operators.frames import project
from txnlens.schema import LABEL
from txnlens.sources.published import PublishedTable
from txnlens.trees.nodes import RangeColumns
from txnlens.trees.scoring import TreeScorer, predict_tree


def publish_scores(
    transactions_df: DataFrame, nodes_df: DataFrame, model_name: str, output_path: str
) -> DataFrame:
    """Publish txn_id, node_id, prediction and probability for every row, and return them."""
    scored_df = predict_tree(nodes_df, model_name, transactions_df)
    output_df = project(scored_df, "txn_id", "node_id", "prediction", "probability")
    return PublishedTable(transactions_df.sparkSession, output_path).publish(output_df)


def score_and_evaluate(
    transactions_df: DataFrame,
    nodes_df: DataFrame,
    model_names: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Score labelled rows with all models in one scan, publish them and return per-model metrics.

    Rows are routed by the ranges observed in training. Rows that reach no leaf are published
    without a prediction, counted as ``unscored`` and excluded from the metrics.
    """
    scorer = TreeScorer.stored(nodes_df, model_names)
    scored_df = scorer.score(
        transactions_df.filter(is_binary_label(LABEL)), RangeColumns.OBSERVED
    )
    published_df = PublishedTable(transactions_df.sparkSession, output_path).publish(
        project(
            scored_df, "txn_id", "model", LABEL, "node_id", "prediction", "probability"
        )
    )
    report_df = with_metrics(
        outcome_counts_by_model(published_df, list(scorer.root_ids))
    )
    return project(
        report_df, "model", "left_out AS unscored", *OUTCOMES, *REPORT_METRICS
    )
