"""Queries that evaluate the external models in ``scored_txns``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import evaluation, roc
from txnlens.operators.frames import project
from txnlens.operators.thresholds import best_f1_threshold
from txnlens.sources.tables import read_table

_PREDICTION_COLUMN = "predictedfraud"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's scored rows by prediction and label, including invalid labels."""
    scored = read_table(spark, data_dir, "scored_txns")
    return evaluation.confusion_counts(scored, ["model"], _PREDICTION_COLUMN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, as counts and normalized by true class."""
    return evaluation.normalized_confusion_matrix(
        _count_model_outcomes(spark, data_dir), ["model"]
    )


def precision_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a classification report for each model's binary predictions."""
    report = evaluation.with_metrics(_count_model_outcomes(spark, data_dir))
    return project(
        report, "model", "left_out", *evaluation.OUTCOMES, *evaluation.REPORT_METRICS
    )


def f1_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by F1, since class imbalance makes accuracy misleading."""
    return evaluation.f1_leaderboard(_count_model_outcomes(spark, data_dir))


def roc_area_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model's scores."""
    return roc.area_under_roc(
        read_table(spark, data_dir, "scored_txns"), "score", ["model"]
    )


def roc_area_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.005 without shuffling its scores."""
    scored = read_table(spark, data_dir, "scored_txns")
    return roc.estimate_area_under_roc(scored, "score", ["model"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves at every distinct score."""
    return roc.roc_curve(read_table(spark, data_dir, "scored_txns"), "score", ["model"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's F1."""
    return best_f1_threshold(
        read_table(spark, data_dir, "scored_txns"), "score", ["model"]
    )


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and detected and missed fraud amounts per model and type."""
    scored = read_table(spark, data_dir, "scored_txns")
    txn_log = read_table(spark, data_dir, "txn_log")
    return evaluation.outcome_counts_by_category(
        scored, txn_log, "type", _PREDICTION_COLUMN
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement and count the transactions flagged by only one model."""
    scored = read_table(spark, data_dir, "scored_txns")
    return evaluation.model_agreement(scored, "txn_id", _PREDICTION_COLUMN)


def _count_model_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = read_table(spark, data_dir, "scored_txns")
    return evaluation.outcome_counts(scored, ["model"], _PREDICTION_COLUMN)
