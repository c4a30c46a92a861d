"""Queries that run a streaming job over all available input and return its result."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.plans.stored_trees import LIVE_MODEL
from txnlens.session import new_run_folder
from txnlens.sources.tables import read_table, stream_table
from txnlens.streaming import monitors
from txnlens.streaming.loading import ExportLoader
from txnlens.streaming.retraining import catch_up_live_scoring
from txnlens.streaming.scoring import FeedScorer, HourlyAlerts
from txnlens.trees.scoring import TreeScorer


def stream_csv_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest CSV export lines exactly once and return per-file totals."""
    folder = folder or new_run_folder(spark, "export-loader")
    job = ExportLoader(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "txn_csv"))


def stream_score_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score feed messages with the live tree, deduplicating redeliveries."""
    folder = folder or new_run_folder(spark, "feed-scorer")
    job = FeedScorer(spark, folder, _load_live_tree(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the live tree's alert rate per transaction hour, including all late-arriving data."""
    folder = folder or new_run_folder(spark, "hourly-alerts")
    job = HourlyAlerts(spark, folder, _load_live_tree(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_type_class_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track transaction counts by type and label, updating them as corrections arrive."""
    folder = folder or new_run_folder(spark, "type-class-counts")
    job = monitors.TypeClassCounts(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_late_label_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare the live tree's first prediction per transaction with its late-arriving label."""
    folder = folder or new_run_folder(spark, "late-label-outcomes")
    job = monitors.LateLabelOutcomes(spark, folder, _load_live_tree(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_feature_ranking(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the six features by information gain on the feed, with buckets fitted on ``txn_log``."""
    folder = folder or new_run_folder(spark, "feature-ranking")
    job = monitors.FeatureRanking(spark, folder, read_table(spark, data_dir, "txn_log"))
    return job.catch_up(stream_table(spark, data_dir, "txn_feed"))


def stream_model_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each external model's confusion matrix, accuracy and F1 as its scores arrive."""
    folder = folder or new_run_folder(spark, "model-metrics")
    job = monitors.ModelMetrics(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "scored_txns"))


def stream_retrain_and_swap(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain every three days of feed data; score each message with the model active then."""
    folder = folder or new_run_folder(spark, "retrain-and-swap")
    log_df = read_table(spark, data_dir, "txn_log")
    feed_df = stream_table(spark, data_dir, "txn_feed")
    return catch_up_live_scoring(log_df, feed_df, folder)


def _load_live_tree(spark: SparkSession, data_dir: str) -> TreeScorer:
    return TreeScorer.stored(read_table(spark, data_dir, "tree_nodes"), [LIVE_MODEL])
