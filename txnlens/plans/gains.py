"""Queries on entropy and information gain in ``txn_log``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.entropy import GAIN_DIGITS, binary_information_gain
from txnlens.functions.values import HOURS_PER_DAY, period_number
from txnlens.operators import information
from txnlens.operators.buckets import sketch_cuts
from txnlens.operators.evaluation import OUTCOMES, outcome_counts, with_metrics
from txnlens.operators.frames import create_local_df, project
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.thresholds import best_binary_splits
from txnlens.schema import (
    MONEY_COLUMNS,
    MONEY_FEATURES,
    NUMERIC_FEATURES,
    TEXT_COLUMNS,
    TREE_FEATURES,
)
from txnlens.sources.tables import read_table


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features by their exact information gain over the whole log."""
    gains = information.information_gain(
        read_table(spark, data_dir, "txn_log"), TREE_FEATURES
    )
    ranked = information.rank_features(gains, TREE_FEATURES)
    return project(ranked, "feature_rank", "feature", "gain", "branches")


def feature_ranking_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features in two scans and include the approximate cut points used."""
    trainable_df = filter_trainable_rows(
        read_table(spark, data_dir, "txn_log"), TREE_FEATURES
    )
    approx_cuts = {
        row.feature: row.cuts
        for row in sketch_cuts(trainable_df, MONEY_COLUMNS).collect()
    }
    cuts = {name: approx_cuts.get(name, []) for name in TREE_FEATURES.names}
    branch_counts = information.count_branches_at_cuts(
        trainable_df, TREE_FEATURES, cuts
    )
    cut_rows = [{"feature": name, "cuts": points} for name, points in cuts.items()]
    gains = information.compute_split_gain(branch_counts, ["feature"]).join(
        create_local_df(spark, cut_rows, "feature string, cuts array<double>"),
        "feature",
    )
    ranked = information.rank_features(gains, TREE_FEATURES)
    return project(ranked, "feature", "n", "cuts", "gain", "feature_rank")


def label_entropy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the fraud label for each hourly step."""
    return information.label_entropy(read_table(spark, data_dir, "txn_log"), ["step"])


def receiver_branch_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's label entropy and its contribution to the conditional entropy."""
    return information.branch_entropy(
        read_table(spark, data_dir, "txn_log"), "namedest"
    )


def categorical_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional entropy and information gain for type, sender and receiver."""
    gains = information.categorical_entropy(
        read_table(spark, data_dir, "txn_log"), TEXT_COLUMNS
    )
    return project(
        gains, "feature", "branches AS categories", "conditional_entropy", "gain"
    )


def numeric_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional entropy for each money column with five and with ten buckets."""
    txn_log = read_table(spark, data_dir, "txn_log")
    gains = information.numeric_entropy(txn_log, MONEY_FEATURES, [5, 10])
    return project(
        gains, "feature", "k", "int(branches) AS buckets", "conditional_entropy"
    )


def information_gain_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each money column's information gain within each branch of a split by type."""
    txn_log = read_table(spark, data_dir, "txn_log")
    gains = information.information_gain(txn_log, MONEY_FEATURES, by=["type"])
    return project(gains, "type", "feature", "n", "gain")


def best_feature_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature with the highest information gain per day to detect drift."""
    txn_log = read_table(spark, data_dir, "txn_log").filter("step IS NOT NULL")
    txns_with_day = project(txn_log, "*", day_no=period_number("step", HOURS_PER_DAY))
    gains = information.information_gain(txns_with_day, TREE_FEATURES, by=["day_no"])
    best = information.best_feature(gains, TREE_FEATURES, ["day_no"])
    return project(best, "day_no", "n", "feature", "gain")


def best_binary_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest gain for each of the seven numeric fields."""
    txn_log = read_table(spark, data_dir, "txn_log")
    return best_binary_splits(txn_log, NUMERIC_FEATURES, per_feature=True)


def rule_flag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based fraud flag as a baseline classifier and measure its label leakage."""
    outcomes = outcome_counts(
        read_table(spark, data_dir, "txn_log"), prediction="isflaggedfraud"
    )
    gain = binary_information_gain("tp", "fp", "tp + fn", "fp + tn")
    return project(
        with_metrics(outcomes, zero_division=0.0),
        "left_out",
        *OUTCOMES,
        "precision",
        "recall",
        "f1",
        gain=f"round({gain}, {GAIN_DIGITS})",
    )
