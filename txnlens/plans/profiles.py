"""Queries that profile the classes, transaction types and accounts in ``txn_log``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import profile
from txnlens.schema import MONEY_COLUMNS, TEXT_COLUMNS
from txnlens.sources.tables import read_table


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label, including null and invalid ones, to check imbalance and data quality."""
    return profile.class_counts(read_table(spark, data_dir, "txn_log"))


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per type and label."""
    return profile.category_label_counts(read_table(spark, data_dir, "txn_log"), "type")


def positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud rows per type, omitting types with no fraud."""
    return profile.positive_counts(read_table(spark, data_dir, "txn_log"), "type")


def positive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sender opening balance across fraud transactions."""
    return profile.positive_mean(
        read_table(spark, data_dir, "txn_log"), "oldbalanceorg"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of type; each would become a separate tree branch."""
    return profile.distinct_values(read_table(spark, data_dir, "txn_log"), "type")


def class_money_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each money column by class: missing values, zeros, mean, min and max."""
    return profile.numeric_profile(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS
    )


def top_fraud_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 receiving accounts by fraud count, with their total transaction counts."""
    top_accounts = profile.top_fraud_accounts(
        read_table(spark, data_dir, "txn_log"), "namedest", 100
    )
    return top_accounts.withColumnRenamed("account_rank", "receiver_rank")


def sender_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sending account's majority class and whether that is its only class."""
    return profile.majority_class(read_table(spark, data_dir, "txn_log"), ["nameorig"])


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to assess it as a categorical feature."""
    return profile.estimate_cardinality(
        read_table(spark, data_dir, "txn_log"), TEXT_COLUMNS
    )
