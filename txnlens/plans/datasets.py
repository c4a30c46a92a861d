"""Queries that build training tables, subsets and splits from ``txn_log``, or apply upserts."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.jobs.datasets import build_modelling_table, write_subsets
from txnlens.jobs.upserts import TransactionTable
from txnlens.operators import prepare, splits
from txnlens.operators.frames import aggregate, project
from txnlens.schema import LABEL, TEXT_COLUMNS, TREE_FEATURES
from txnlens.session import new_run_folder
from txnlens.sources.tables import read_table


def modelling_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the six features and label of all trainable rows, storing rejected rows separately."""
    folder = folder or new_run_folder(spark, "modelling-table")
    txn_log = read_table(spark, data_dir, "txn_log")
    return build_modelling_table(txn_log, folder)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vector of the seven numeric features and the label for each trainable row."""
    numeric_df = prepare.drop_columns(
        read_table(spark, data_dir, "txn_log"), TEXT_COLUMNS
    )
    return prepare.assemble_features(numeric_df, keep=["txn_id"])


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all confirmed fraud transactions for investigation, with their values unchanged."""
    return prepare.filter_label(read_table(spark, data_dir, "txn_log")).drop(LABEL)


def category_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and labels of all transfers, one branch of a split by type."""
    transfers = prepare.filter_category(
        read_table(spark, data_dir, "txn_log"), "type", "TRANSFER"
    )
    return prepare.select_features(transfers, TREE_FEATURES, ["txn_id"])


def type_branch_split(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the log as one subset per type, then read back and summarize each subset."""
    folder = folder or new_run_folder(spark, "type-subsets")
    txn_log = read_table(spark, data_dir, "txn_log")
    return aggregate(
        write_subsets(txn_log, "type", folder),
        ["type"],
        n="count(*)",
        frauds=f"count_if({LABEL} = 1)",
        first_txn_id="min(txn_id)",
        last_txn_id="max(txn_id)",
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions approximately 80:20 into 'train' and 'test' by hashing their IDs."""
    txn_log = read_table(spark, data_dir, "txn_log")
    return splits.random_split(project(txn_log, "txn_id", LABEL), "txn_id")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 10% of the transactions, rounded up, to a reproducible test set."""
    return splits.holdout_split(
        project(read_table(spark, data_dir, "txn_log"), "txn_id"), "txn_id"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, fraud and unlabelled rows in the 80:20 train and test sets, and overall."""
    return splits.split_summary(random_split(spark, data_dir))


def feed_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the log and return each transaction's latest version."""
    folder = folder or new_run_folder(spark, "transactions")
    table = TransactionTable(spark, folder)
    table.create(read_table(spark, data_dir, "txn_log"))
    table.apply(read_table(spark, data_dir, "txn_feed"))
    return table.read()
