"""Queries on the equal-frequency buckets of the money columns in ``txn_log``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import buckets
from txnlens.operators.frames import project
from txnlens.operators.messages import get_new_transactions
from txnlens.operators.prepare import (
    filter_category,
    select_features,
    filter_trainable_rows,
)
from txnlens.schema import MONEY_COLUMNS, TREE_FEATURES
from txnlens.sources.tables import read_table


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each money column's exact, distinct decile cut points and the row count below each."""
    ranges = buckets.fit_bucket_ranges(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS
    )
    columns = ("feature", "bucket AS cut_no", "observed_min AS cut", "rows_below")
    return project(ranges.filter("bucket > 0"), *columns)


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine decile cut points per money column in one scan, with at most 1% rank error."""
    sketches = buckets.sketch_cuts(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS
    )
    cuts = project(sketches, "feature", "n", "posexplode(cuts) AS (position, cut)")
    return project(cuts, "feature", "position + 1 AS cut_no", "n", "cut")


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction's finite money values to decile buckets."""
    return buckets.quantile_buckets(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS, keep=["txn_id"]
    )


def bucket_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in each decile bucket of each money column."""
    counts = buckets.bucket_label_counts(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS
    )
    return counts.withColumnRenamed("n", "row_count")


def bucket_ranges_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five buckets per type and return their ranges, as displayed on tree branches."""
    ranges = buckets.fit_bucket_ranges(
        read_table(spark, data_dir, "txn_log"), MONEY_COLUMNS, 5, ["type"]
    )
    columns = ("type", "feature", "bucket", "observed_min", "observed_max")
    return project(ranges, *columns, row_count="n")


def bucket_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of trainable transfers by amount."""
    trainable_df = filter_trainable_rows(
        read_table(spark, data_dir, "txn_log"), TREE_FEATURES
    )
    top_decile = buckets.bucket_subset(
        filter_category(trainable_df, "type", "TRANSFER"), "amount", -1
    )
    return select_features(top_decile, TREE_FEATURES, ["txn_id"])


def bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bucket distributions of logged and new transactions to detect stale cut points."""
    txn_log = read_table(spark, data_dir, "txn_log")
    new_txns = get_new_transactions(
        read_table(spark, data_dir, "txn_feed"), txn_log, MONEY_COLUMNS
    )
    return buckets.bucket_drift(txn_log, new_txns, MONEY_COLUMNS)
