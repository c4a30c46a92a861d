"""Queries over the raw CSV export lines in ``txn_csv``."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.jobs import end_to_end, loading
from txnlens.operators.frames import repartition_if_small
from txnlens.operators.prepare import cast_columns, select_features
from txnlens.schema import FIELDS, LABEL, MONEY_COLUMNS, TREE_FEATURES
from txnlens.session import new_run_folder
from txnlens.sources.exports import parse_csv_lines
from txnlens.sources.tables import read_table, get_table_path


def fraud_tree_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the multiway tree on 80% of the valid records and evaluate it on the rest."""
    folder = folder or new_run_folder(spark, "fraud-tree")
    source_path = get_table_path(data_dir, "txn_csv")
    return end_to_end.run_fraud_tree(spark, source_path, folder).report


def tree_and_forest_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare a binary tree and a random forest on a 10% holdout of the valid records."""
    folder = folder or new_run_folder(spark, "tree-and-forest")
    source_path = get_table_path(data_dir, "txn_csv")
    return end_to_end.run_tree_and_forest(spark, source_path, folder).report


def experiments_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare three multiway trees, a binary tree, a random forest and two split ratios."""
    folder = folder or new_run_folder(spark, "experiments")
    return end_to_end.run_experiments(
        spark, get_table_path(data_dir, "txn_csv"), folder
    ).report


def feature_ranking_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features in the exports by information gain."""
    return end_to_end.rank_export_features(spark, get_table_path(data_dir, "txn_csv"))


def fraud_profile_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports with row counts and mean opening balances by type and fraud label."""
    return end_to_end.profile_exports(spark, get_table_path(data_dir, "txn_csv"))


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exports as Spark's CSV reader would, and cast the money and label columns."""
    lines = repartition_if_small(read_table(spark, data_dir, "txn_csv"))
    parsed_df = parse_csv_lines(lines, FIELDS, quote="")
    # Cast the label to double first so that values written as "1.0" are preserved.
    typed_df = cast_columns(parsed_df, dict.fromkeys((*MONEY_COLUMNS, LABEL), "double"))
    return select_features(
        cast_columns(typed_df, {LABEL: "int"}), TREE_FEATURES, ["line_id"]
    )


def csv_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the exports into a typed table and return it, quarantining malformed lines."""
    folder = folder or new_run_folder(spark, "csv-load")
    lines = read_table(spark, data_dir, "txn_csv")
    return loading.get_loaded_transactions(loading.load_exports(lines, folder))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type per file and overall to detect exports that would break a load."""
    return loading.infer_field_types(read_table(spark, data_dir, "txn_csv"))


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's valid lines, and its rejected lines by reason."""
    return loading.validate_exports(read_table(spark, data_dir, "txn_csv"))
