"""Build and publish datasets derived from the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.values import literal
from txnlens.operators.frames import project
from txnlens.operators.prepare import (
    get_rejected_rows,
    select_features,
    filter_trainable_rows,
)
from txnlens.schema import TREE_FEATURES, Features
from txnlens.sources.published import PublishedTable


def build_modelling_table(
    log_df: DataFrame, output: str, features: Features = TREE_FEATURES
) -> DataFrame:
    """Publish trainable rows to ``modelling``, and the rest to ``rejected`` with a reason.

    Returns the modelling table. It is published last, so it is never visible without the
    corresponding rejected rows.
    """
    spark = log_df.sparkSession
    df = select_features(log_df, features, ["txn_id"])
    PublishedTable(spark, f"{output}/rejected").publish(get_rejected_rows(df, features))
    return PublishedTable(spark, f"{output}/modelling").publish(
        filter_trainable_rows(df, features)
    )


def write_subsets(df: DataFrame, column: str, output: str) -> DataFrame:
    """Publish ``df`` with one partition per value of ``column`` and return the published table.

    Each task writes its own rows to each partition directory, so a skewed value does not overload
    a single task.
    """
    keyed_df = project(df, "*", subset=_partition_dir_name(column))
    return PublishedTable(df.sparkSession, output).publish(
        keyed_df, partition_by=["subset"]
    )


def read_subset(spark: SparkSession, output: str, value: str | None) -> DataFrame:
    """Read the partition that ``write_subsets`` wrote for ``value``, pruning all others."""
    subsets_df = PublishedTable(spark, output).read()
    return subsets_df.filter(
        f"subset = {_partition_dir_name(f'string({literal(value)})')}"
    ).drop("subset")


def _partition_dir_name(value: str) -> str:
    """Build a safe partition value: keep simple upper-case words and hash other non-null values.

    Spark's default partition directory names would conflate null with the empty string, fail on
    very long values, and collide on some file systems when values differ only in case or accents.
    """
    return rf"""CASE
        WHEN {value} IS NULL THEN 'no-value'
        WHEN {value} RLIKE r'^[A-Z][A-Z_]{{0,63}}\z' THEN {value}
        ELSE concat('value-', sha2({value}, 224)) END"""
