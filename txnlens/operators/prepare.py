"""Prepare transaction data for training by casting, filtering and selecting features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txnlens.functions.values import all_finite, is_binary_label, literal, quoted
from txnlens.operators.frames import project
from txnlens.schema import LABEL, Features


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    casts = {
        name: expr(f"try_cast({quoted(name)} AS {dtype})")
        for name, dtype in types.items()
    }
    return df.withColumns(casts)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising ValueError for unknown names.

    ``DataFrame.drop`` ignores a misspelt name, which would leave the column in as a feature.
    """
    existing = {name.lower() for name in df.columns}
    if unknown := [name for name in columns if name.lower() not in existing]:
        raise ValueError(f"no such columns: {unknown}")
    return df.drop(*columns)


def select_features(
    df: DataFrame, features: Features, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the features in order, and the label."""
    return project(df, *keep, *features.columns)


def filter_label(df: DataFrame, value: int = 1, label: str = LABEL) -> DataFrame:
    """Return the rows whose label equals ``value``."""
    return df.filter(f"{quoted(label)} = {value:d}")


def filter_category(df: DataFrame, column: str, category: str | None) -> DataFrame:
    """Return the rows where ``column`` equals ``category``. None matches nulls."""
    return df.filter(f"{quoted(column)} <=> {literal(category)}")


def filter_trainable_rows(df: DataFrame, features: Features) -> DataFrame:
    """Rows with a 0/1 label and finite numeric features, so all features see the same rows."""
    return df.filter(
        f"{is_binary_label(features.label)} AND {all_finite(features.numeric)}"
    )


def get_rejected_rows(df: DataFrame, features: Features) -> DataFrame:
    """Return the rows ``filter_trainable_rows`` drops, each with the first matching ``reason``."""
    reason = f"""CASE
        WHEN {features.label} IS NULL THEN 'label_missing'
        WHEN NOT {is_binary_label(features.label)} THEN 'label_not_0_or_1'
        WHEN ({all_finite(features.numeric)}) IS NOT TRUE THEN 'value_not_finite' END"""
    return project(df, "*", reason=reason).filter("reason IS NOT NULL")


def assemble_features(
    df: DataFrame, label: str = LABEL, keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble all columns except ``keep`` and the label into an array of doubles.

    Returns the ``keep`` columns, features and label, for trainable rows only.
    """
    excluded = {name.lower() for name in (*keep, label)}
    feature_exprs = [
        f"double({quoted(name)})" for name in df.columns if name.lower() not in excluded
    ]
    if not feature_exprs:
        raise ValueError("need at least one feature")
    trainable_df = df.filter(
        f"{is_binary_label(quoted(label))} AND {all_finite(feature_exprs)}"
    )
    return project(
        trainable_df,
        *keep,
        features=f"array({', '.join(feature_exprs)})",
        label=quoted(label),
    )
