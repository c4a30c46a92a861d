"""Counts and summary statistics for profiling the fraud and non-fraud classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions.values import (
    is_finite,
    finite_or_null,
    is_binary_label,
    literal,
    majority,
    quoted,
)
from txnlens.operators.frames import aggregate, project
from txnlens.operators.prepare import filter_label
from txnlens.schema import LABEL

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per label value as ``n``."""
    return aggregate(df, [label], n="count(*)")


def category_label_counts(df: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Count rows per category and label value as ``n``, omitting combinations with no rows."""
    return aggregate(df, [column, label], n="count(*)")


def positive_counts(df: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Count fraud rows per category as ``n``, omitting categories with no fraud."""
    return category_label_counts(filter_label(df, 1, label), column, label)


def positive_mean(df: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Return one row with the count and mean of finite ``column`` values among fraud rows."""
    fraud_df = filter_label(df, 1, label)
    value = finite_or_null(quoted(column))
    return aggregate(fraud_df, (), n=f"count({value})", mean_value=f"avg({value})")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null: one per branch of a split on it."""
    return project(df, column).distinct()


def fraud_counts(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count labelled rows (``n``) and fraud rows (``frauds``) per group."""
    label = quoted(label)
    return aggregate(
        df.filter(is_binary_label(label)),
        by,
        n="count(*)",
        frauds=f"count_if({label} = 1)",
    )


def majority_class(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Return ``fraud_counts`` with each group's ``majority`` class and an ``is_pure`` flag."""
    counts = fraud_counts(df, by, label)
    return project(
        counts, "*", majority=majority("frauds", "n"), is_pure="frauds IN (0, n)"
    )


def class_profile(
    df: DataFrame, column: str, measure: str, label: str = LABEL
) -> DataFrame:
    """Compute row counts and the mean of finite ``measure`` values at three levels in one scan.

    ``section`` identifies the level: '<column>_class' per category and class, 'fraud_<column>' for
    fraud rows per category, and 'class' per class.
    """
    value = finite_or_null(quoted(measure))
    category = quoted(column)
    category_stats = aggregate(
        df.filter(is_binary_label(quoted(label))),
        [column, label],
        n="count(*)",
        total=f"sum({value})",
        measured=f"count({value})",
    )
    sections = project(
        category_stats,
        label,
        "n",
        "total",
        "measured",
        f"""stack(3, {literal(f"{column}_class")}, {category},
                     if({quoted(label)} = 1, {literal(f"fraud_{column}")}, NULL), {category},
                     'class', NULL) AS (section, {category})""",
    )
    return aggregate(
        sections.filter("section IS NOT NULL"),
        ["section", column, label],
        n="sum(n)",
        **{f"mean_{measure}": "try_divide(sum(total), sum(measured))"},
    )


def numeric_profile(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute finite, missing and zero counts, plus mean, min and max, per class and column."""
    labelled = df.filter(is_binary_label(quoted(label)))
    values = project(
        labelled, label, **{name: finite_or_null(quoted(name)) for name in columns}
    )
    profiles = ", ".join(
        f"""struct({literal(name)} AS feature, count({c}) AS n, count(*) - count({c}) AS missing,
                   count_if({c} = 0) AS zeros, avg({c}) AS mean_value,
                   double(min({c})) AS min_value, double(max({c})) AS max_value)"""
        for name, c in zip(columns, map(quoted, columns))
    )
    class_stats = aggregate(values, [label], profiles=f"array({profiles})")
    return project(class_stats, label, "inline(profiles)")


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's cardinality (``approx_distinct``) with HyperLogLog.

    Also returns exact non-null (``filled``) and null (``nulls``) counts.
    """

    def approx_distinct_expr(column: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"

    estimates = ", ".join(
        f"""struct({literal(name)} AS feature, count({c}) AS filled, count(*) - count({c}) AS nulls,
                   {approx_distinct_expr(c)} AS approx_distinct)"""
        for name, c in zip(columns, map(quoted, columns))
    )
    return project(
        aggregate(df, (), estimates=f"array({estimates})"), "inline(estimates)"
    )


def top_fraud_accounts(
    df: DataFrame, account: str, top_n: int, amount: str = "amount", label: str = LABEL
) -> DataFrame:
    """Return the ``top_n`` non-null accounts by fraud count.

    Output columns are ``account``, account_rank, frauds, n and fraud_amount.
    """
    account_col, amount, label = map(quoted, (account, amount, label))
    account_stats = aggregate(
        df.filter(f"{account_col} IS NOT NULL"),
        [account],
        frauds=f"count_if({label} = 1)",
        n="count(*)",
        fraud_amount=f"sum(if({label} = 1 AND {is_finite(amount)}, {amount}, 0D))",
    )
    sorted_df = account_stats.filter("frauds > 0").orderBy(
        ["frauds", account_col], ascending=[False, True]
    )
    rank = f"row_number() OVER (ORDER BY frauds DESC, {account_col}) AS account_rank"
    return project(sorted_df.limit(top_n), account, rank, "frauds", "n", "fraud_amount")
