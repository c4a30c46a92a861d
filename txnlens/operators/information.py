"""Label entropy, information gain and feature ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions.entropy import GAIN_DIGITS, conditional_entropy, entropy
from txnlens.functions.values import bucket_number, index_of, quoted
from txnlens.operators.buckets import (
    Cuts,
    fit_bucket_ranges,
    cuts_reached_expr,
    unpivot_finite_values,
    has_unresolved_cut,
    merge_cells,
)
from txnlens.operators.frames import (
    aggregate,
    with_feature_names,
    over_clause,
    project,
    stack_columns,
    union_all,
)
from txnlens.operators.histogram import build_adaptive_histogram
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.profile import fraud_counts
from txnlens.schema import LABEL, Features


def label_entropy(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute each group's labelled row count ``n``, ``frauds`` count and label ``entropy``."""
    return project(fraud_counts(df, by, label), "*", entropy=entropy("frauds", "n"))


def branch_entropy(df: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Compute ``label_entropy`` per category, plus ``weighted_entropy`` scaled by row fraction."""
    total = project(fraud_counts(df, (), label), "n").scalar()
    branches = label_entropy(df, [column], label).withColumn("total_rows", total)
    return project(branches, "*", weighted_entropy="entropy * n / total_rows").drop(
        "total_rows"
    )


def compute_split_gain(
    branch_counts: DataFrame,
    by: Sequence[str],
    term_digits: int | None = None,
    **measures: str,
) -> DataFrame:
    """Compute each split's information gain from its per-branch (n, frauds) counts.

    Returns ``by``, n, branches, conditional_entropy, gain and any additional ``measures``.
    """
    splits = aggregate(
        branch_counts,
        by,
        n="sum(n)",
        branches="count(*)",
        before=entropy("sum(frauds)", "sum(n)", term_digits),
        after=conditional_entropy("frauds", "n", term_digits),
        **measures,
    )
    return project(
        splits,
        *by,
        "n",
        "branches",
        *measures,
        conditional_entropy=f"round(after, {GAIN_DIGITS})",
        gain=f"round(before - after, {GAIN_DIGITS})",
    )


def count_category_branches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count rows and frauds per group, feature and ``category``. Null is a separate category."""
    unpivoted = stack_columns(
        df, [f"string({quoted(name)})" for name in columns], [*by, label]
    )
    counts = fraud_counts(unpivoted, [*by, "position", "value"], label)
    return with_feature_names(counts, columns).withColumnRenamed("value", "category")


def categorical_entropy(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Apply ``compute_split_gain`` to a split on each column, regardless of its cardinality."""
    return compute_split_gain(
        count_category_branches(df, columns, label=label), ["feature"]
    )


def numeric_entropy(
    df: DataFrame,
    features: Features,
    bucket_counts: Sequence[int],
    relative_error: float = 0.0,
) -> DataFrame:
    """Apply ``compute_split_gain`` per numeric feature and bucket count ``k``, sharing scans."""
    trainable_df = filter_trainable_rows(df, features)
    values = unpivot_finite_values(trainable_df, features.numeric, label=features.label)
    needs_refinement = " OR ".join(
        has_unresolved_cut(k, relative_error) for k in bucket_counts
    )
    cells = build_adaptive_histogram(
        values, ["position"], needs_refinement, relative_error=relative_error
    )
    cells_per_k = project(
        cells, "*", k=f"explode(array({', '.join(map(str, set(bucket_counts)))}))"
    )
    buckets = merge_cells(cells_per_k, ["position", "k"], cuts_reached_expr("k"))
    return with_feature_names(
        compute_split_gain(buckets, ["position", "k"]), features.numeric
    )


def information_gain(
    df: DataFrame,
    features: Features,
    k: int = 10,
    by: Sequence[str] = (),
    relative_error: float = 0.0,
    term_digits: int | None = None,
) -> DataFrame:
    """Apply ``compute_split_gain`` per group and feature, over the trainable rows.

    Numeric features are discretized into ``k`` buckets, fitted separately for each group.
    """
    trainable_df = filter_trainable_rows(df, features)
    label = features.label
    branches = []
    if features.categorical:
        branches.append(
            count_category_branches(trainable_df, features.categorical, by, label)
        )
    if features.numeric:
        branches.append(
            fit_bucket_ranges(
                trainable_df, features.numeric, k, by, label, relative_error
            )
        )
    return compute_split_gain(union_all(branches), [*by, "feature"], term_digits)


def count_branches_at_cuts(
    df: DataFrame, features: Features, cuts: Cuts, weight: str = "1"
) -> DataFrame:
    """Count trainable rows and frauds per feature and ``branch``, using fixed cut points.

    Counts are additive across batches. Each row is weighted by ``weight``, so -1 retracts it.
    """
    branch_exprs = [
        f"string({name if name in features.categorical else bucket_number(name, cuts[name])})"
        for name in features.names
    ]
    trainable_df = filter_trainable_rows(df, features)
    counts = aggregate(
        stack_columns(
            trainable_df, branch_exprs, [features.label, f"{weight} AS weight"]
        ),
        ["position", "value"],
        n="sum(weight)",
        frauds=f"sum(if({features.label} = 1, weight, 0))",
    )
    return with_feature_names(counts, features.names).withColumnRenamed(
        "value", "branch"
    )


def rank_features(
    gains: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``feature_rank`` by descending gain, breaking ties by feature list order.

    ``gains`` must have one row per group and feature.
    """
    order_by = f"gain DESC, {index_of('feature', features.names)}"
    return project(gains, "*", feature_rank=f"row_number() {over_clause(by, order_by)}")


def best_feature(
    gains: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's highest-gain row, breaking ties by feature list order."""
    return (
        rank_features(gains, features, by)
        .filter("feature_rank = 1")
        .drop("feature_rank")
    )
