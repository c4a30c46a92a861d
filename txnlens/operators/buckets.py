"""Equal-frequency buckets.

For n values, cut point j of k is the value at ascending rank ``ceil(j * n / k)``. Cuts are
deduplicated, and a value's bucket is the number of distinct cuts at or below it. A value equal to a
cut therefore falls in the upper bucket, and bucket 0 is empty when the minimum is a cut, which is
common for balances with many zeros.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txnlens.functions.metrics import safe_divide
from txnlens.functions.values import (
    bucket_number,
    is_finite,
    finite_or_null,
    is_binary_label,
    literal,
    quoted,
)
from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    null_safe_join,
    with_feature_names,
    over_clause,
    project,
    running_sum,
    stack_columns,
)
from txnlens.operators.histogram import COARSE_GRID, FINE_GRID, build_adaptive_histogram
from txnlens.schema import LABEL
from txnlens.session import checkpoint

Cuts = Mapping[str, Sequence[float]]


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Unpivot the columns' finite values into rows of (``by``, is_fraud, position, value)."""
    is_fraud = f"{quoted(label)} <=> 1" if label else "false"
    doubles = [f"double({quoted(name)})" for name in columns]
    return stack_columns(df, doubles, [*by, f"{is_fraud} AS is_fraud"]).filter(
        is_finite("value")
    )


def cuts_reached_expr(k: int | str) -> str:
    """Build SQL that counts how many of the ``k - 1`` cut ranks lie in or below a histogram cell.

    Once every cut starts a cell, cells with the same count form one bucket.
    """
    if isinstance(k, int) and k < 2:
        raise ValueError(f"need at least two buckets, got {k}")
    return f"least((rows_below + n) * {k} div total_rows, {k} - 1)"


def has_unresolved_cut(k: int | str, relative_error: float = 0.0) -> str:
    """Build a predicate for histogram cells containing a cut that their minimum cannot approximate.

    With a ``relative_error``, a cut's rank may be too low by up to that fraction of the group size.
    """
    contains_cut = f"{cuts_reached_expr(k)} > rows_below * {k} div total_rows"
    return f"({contains_cut} AND n > {literal(relative_error)} * total_rows)"


def merge_cells(cells: DataFrame, by: Sequence[str], branch_expr: str) -> DataFrame:
    """Aggregate histogram cells into one row per group and value of ``branch_expr``."""
    return aggregate(
        project(cells, "*", branch=branch_expr),
        [*by, "branch"],
        observed_min="min(low)",
        observed_max="max(high)",
        n="sum(n)",
        frauds="sum(frauds)",
        rows_below="min(rows_below)",
    )


def fit_bucket_ranges(
    df: DataFrame,
    columns: Sequence[str],
    k: int = 10,
    by: Sequence[str] = (),
    label: str | None = None,
    relative_error: float = 0.0,
) -> DataFrame:
    """Fit ``k`` buckets to each column within each group, and summarize the non-empty ones.

    Returns ``by``, feature, bucket, observed_min, observed_max, n, frauds and rows_below. Each
    column is fitted independently on its finite values. From bucket 1 on, observed_min is the cut.
    """
    group_cols = [*by, "position"]
    values = unpivot_finite_values(df, columns, by, label)
    grid = COARSE_GRID if by else FINE_GRID
    cells = build_adaptive_histogram(
        values, group_cols, has_unresolved_cut(k, relative_error), grid, relative_error
    )
    bucket_expr = (
        f"int({running_sum('int(branch > 0)', group_cols, 'branch')}) AS bucket"
    )
    stat_cols = ("observed_min", "observed_max", "n", "frauds", "rows_below")
    buckets = project(
        merge_cells(cells, group_cols, cuts_reached_expr(k)),
        *group_cols,
        bucket_expr,
        *stat_cols,
    )
    return with_feature_names(buckets, columns)


def bucket_label_counts(
    df: DataFrame,
    columns: Sequence[str],
    k: int = 10,
    label: str = LABEL,
    relative_error: float = 0.0,
) -> DataFrame:
    """Count labelled rows per feature, bucket and class as ``n``. Zero counts are omitted."""
    labelled = df.filter(is_binary_label(quoted(label)))
    buckets = fit_bucket_ranges(labelled, columns, k, (), label, relative_error)
    class_counts_expr = f"stack(2, 0, n - frauds, 1, frauds) AS ({quoted(label)}, n)"
    return project(buckets, "feature", "bucket", class_counts_expr).filter("n > 0")


def fit_cuts(
    df: DataFrame, columns: Sequence[str], k: int = 10, relative_error: float = 0.0
) -> Cuts:
    """Return up to ``k - 1`` distinct, sorted cuts per column; none if it has no finite values."""
    buckets = fit_bucket_ranges(df, columns, k, relative_error=relative_error)
    rows = project(buckets.filter("bucket > 0"), "feature", "observed_min").collect()
    return {
        name: sorted(cut for feature, cut in rows if feature == name)
        for name in columns
    }


def sketch_cuts(
    df: DataFrame, columns: Sequence[str], k: int = 10, relative_error: float = 0.01
) -> DataFrame:
    """Approximate ``k - 1`` cuts in one scan, keeping duplicates. Returns (feature, n, cuts)."""
    quantiles = ", ".join(literal(j / k) for j in range(1, k))
    # Reserve half of the error budget for merging the per-partition sketches.
    accuracy = math.ceil(2 / relative_error)
    sketch_exprs = ", ".join(
        f"named_struct('feature', {literal(name)}, 'n', count({quoted(name)}), "
        f"'cuts', percentile_approx({quoted(name)}, array({quantiles}), {accuracy}))"
        for name in columns
    )
    finite_values = project(
        df, **{c: f"double({finite_or_null(quoted(c))})" for c in columns}
    )
    sketches = aggregate(finite_values, (), sketches=f"array({sketch_exprs})")
    return project(sketches, "inline(sketches)").filter("n > 0")


def apply_cuts(df: DataFrame, cuts: Cuts, keep: Sequence[str] = ()) -> DataFrame:
    """Return a (``keep``, feature, bucket) row for each finite value of the columns in ``cuts``."""
    column_cuts = zip(map(quoted, cuts), cuts.values())
    bucket_exprs = [
        f"if({is_finite(c)}, {bucket_number(c, points)}, NULL)"
        for c, points in column_cuts
    ]
    stacked = stack_columns(df, bucket_exprs, keep).filter("value IS NOT NULL")
    return with_feature_names(stacked, list(cuts)).withColumnRenamed("value", "bucket")


def quantile_buckets(
    df: DataFrame,
    columns: Sequence[str],
    k: int = 10,
    relative_error: float = 0.0,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit buckets within each group, and assign every finite value to its bucket.

    Returns ``keep``, ``by``, feature and bucket. Without groups, the cuts are inlined in the plan.
    """
    if not by:
        return apply_cuts(df, fit_cuts(df, columns, k, relative_error), keep)
    fitted = fit_bucket_ranges(df, columns, k, by, relative_error=relative_error)
    ranges = checkpoint(
        project(fitted, *by, "feature", "bucket", "observed_min", "observed_max")
    )
    values = with_feature_names(
        stack_columns(df, [*map(quoted, columns)], [*keep, *by]), columns
    )
    joined = null_safe_join(
        values, broadcast_if_small(ranges, ranges.count()), [*by, "feature"]
    )
    bucketed = joined.filter("value BETWEEN observed_min AND observed_max")
    return project(bucketed, *keep, *by, "feature", "bucket")


def bucket_subset(
    df: DataFrame, column: str, bucket: int, k: int = 10, relative_error: float = 0.0
) -> DataFrame:
    """Return the rows in one bucket of ``column``. Negative indices count from the last bucket.

    The bucket becomes a range filter, which Spark pushes down to the scan.
    """
    edges = [-math.inf, *fit_cuts(df, [column], k, relative_error)[column], math.inf]
    ranges = list(zip(edges, edges[1:]))
    if not -len(ranges) <= bucket < len(ranges):
        return df.filter("false")
    lower, upper = map(literal, ranges[bucket])
    value = quoted(column)
    return df.filter(f"{is_finite(value)} AND {value} >= {lower} AND {value} < {upper}")


def bucket_drift(
    history: DataFrame,
    recent: DataFrame,
    columns: Sequence[str],
    k: int = 10,
    relative_error: float = 0.0,
) -> DataFrame:
    """Compare the historical and recent distributions over buckets fitted on ``history`` only.

    Returns feature, bucket, log_rows, new_rows, log_share and new_share. A column with no finite
    values in ``history`` has no buckets and produces no rows.
    """
    cuts = fit_cuts(history, columns, k, relative_error)
    old = project(history, *columns, is_new="false")
    new = project(recent, *columns, is_new="true")
    counts = aggregate(
        apply_cuts(old.union(new), cuts, ["is_new"]),
        ["feature", "bucket"],
        log_rows="count_if(NOT is_new)",
        new_rows="count_if(is_new)",
    )
    shares = project(
        counts,
        "*",
        log_share=safe_divide("log_rows", f"sum(log_rows) {over_clause(['feature'])}"),
        new_share=safe_divide("new_rows", f"sum(new_rows) {over_clause(['feature'])}"),
    )
    return shares.filter("log_share IS NOT NULL")
