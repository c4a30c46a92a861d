"""Find the optimal threshold on a numeric column without sorting it.

Uses branch and bound: a histogram cell's counts give an upper bound on the metric for any threshold
inside it. Only cells whose bound could beat the best known threshold are refined, so the result
matches an exhaustive search over all distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions.entropy import GAIN_DIGITS, binary_information_gain
from txnlens.functions.metrics import f1_score
from txnlens.operators.buckets import unpivot_finite_values
from txnlens.operators.evaluation import OUTCOMES
from txnlens.operators.frames import aggregate, with_feature_names, over_clause, project
from txnlens.operators.histogram import FINE_GRID, build_adaptive_histogram
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.roc import select_labelled_scores
from txnlens.schema import LABEL, Features

# Prevents floating-point error from pushing an upper bound below a value that it covers.
_BOUND_MARGIN = "1e-13D"


def best_binary_splits(
    df: DataFrame,
    features: Features,
    by: Sequence[str] = (),
    per_feature: bool = False,
    grid: int = FINE_GRID,
) -> DataFrame:
    """Find the binary split with the highest information gain per group, or per group and feature.

    Returns ``by``, feature, threshold, gain, left_rows and left_frauds. Thresholds are midpoints
    between adjacent distinct values, and values at or below a threshold go left. Ties go to the
    earlier feature, then to the lower threshold. A constant feature produces no split.
    """
    histogram_keys = [*by, "position"]
    group_keys = histogram_keys if per_feature else list(by)
    tie_breaker = "position, low"

    def with_class_counts(cells: DataFrame) -> DataFrame:
        return project(
            cells,
            "*",
            frauds_before="double(frauds_below)",
            honest_before="double(rows_below - frauds_below)",
            frauds_after="double(frauds_below + frauds)",
            honest_after="double(rows_below + n - frauds_below - frauds)",
            all_frauds="double(total_frauds)",
            all_honest="double(total_rows - total_frauds)",
        )

    # Gain is convex in the left branch's class counts, so within a cell it peaks at a corner: none
    # of the cell's rows, only its non-fraud rows, only its fraud rows, or all (Gehrke et al., 1999).
    corner_gains = [
        binary_information_gain(fraud_col, non_fraud_col, "all_frauds", "all_honest")
        for fraud_col in ("frauds_before", "frauds_after")
        for non_fraud_col in ("honest_before", "honest_after")
    ]
    gain = f"if(next_low IS NOT NULL, round({corner_gains[-1]}, {GAIN_DIGITS}), -1D)"
    bound = f"greatest({', '.join(corner_gains)})"
    cells = build_adaptive_histogram(
        unpivot_finite_values(
            filter_trainable_rows(df, features), features.numeric, by, features.label
        ),
        histogram_keys,
        lambda cells: _mark_candidate_cells(
            with_class_counts(cells), group_keys, gain, bound, tie_breaker
        ),
        grid,
    )
    # The midpoint of adjacent doubles may round to the upper value, which must still go right.
    midpoint = "high / 2 + next_low / 2"
    splits = _first_row_per_group(
        project(
            with_class_counts(cells.filter("next_low IS NOT NULL")), "*", gain=gain
        ),
        group_keys,
        f"-gain, {tie_breaker}",
        *([] if per_feature else ["position"]),
        f"if({midpoint} < next_low, {midpoint}, high) AS threshold",
        "gain",
        "rows_below + n AS left_rows",
        "frauds_below + frauds AS left_frauds",
    )
    return with_feature_names(splits, features.numeric)


def best_f1_threshold(
    scored: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Find the decision threshold that maximizes F1 per group. Ties go to the highest threshold.

    Rows that score at or above the threshold are predicted as fraud. Returns ``by``, threshold,
    tp, fp, tn, fn and f1.
    """

    def with_confusion_counts(cells: DataFrame) -> DataFrame:
        return project(
            cells,
            "*",
            tp="total_frauds - frauds_below",
            fp="total_rows - total_frauds - (rows_below - frauds_below)",
            tn="rows_below - frauds_below",
            fn="frauds_below",
        )

    f1 = f"round({f1_score()}, {GAIN_DIGITS})"
    # Upper bound: a threshold inside the cell flags all its fraud rows and none of its other rows.
    bound = f1_score(fp="fp - (n - frauds)")
    cells = build_adaptive_histogram(
        select_labelled_scores(scored, score, by, label),
        by,
        lambda c: _mark_candidate_cells(
            with_confusion_counts(c), by, f1, bound, "-low"
        ),
    )
    best = _first_row_per_group(
        with_confusion_counts(cells), by, f"-{f1}, -low", "low AS threshold", *OUTCOMES
    )
    return project(best, "*", f1=f1_score())


def _mark_candidate_cells(
    cells: DataFrame,
    group_keys: Sequence[str],
    metric: str,
    bound: str,
    tie_breaker: str,
) -> DataFrame:
    """Mark cells whose upper ``bound`` beats the group's best ``metric``, outright or on a tie."""
    with_sort_keys = project(
        cells,
        "*",
        achieved=f"struct(-({metric}) AS merit, {tie_breaker})",
        possible=f"struct(-round({bound} + {_BOUND_MARGIN}, {GAIN_DIGITS}) AS merit, {tie_breaker})",
    )
    return project(
        with_sort_keys,
        "*",
        undecided=f"possible <= min(achieved) {over_clause(group_keys)}",
    )


def _first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, *columns: str
) -> DataFrame:
    """Return ``by`` and ``columns`` from each group's first row by ascending ``order_by``."""
    first_rows = aggregate(
        df, by, best=f"min_by(struct({', '.join(columns)}), struct({order_by}))"
    )
    return project(first_rows.filter("best IS NOT NULL"), *by, "best.*")
