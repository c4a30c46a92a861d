"""Confusion counts and metrics for binary predictions. ``by`` evaluates many models in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions import metrics
from txnlens.functions.values import is_finite, is_binary_label, quoted
from txnlens.operators.frames import aggregate, create_local_df, over_clause, project
from txnlens.schema import LABEL

# The (label, prediction) pair for each outcome. Fraud is the positive class.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Conventions of the standard report: its F-measure is almost pure precision, and an undefined
# precision or recall is shown as 0.1.
REPORT_BETA = 0.0005
REPORT_ZERO_DIVISION = 0.1
REPORT_METRICS = ("precision", "recall", "f_beta", "accuracy", "roc_area")


def drop_unscored(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Remove rows whose prediction is null or NaN."""
    return scored.filter(
        f"{quoted(prediction)} IS NOT NULL AND NOT isnan({quoted(prediction)})"
    )


def select_prediction_pairs(
    scored: DataFrame,
    keep: Sequence[str] = (),
    prediction: str = "prediction",
    label: str = LABEL,
) -> DataFrame:
    """Select scored rows as (``keep``, predict, label), the layout Spark's evaluators expect."""
    pairs = drop_unscored(scored, prediction)
    return project(
        pairs, *keep, predict=f"double({quoted(prediction)})", label=quoted(label)
    )


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    prediction: str = "prediction",
    label: str = LABEL,
) -> DataFrame:
    """Count scored rows per predict and label as ``n``. Keeps invalid labels, omits zero counts."""
    pairs = select_prediction_pairs(scored, by, prediction, label)
    return aggregate(pairs, [*by, "predict", "label"], n="count(*)")


def outcome_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    prediction: str = "prediction",
    label: str = LABEL,
) -> DataFrame:
    """Count tp, fp, tn, fn and ``left_out`` (rows with an invalid label or prediction) by group."""
    prediction, label = quoted(prediction), quoted(label)
    count_exprs = {
        name: f"count_if({label} = {actual} AND {prediction} = {predicted})"
        for name, (actual, predicted) in OUTCOMES.items()
    }
    invalid_count_expr = f"count_if(({is_binary_label(label)} AND {is_binary_label(prediction)}) IS NOT TRUE)"
    return aggregate(scored, by, left_out=invalid_count_expr, **count_exprs)


def outcome_counts_by_model(
    scored: DataFrame, models: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute ``outcome_counts`` for each of ``models``, with zeros for any without scored rows."""
    names = create_local_df(
        scored.sparkSession, [{"model": name} for name in models], "model string"
    )
    return names.join(
        outcome_counts(scored, ["model"], label=label), "model", "left"
    ).fillna(0)


def with_metrics(
    outcomes: DataFrame,
    beta: float = REPORT_BETA,
    zero_division: float = REPORT_ZERO_DIVISION,
) -> DataFrame:
    """Add precision, recall, f_beta, f1, accuracy and roc_area to ``outcome_counts``."""
    return project(
        outcomes,
        "*",
        precision=metrics.precision(zero_division),
        recall=metrics.recall(zero_division),
        f_beta=metrics.f_beta(beta, zero_division),
        f1=metrics.f1_score(),
        accuracy=metrics.accuracy(),
        roc_area=metrics.hard_label_roc_auc(),
    )


def confusion_matrix(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``outcome_counts`` into four rows of (label, prediction, n), including zeros."""
    cells = ", ".join(
        f"{pair[0]}, {pair[1]}, {name}" for name, pair in OUTCOMES.items()
    )
    return project(outcomes, *by, f"stack(4, {cells}) AS (label, prediction, n)")


def normalized_confusion_matrix(
    outcomes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``confusion_matrix`` with ``share`` normalized per label, null for an absent label."""
    share_expr = metrics.safe_divide("n", f"sum(n) {over_clause([*by, 'label'])}")
    return project(confusion_matrix(outcomes, by), "*", share=share_expr)


def f1_leaderboard(outcomes: DataFrame) -> DataFrame:
    """Rank per-model ``outcome_counts`` by F1, with the baseline accuracy of never alerting."""
    model_metrics = project(with_metrics(outcomes), "*", n="tp + fp + tn + fn").filter(
        "n > 0"
    )
    rank_expr = "row_number() OVER (ORDER BY round(f1, 9) DESC, model) AS model_rank"
    return project(
        model_metrics,
        "model",
        rank_expr,
        "n",
        "f1",
        "accuracy",
        baseline_accuracy="(tn + fp) / n",
    )


def outcome_counts_by_category(
    scored: DataFrame,
    transactions: DataFrame,
    column: str,
    prediction: str = "prediction",
) -> DataFrame:
    """Count outcomes per model and transaction ``column``, with caught and missed fraud amounts.

    Scores are pre-aggregated per transaction and model, so repeated scores do not skew the join.
    """
    valid_scores = scored.filter(
        f"{is_binary_label(LABEL)} AND {is_binary_label(quoted(prediction))}"
    )
    amounts = project(
        transactions, "txn_id", column, money=f"if({is_finite('amount')}, amount, 0D)"
    )
    totals = aggregate(
        outcome_counts(valid_scores, ["txn_id", "model"], prediction).join(
            amounts, "txn_id"
        ),
        ["model", column],
        **{name: f"sum({name})" for name in OUTCOMES},
        caught_amount="sum(tp * money)",
        missed_amount="sum(fn * money)",
    )
    recall_expr = f"{metrics.recall(None)} AS recall"
    return project(
        totals,
        "model",
        column,
        *OUTCOMES,
        recall_expr,
        "caught_amount",
        "missed_amount",
    )


def model_agreement(
    scored: DataFrame, key: str, prediction: str = "prediction"
) -> DataFrame:
    """For each pair of models, count the keys both scored, split by which model raised an alert.

    Each key is reduced to an alert pattern: the models that scored it and those that alerted. Keys
    with the same pattern are aggregated first, so model pairs are exploded per pattern, not per key.
    """
    prediction = quoted(prediction)
    key_patterns = aggregate(
        scored.filter(is_binary_label(prediction)),
        [key],
        models="sort_array(collect_set(model))",
        alerting=f"sort_array(collect_set(if({prediction} = 1, model, NULL)))",
    )
    pattern_counts = aggregate(key_patterns, ["models", "alerting"], n="count(*)")
    exploded = project(pattern_counts, "*", "posexplode(models) AS (position, model_a)")
    pairs = project(
        exploded, "*", model_b="explode(slice(models, position + 2, size(models)))"
    )
    a_alerts = "array_contains(alerting, model_a)"
    b_alerts = "array_contains(alerting, model_b)"
    return aggregate(
        pairs,
        ["model_a", "model_b"],
        both_alert=f"sum(if({a_alerts} AND {b_alerts}, n, 0))",
        only_a=f"sum(if({a_alerts} AND NOT {b_alerts}, n, 0))",
        only_b=f"sum(if(NOT {a_alerts} AND {b_alerts}, n, 0))",
        neither=f"sum(if(NOT {a_alerts} AND NOT {b_alerts}, n, 0))",
        agreement=f"sum(if({a_alerts} = {b_alerts}, n, 0)) / sum(n)",
    )
