"""Classification metrics over the columns ``tp``, ``fp``, ``tn`` and ``fn``."""

from txnlens.functions.values import literal


def safe_divide(
    numerator: str, denominator: str, zero_division: float | None = None
) -> str:
    """Return ``numerator / denominator``, or ``zero_division`` if the denominator is 0."""
    return f"if(({denominator}) = 0, {literal(zero_division)}, ({numerator}) / ({denominator}))"


def precision(zero_division: float | None = 0.0) -> str:
    return safe_divide("tp", "tp + fp", zero_division)


def recall(zero_division: float | None = 0.0) -> str:
    return safe_divide("tp", "tp + fn", zero_division)


def f_beta(beta: float, zero_division: float = 0.0) -> str:
    """Compute F-beta, weighting recall ``beta`` times as much as precision; 0 if both are 0."""
    p = precision(zero_division)
    r = recall(zero_division)
    weight = literal(beta * beta)
    return safe_divide(f"(1 + {weight}) * {p} * {r}", f"{weight} * {p} + {r}", 0.0)


def f1_score(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Compute the F1 score of the fraud class; 0 if undefined."""
    return safe_divide(f"2 * ({tp})", f"2 * ({tp}) + ({fp}) + ({fn})", 0.0)


def accuracy() -> str:
    return safe_divide("tp + tn", "tp + fp + tn + fn")


def hard_label_roc_auc() -> str:
    """Compute ROC AUC for 0/1 predictions as mean per-class recall; null if a class is absent."""
    return f"({safe_divide('tp', 'tp + fn')} + {safe_divide('tn', 'tn + fp')}) / 2"
