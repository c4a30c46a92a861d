"""ROC curves and AUC for continuous scores.

Only rows with a 0/1 label and a finite score are used. The exact operators need running totals
over all of a model's distinct scores. A single scan counts the rows per score. Running totals are
computed within range partitions (slices) of those counts, then offset by the totals of the
higher-scoring partitions, so no task holds more than one partition of scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.functions.metrics import safe_divide
from txnlens.functions.values import is_finite, is_binary_label, literal, quoted
from txnlens.operators.frames import (
    aggregate,
    null_safe_join,
    over_clause,
    project,
    running_sum,
    union_all,
)
from txnlens.operators.histogram import build_adaptive_histogram
from txnlens.schema import LABEL
from txnlens.session import checkpoint

_CLASS_COUNTS = {"frauds": "count_if(is_fraud)", "honest": "count_if(NOT is_fraud)"}


def select_labelled_scores(
    scored: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Select (``by``, value, is_fraud) from the rows with a valid score and label."""
    score, label = quoted(score), quoted(label)
    valid_df = scored.filter(_has_valid_score_and_label(score, label))
    return project(valid_df, *by, value=f"double({score})", is_fraud=f"{label} = 1")


def roc_curve(
    scored: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute a ROC point per group and distinct score: threshold, tp, fp, tpr, fpr, precision."""
    counts = _count_by_score_range(select_labelled_scores(scored, score, by, label), by)
    partition_keys = [*by, "slice"]
    offsets = project(
        aggregate(counts, partition_keys, frauds="sum(frauds)", honest="sum(honest)"),
        *partition_keys,
        frauds_above=f"{running_sum('frauds', by, 'slice DESC')} - frauds",
        honest_above=f"{running_sum('honest', by, 'slice DESC')} - honest",
        total_frauds=f"sum(frauds) {over_clause(by)}",
        total_honest=f"sum(honest) {over_clause(by)}",
    )
    points = project(
        null_safe_join(counts, offsets, partition_keys),
        *by,
        "total_frauds",
        "total_honest",
        threshold="value",
        tp=f"frauds_above + {running_sum('frauds', partition_keys, 'value DESC')}",
        fp=f"honest_above + {running_sum('honest', partition_keys, 'value DESC')}",
    )
    return project(
        points,
        *by,
        "threshold",
        "tp",
        "fp",
        tpr=safe_divide("tp", "total_frauds"),
        fpr=safe_divide("fp", "total_honest"),
        precision="tp / (tp + fp)",
    )


def area_under_roc(
    scored: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute each group's class counts (frauds, honest) and exact AUC (roc_area).

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties
    counted as half. It is null if either class is absent.
    """
    score, label = quoted(score), quoted(label)
    # Keep invalid rows as nulls so that their group still appears in the output.
    is_valid = _has_valid_score_and_label(score, label)
    value = f"if({is_valid}, double({score}), NULL)"
    is_fraud = f"if({is_valid}, {label} = 1, NULL)"
    counts = _count_by_score_range(
        project(scored, *by, value=value, is_fraud=is_fraud), by
    )
    partition_totals = _merge_ordered_counts(
        project(counts, "*", wins="0D"), [*by, "slice"], "value"
    )
    return _compute_roc_area(_merge_ordered_counts(partition_totals, by, "slice"), by)


def area_under_roc_from_counts(
    counts: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``area_under_roc`` from a few (score, n, frauds) rows per group, e.g. tree leaves."""
    score_counts = aggregate(
        counts, [*by, score], frauds="sum(frauds)", honest="sum(n - frauds)", wins="0D"
    )
    return _compute_roc_area(_merge_ordered_counts(score_counts, by, quoted(score)), by)


def estimate_area_under_roc(
    scored: DataFrame,
    score: str,
    by: Sequence[str] = (),
    label: str = LABEL,
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate ``area_under_roc`` from a histogram, with an error of at most ``max_error``.

    Pairs within a cell count as ties, so each is off by at most one half. A cell is split while it
    holds more than a ``max_error`` fraction of both classes. After that, at most a
    ``2 * max_error`` fraction of all pairs falls within cells that hold multiple values.
    """
    tolerance = literal(max_error)
    needs_refinement = f"""frauds > {tolerance} * total_frauds
        AND n - frauds > {tolerance} * (total_rows - total_frauds)"""
    cells = build_adaptive_histogram(
        select_labelled_scores(scored, score, by, label), by, needs_refinement
    )
    group_placeholders = [project(scored, *by, n="0L", frauds="0L")] if by else []
    return area_under_roc_from_counts(
        union_all([cells, *group_placeholders]), "low", by
    )


def _has_valid_score_and_label(score: str, label: str) -> str:
    return f"{is_binary_label(label)} AND {is_finite(score)}"


def _count_by_score_range(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per group and value, adding the range partition ID as ``slice``.

    Range boundaries are sampled, so the checkpoint also keeps them stable across reads.
    """
    counts = aggregate(scores, [*by, "value"], **_CLASS_COUNTS)
    partitioned = counts.repartitionByRange(*map(quoted, by), "value")
    return checkpoint(project(partitioned, "*", slice="spark_partition_id()"))


def _merge_ordered_counts(
    partial_counts: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered partial counts of (frauds, honest, wins) into one row per group.

    ``wins`` is the number of concordant pairs (the fraud scores higher) minus discordant pairs.
    """
    negatives_below = f"({running_sum('honest', by, order_by)} - honest)"
    positives_below = f"({running_sum('frauds', by, order_by)} - frauds)"
    net_concordant = f"wins + double(frauds) * {negatives_below} - double(honest) * {positives_below}"
    sums = {name: f"coalesce(sum({name}), 0)" for name in ("frauds", "honest", "wins")}
    return aggregate(
        project(partial_counts, *by, "frauds", "honest", wins=net_concordant),
        by,
        **sums,
    )


def _compute_roc_area(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    num_pairs = "double(frauds) * honest"
    auc = safe_divide(f"{num_pairs} + wins", f"2 * {num_pairs}")
    return project(totals, *by, "frauds", "honest", roc_area=auc)
