"""Tree diagnostics: per-node row counts, unscored rows and alert explanations.

The reports first aggregate rows by terminal node, the node where routing ends. Everything else is
derived from that node's path, so the remaining work scales with tree size rather than data size.
"""

from pyspark.sql import DataFrame

from txnlens.functions.metrics import f1_score
from txnlens.functions.values import (
    column_value_by_name,
    is_finite,
    is_binary_label,
    literal,
    majority,
)
from txnlens.operators.frames import aggregate, over_clause, project
from txnlens.operators.profile import fraud_counts
from txnlens.trees.nodes import RangeColumns
from txnlens.trees.scoring import TreeScorer


def count_terminal_rows(scorer: TreeScorer, df: DataFrame) -> DataFrame:
    """Count the labelled rows (``n``) and ``frauds`` that terminate at each node.

    Every node is returned with its ``path``. Counts are 0 where no rows terminate.
    """
    label = scorer.features.label
    counts = fraud_counts(
        scorer.route(df.filter(is_binary_label(label))), ["node_id"], label
    )
    nodes = project(scorer.nodes, "model", "node_id", "path")
    return nodes.join(counts, "node_id", "left").fillna(0, ["n", "frauds"])


def compute_node_counts(scorer: TreeScorer, df: DataFrame) -> DataFrame:
    """Return the row count, fraud count and majority class of the labelled rows reaching each node.

    ``stopped`` is the number of those rows that terminate at the node.
    """
    visits = project(
        count_terminal_rows(scorer, df),
        "n",
        "frauds",
        stop_id="node_id",
        node_id="explode(path)",
    )
    node_counts = aggregate(
        visits,
        ["node_id"],
        n="sum(n)",
        frauds="sum(frauds)",
        stopped="sum(if(node_id = stop_id, n, 0))",
    )
    return project(
        node_counts, "*", majority=f"if(n > 0, {majority('frauds', 'n')}, NULL)"
    )


def evaluate_by_depth(scorer: TreeScorer, df: DataFrame, max_depth: int) -> DataFrame:
    """Return tp, fp, tn, fn and f1 for each tree truncated at depths 0 through ``max_depth``."""
    truncated = project(
        project(
            count_terminal_rows(scorer, df),
            "*",
            depth_limit=f"explode(sequence(0, {max_depth}))",
        ),
        "model",
        "depth_limit",
        "frauds",
        honest="n - frauds",
        node_id="path[least(depth_limit, size(path) - 1)]",
    )
    confusion_matrix = aggregate(
        scorer.look_up(truncated, "prediction"),
        ["model", "depth_limit"],
        tp="sum(prediction * frauds)",
        fp="sum(prediction * honest)",
        tn="sum((1 - prediction) * honest)",
        fn="sum((1 - prediction) * frauds)",
    )
    return project(confusion_matrix, "*", f1=f1_score())


def count_unscored_rows(scorer: TreeScorer, df: DataFrame) -> DataFrame:
    """Count the rows (``n``) and ``frauds`` that reach no leaf when routed by observed ranges.

    Counts are grouped by the internal node where routing ends and by ``reason``.
    """
    features = scorer.features
    routed_df = scorer.look_up(
        scorer.route(df, RangeColumns.OBSERVED), "split_feature", "is_leaf"
    )
    reasons = {name: "'unseen_type'" for name in features.categorical} | {
        name: f"if({is_finite(name)}, 'outside_ranges', 'missing_value')"
        for name in features.numeric
    }
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {reason}" for name, reason in reasons.items()
    )
    reason_expr = f"CASE split_feature {when_clauses} ELSE 'bad_split' END"
    return aggregate(
        project(
            routed_df.filter("NOT is_leaf"),
            "node_id",
            features.label,
            reason=reason_expr,
        ),
        ["node_id", "reason"],
        n="count(*)",
        frauds=f"count_if({features.label} = 1)",
    )


def explain_alerts(scorer: TreeScorer, df: DataFrame, key: str) -> DataFrame:
    """Return one row per alert and decision step, with the node entered, feature and value."""
    alerts = scorer.look_up(scorer.route(df), "prediction", "path").filter(
        "prediction = 1"
    )
    numeric = scorer.features.numeric
    visits = project(
        alerts, key, *numeric, "path", "posexplode(path) AS (move_no, node_id)"
    )
    steps = project(
        visits.filter("move_no > 0"), "*", parent_id="get(path, move_no - 1)"
    )
    steps = scorer.look_up(steps, "split_feature AS feature", on="parent_id")
    return project(
        scorer.look_up(steps, "probability"),
        key,
        "move_no",
        "node_id",
        "feature",
        f"double({column_value_by_name('feature', numeric)}) AS tested_value",
        "probability",
    )


def rank_top_risk_rows(
    scored_df: DataFrame, group_col: str, limit: int, key: str
) -> DataFrame:
    """Return each group's top ``limit`` rows by probability, then amount, with ``queue_rank``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    order_by = f"probability DESC, if({is_finite('amount')}, amount, NULL) DESC NULLS LAST, {key}"
    ranked_df = project(
        scored_df, "*", queue_rank=f"row_number() {over_clause([group_col], order_by)}"
    )
    return ranked_df.filter(f"queue_rank <= {limit:d}")
