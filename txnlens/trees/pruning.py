"""Reduced-error pruning (Quinlan, 1987): keep only the splits that reduce validation error."""

from pyspark.sql import DataFrame

from txnlens.operators.frames import aggregate, project, union_all
from txnlens.session import checkpoint
from txnlens.trees.diagnostics import count_terminal_rows
from txnlens.trees.scoring import TreeScorer


def build_pruning_report(scorer: TreeScorer, validation_df: DataFrame) -> DataFrame:
    """Return the retained nodes with is_leaf, n (labelled rows), errors_before and errors_after.

    Pruning runs bottom-up: a node keeps its children only if its pruned subtree makes strictly
    fewer errors than it would as a leaf. The validation data is scanned once, and all remaining
    work scales with the size of the tree.
    """
    node_errors_df = checkpoint(_count_errors_per_node(scorer, validation_df))
    (height,) = aggregate(
        node_errors_df, (), height="coalesce(max(size(path)), 1)"
    ).first()
    level_dfs = []
    child_errors_df = project(node_errors_df.limit(0), "node_id", errors_below="0L")
    for path_length in range(height, 0, -1):
        level_df = node_errors_df.filter(f"size(path) = {path_length}").join(
            child_errors_df, "node_id", "left"
        )
        subtree_errors_expr = "errors_here + coalesce(errors_below, 0)"
        level_decisions_df = project(
            level_df,
            "*",
            is_leaf=f"errors_as_leaf <= {subtree_errors_expr}",
            errors_after=f"least(errors_as_leaf, {subtree_errors_expr})",
        )
        level_dfs.append(checkpoint(level_decisions_df))
        children_df = project(
            level_dfs[-1], "errors_after", node_id="try_element_at(path, -2)"
        )
        child_errors_df = aggregate(
            children_df, ["node_id"], errors_below="sum(errors_after)"
        )
    decisions_df = union_all(level_dfs)
    ancestors_df = project(
        decisions_df, "node_id", above="explode(slice(path, 1, size(path) - 1))"
    )
    removed_df = ancestors_df.join(
        project(decisions_df.filter("is_leaf"), above="node_id"), "above"
    )
    retained_df = decisions_df.join(removed_df, "node_id", "left_anti")
    return project(
        retained_df, "node_id", "is_leaf", "n", "errors_before", "errors_after"
    )


def apply_pruning(nodes_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Keep the nodes retained by ``build_pruning_report`` and clear the split on new leaves."""
    split_expr = "if(is_leaf, NULL, split_feature) AS split_feature"
    retained_df = nodes_df.join(project(report_df, "node_id", "is_leaf"), "node_id")
    return project(
        retained_df,
        *(split_expr if name == "split_feature" else name for name in nodes_df.columns),
    )


def _count_errors_per_node(scorer: TreeScorer, validation_df: DataFrame) -> DataFrame:
    """Count each node's misclassified rows.

    ``errors_here`` covers the rows that terminate at the node. ``errors_before`` and
    ``errors_as_leaf`` cover all rows that reach it, with and without its subtree respectively.
    """
    errors_expr = "if(prediction = 1, n - frauds, frauds)"
    counts_df = scorer.look_up(count_terminal_rows(scorer, validation_df), "prediction")
    terminal_df = checkpoint(project(counts_df, "*", errors_here=errors_expr))
    subtree_totals_df = aggregate(
        project(terminal_df, "n", "frauds", "errors_here", node_id="explode(path)"),
        ["node_id"],
        n="sum(n)",
        frauds="sum(frauds)",
        errors_before="sum(errors_here)",
    )
    return project(
        terminal_df.drop("n", "frauds").join(subtree_totals_df, "node_id"),
        "*",
        errors_as_leaf=errors_expr,
    )
