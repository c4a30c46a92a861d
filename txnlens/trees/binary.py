"""Binary decision trees that evaluate every candidate threshold by information gain.

MLlib's trees choose among a few thresholds that are sampled once for the whole table. These are
exact at every node, so they do not depend on a seed or on how the rows are partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from txnlens.operators.thresholds import best_binary_splits
from txnlens.schema import Features
from txnlens.trees.nodes import MAX_LOCAL_NODES, Node
from txnlens.trees.training import routed_set


def fit_binary_tree(df: DataFrame, features: Features, max_depth: int = 4) -> Node:
    """Fit a tree on the trainable rows of ``df`` and return its root.

    A node is a leaf if it is pure, at ``max_depth`` or constant in every feature. Other nodes use
    the split with the highest gain, even if it is zero. Features may be reused at deeper levels.
    """
    return fit_binary_trees(df, features, ["true"], max_depth)[0]


def fit_binary_trees(
    df: DataFrame, features: Features, subsets: Sequence[str], max_depth: int = 4
) -> list[Node]:
    """Fit one tree per SQL predicate in ``subsets``, level by level, sharing scans across trees."""
    if features.categorical:
        raise ValueError(
            f"thresholds need numeric features, got {features.categorical}"
        )
    if len(subsets) * 2 ** (max_depth + 1) > MAX_LOCAL_NODES:
        raise ValueError(
            f"trees of depth {max_depth} could exceed {MAX_LOCAL_NODES} nodes"
        )
    with routed_set(df, features, subsets) as training:
        level = training.roots
        while nodes := _select_splittable_nodes(level, max_depth):
            with training.rows_at(nodes) as rows:
                grid = training.grid_at(nodes)
                for split in best_binary_splits(
                    rows, features, ["node_id"], grid=grid
                ).collect():
                    _attach_children(nodes[split.node_id], split)
            level = [child for node in nodes for child in node.children]
        return list(training.roots)


def _select_splittable_nodes(level: Sequence[Node], max_depth: int) -> list[Node]:
    """Set each node's provisional ``stop_reason`` and return the nodes eligible for splitting."""
    for node in level:
        if node.is_pure:
            node.stop_reason = "pure"
        else:
            node.stop_reason = "max_depth" if node.depth >= max_depth else "no_features"
    return [node for node in level if node.stop_reason == "no_features"]


def _attach_children(node: Node, split: Row) -> None:
    node.split_feature, node.threshold = split.feature, split.threshold
    node.gain, node.stop_reason = split.gain, None
    bound = math.nextafter(split.threshold, math.inf)
    right_rows = node.n - split.left_rows
    right_frauds = node.frauds - split.left_frauds
    node.add_child(
        Node.from_counts(split.left_rows, split.left_frauds, upper_bound=bound), "L"
    )
    node.add_child(Node.from_counts(right_rows, right_frauds, lower_bound=bound), "R")
