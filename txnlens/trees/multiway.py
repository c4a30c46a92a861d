"""Multiway trees with one branch per category or quantile bucket, split by information gain.

This is ID3 (Quinlan, 1986) with buckets refitted at every node. Trees are grown level by level
(Panda et al., 2009): a few scans are shared by all nodes and features of a level, across all trees
trained together. Only the branches of each node's best split are collected to the driver.
"""

import math
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import islice, pairwise

from pyspark.sql import DataFrame, Row

from txnlens.functions.values import string_array_literal
from txnlens.operators.buckets import cuts_reached_expr, has_unresolved_cut, merge_cells
from txnlens.operators.frames import cached_compactly, with_feature_names, project
from txnlens.operators.histogram import (
    choose_first_parts,
    choose_grid,
    build_adaptive_histogram,
)
from txnlens.operators.information import best_feature, compute_split_gain
from txnlens.schema import TREE_FEATURES, Features
from txnlens.trees.blocks import CATEGORY_FROM_KEY_EXPR, GROUP_COLUMNS, NodeRows
from txnlens.trees.nodes import Node
from txnlens.trees.training import BlockTrainingSet, training_set

# A node's split depends only on its tree's row filter, the bucket count and the node's name, so
# trees that differ only in their depth or node limits share cached splits.
_SplitKey = tuple[str, int, str]

_CATEGORY_BRANCH_EXPR = (
    f"struct({CATEGORY_FROM_KEY_EXPR} AS category, n, frauds) AS branch"
)
_BUCKET_EXPR = "struct(observed_min, observed_max, n, frauds)"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a multiway tree.

    ``max_nodes`` is a soft limit. Nodes are visited by depth and then by name, and splitting
    continues while the node count is at most ``max_nodes``, so the last split may exceed it.
    """

    buckets: int = 10
    max_depth: int = 12
    max_nodes: int = 400

    def __post_init__(self) -> None:
        if self.buckets < 2 or self.max_depth < 0 or self.max_nodes < 0:
            raise ValueError(
                f"need at least two buckets and no negative limit, got {self}"
            )


@dataclass(frozen=True)
class _Split:
    """A node's best split. Each branch has ``n``, ``frauds`` and a category or observed range."""

    feature: str
    gain: float
    branches: Sequence[Row]


def fit_multiway_tree(
    df: DataFrame,
    features: Features = TREE_FEATURES,
    settings: TreeSettings = TreeSettings(),
    relative_error: float = 0.0,
    term_digits: int | None = None,
) -> Node:
    """Fit a tree on the trainable rows of ``df`` and return its root.

    Each node splits on the highest-gain feature not yet used on its path, even if the gain is zero.
    Categorical features may have any cardinality. ``relative_error`` is the allowed rank error of a
    cut point, as a fraction of the node's rows. ``term_digits`` rounds each entropy term.
    """
    return fit_multiway_trees(
        df, features, [("true", settings)], relative_error, term_digits
    )[0]


def fit_multiway_trees(
    df: DataFrame,
    features: Features,
    variants: Sequence[tuple[str, TreeSettings]],
    relative_error: float = 0.0,
    term_digits: int | None = None,
) -> list[Node]:
    """Fit one tree per (SQL row filter, settings) pair, sharing scans across trees."""
    with training_set(df, features, [subset for subset, _ in variants]) as data:
        builders = [
            _TreeBuilder(root, *variant, data)
            for root, variant in zip(data.roots, variants)
        ]
        splits: dict[_SplitKey, _Split] = {}
        while pending := {
            key: node
            for builder in builders
            for key, node in builder.next_nodes().items()
        }:
            search = _LevelSplitSearch(
                data, list(pending.values()), [buckets for _, buckets, _ in pending]
            )
            splits.update(
                zip(
                    pending,
                    search.best_splits(relative_error, term_digits),
                    strict=True,
                )
            )
            for builder in builders:
                builder.grow(splits)
        return list(data.roots)


class _TreeBuilder:
    """Builds one tree breadth-first, enforcing the stopping criteria and the node budget."""

    def __init__(
        self, root: Node, subset: str, settings: TreeSettings, data: BlockTrainingSet
    ) -> None:
        self._subset = subset
        self._settings = settings
        self._data = data
        self._room = settings.max_nodes
        self._waiting: deque[Node] = deque()
        self._admit(root)

    def next_nodes(self) -> dict[_SplitKey, Node]:
        """Return the queued nodes that may be split within the budget, allowing for low fan-out."""
        batch_size = math.ceil(2.5 * self._room / self._settings.buckets) + 4
        return {
            self._key(node): node
            for node in islice(self._waiting, min(batch_size, self._room))
        }

    def grow(self, splits: Mapping[_SplitKey, _Split]) -> None:
        """Split queued nodes until the budget runs out or the next split is not yet computed."""
        while self._waiting and self._room and self._key(self._waiting[0]) in splits:
            node = self._waiting.popleft()
            _attach_branches(node, splits[self._key(node)], self._data.features)
            self._room = max(self._room - len(node.children), 0)
            for child in node.children:
                self._admit(child)

    def _admit(self, node: Node) -> None:
        if node.is_pure:
            node.stop_reason = "pure"
        elif node.depth >= self._settings.max_depth:
            node.stop_reason = "max_depth"
        elif node.depth == len(self._data.features.names):
            node.stop_reason = "no_features"
        else:
            node.stop_reason = "max_nodes"
            self._waiting.append(node)

    def _key(self, node: Node) -> _SplitKey:
        return self._subset, self._settings.buckets, node.name


@dataclass(frozen=True)
class _LevelSplitSearch:
    """Split search over a batch of nodes, each with its own bucket count."""

    data: BlockTrainingSet
    nodes: Sequence[Node]
    buckets: Sequence[int]

    def best_splits(
        self, relative_error: float, term_digits: int | None
    ) -> list[_Split]:
        """Return the best split for each node, in node order.

        Numeric splits have few buckets, so these are collected along with the gain. Categorical
        features can have high cardinality, so their branches are collected only if selected.
        """
        features = self.data.features
        group_keys = ["node_id", "feature"]
        branches = self._buckets(self.data.rows_at(self.nodes), relative_error)
        with cached_compactly(branches) if features.categorical else nullcontext():
            buckets_expr = "sort_array(collect_list(bucket))"
            gains = compute_split_gain(
                branches, group_keys, term_digits, buckets=buckets_expr
            )
            splits = sorted(best_feature(gains, features, ["node_id"]).collect())
            best_features = [split.feature for split in splits]
            category_branches = defaultdict(list)
            if set(best_features) & set(features.categorical):
                selected_df = branches.filter(
                    f"feature = get({string_array_literal(best_features)}, int(node_id))"
                )
                for node_id, branch in project(
                    selected_df, "node_id", _CATEGORY_BRANCH_EXPR
                ).collect():
                    category_branches[node_id].append(branch)
        return [
            _Split(s.feature, s.gain, s.buckets or category_branches[s.node_id])
            for s in splits
        ]

    def _buckets(self, rows: NodeRows, relative_error: float) -> DataFrame:
        """Return one row per branch of each candidate split: a numeric ``bucket`` or a category."""
        features = self.data.features
        num_buckets_expr = _build_node_lookup_expr(self.buckets)
        needs_refinement = has_unresolved_cut(num_buckets_expr, relative_error)
        row_counts = [node.n for node in self.nodes for _ in features.numeric] or [0]
        grid = choose_grid(row_counts)
        first_parts = choose_first_parts(row_counts)
        cells = build_adaptive_histogram(
            rows, GROUP_COLUMNS, needs_refinement, grid, relative_error, first_parts
        )
        branches = with_feature_names(
            merge_cells(cells, GROUP_COLUMNS, cuts_reached_expr(num_buckets_expr)),
            features.names,
        )
        is_numeric = (
            f"array_contains({string_array_literal(features.numeric)}, feature)"
        )
        return project(branches, "*", bucket=f"if({is_numeric}, {_BUCKET_EXPR}, NULL)")


def _build_node_lookup_expr(constants: Sequence[int]) -> str:
    return f"get(array({', '.join(map(str, constants))}), int(node_id))"


def _attach_branches(node: Node, split: _Split, features: Features) -> None:
    node.split_feature, node.gain, node.stop_reason = split.feature, split.gain, None
    children = [Node.from_counts(**branch.asDict()) for branch in split.branches]
    if split.feature in features.categorical:
        children.sort(key=lambda child: (child.category is None, child.category))
    else:
        for lower, upper in pairwise(children):
            lower.upper_bound = upper.lower_bound = upper.observed_min
    for index, child in enumerate(children):
        node.add_child(child, f".{index:04d}")
