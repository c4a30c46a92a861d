"""Route rows through decision trees.

At each node, a row moves to the first child whose category matches or whose range contains its
finite value. Its terminal node is the one where no child matches: a leaf, or a split where the
row has an unseen category or a missing numeric value.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame

from txnlens.functions.values import (
    string_array_literal,
    category_key,
    column_value_by_name,
    is_finite,
    literal,
)
from txnlens.operators.frames import aggregate, broadcast_if_small, project
from txnlens.operators.skew import look_up
from txnlens.schema import Features
from txnlens.session import checkpoint
from txnlens.trees.nodes import Node, RangeColumns

_JOINS_PER_CHECKPOINT = 8


def route_by_expression(
    df: DataFrame,
    root_filters: Mapping[Node, str],
    terminal_ids: Mapping[Node, int],
    features: Features,
    ranges: RangeColumns = RangeColumns.GAPLESS,
) -> DataFrame:
    """Route rows through small trees without a join, returning one ``node_id`` per row and tree.

    ``root_filters`` maps each root to the SQL condition that selects its rows. ``terminal_ids``
    maps nodes to their output IDs; rows that terminate at any other node are dropped.
    """
    return explode_terminal_ids(
        project(
            df,
            "*",
            _stops=build_terminal_ids_expr(
                root_filters, terminal_ids, features, ranges
            ),
        )
    )


def build_terminal_ids_expr(
    root_filters: Mapping[Node, str],
    terminal_ids: Mapping[Node, int],
    features: Features,
    ranges: RangeColumns = RangeColumns.GAPLESS,
) -> str:
    """Build the SQL array of terminal IDs for ``route_by_expression``, null where there is none."""
    case_exprs = {
        root: _build_case_expr(root, terminal_ids, features, ranges)
        for root in root_filters
    }
    roots = [root for root, expr in case_exprs.items() if expr]
    if not roots:
        return "CAST(array() AS array<bigint>)"
    tree_indices_sql = ", ".join(
        f"if({root_filters[root]}, {i}, NULL)" for i, root in enumerate(roots)
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN {case_exprs[root]}" for i, root in enumerate(roots)
    )
    # Inside a lambda, the CASE is evaluated only along the row's path. With codegen it would become
    # a single method too large for the JIT compiler and run several times slower.
    return f"transform(array({tree_indices_sql}), _t -> CASE _t {when_clauses} END)"


def explode_terminal_ids(routed_df: DataFrame) -> DataFrame:
    """Explode the terminal IDs in ``_stops`` into one row per non-null ``node_id``."""
    # A plain explode would make Spark infer a filter and evaluate the CASE three times.
    exploded_df = project(routed_df, "*", node_id="explode_outer(_stops)").drop(
        "_stops"
    )
    return exploded_df.filter("node_id IS NOT NULL")


def _build_case_expr(
    node: Node,
    terminal_ids: Mapping[Node, int],
    features: Features,
    ranges: RangeColumns,
) -> str | None:
    """Build a nested CASE for a row's terminal ID, or return None if this subtree has no IDs."""
    id_literal = f"{terminal_ids[node]}L" if node in terminal_ids else None
    column = node.split_feature
    child_exprs = {
        c: expr
        for c in node.children
        if (expr := _build_case_expr(c, terminal_ids, features, ranges))
    }
    if not child_exprs or column not in features.names:
        return id_literal
    default_expr = id_literal or "NULL"
    if column in features.categorical:
        branches = [
            (f"string({column}) <=> {literal(c.category)}", expr)
            for c, expr in child_exprs.items()
        ]
    else:
        # Earlier children cover values below ``covered_up_to``, so most lower bounds are redundant.
        branches, covered_up_to = [
            (f"{column} = {literal(-math.inf)}", default_expr)
        ], -sys.float_info.max
        for child, expr in child_exprs.items():
            low, high = child.interval(ranges)
            lower_bound_clause = (
                "" if low < covered_up_to else f" AND {column} > {literal(low)}"
            )
            branches.append((f"{column} < {literal(high)}{lower_bound_clause}", expr))
            covered_up_to = (
                max(covered_up_to, high) if low < covered_up_to else covered_up_to
            )
    return f"CASE {' '.join(f'WHEN {condition} THEN {expr}' for condition, expr in branches)} ELSE {default_expr} END"


def route_by_joins(
    df: DataFrame,
    nodes_df: DataFrame,
    features: Features,
    ranges: RangeColumns = RangeColumns.GAPLESS,
) -> DataFrame:
    """Route rows through trees of any size, using one join per level.

    ``node_id`` identifies each row's root in ``df`` and its terminal node in the result.
    ``nodes_df`` holds the tree nodes with their ``depth``. A level is broadcast if it is small
    enough; otherwise it uses a shuffle join, with salting for skewed nodes.
    """
    columns = [name for name in df.columns if name != "node_id"]
    level_sizes = [
        row.n for row in sorted(aggregate(nodes_df, ["depth"], n="count(*)").collect())
    ]
    branches_df = checkpoint(_build_branch_lookup(nodes_df, features, ranges))
    roots_df = project(
        nodes_df.filter("depth = 0"), "node_id", _feature="split_feature"
    )
    df = df.join(broadcast_if_small(roots_df, sum(level_sizes[:1])), "node_id")

    value_expr = column_value_by_name("_feature", features.numeric)
    upper_bound_check = (
        f"{value_expr} {'<' if ranges is RangeColumns.GAPLESS else '<='} child.high"
    )
    match_expr = f"_by_category OR ({is_finite(value_expr)} AND {value_expr} >= child.low AND {upper_bound_check})"
    for depth, level_size in enumerate(level_sizes[1:], start=1):
        level_df = branches_df.filter(f"depth = {depth}").drop("depth")
        category_expr = category_key(
            column_value_by_name("_feature", features.categorical)
        )
        keyed_df = project(df, "*", _category=category_expr)
        joined_df = look_up(keyed_df, level_df, level_size, ["node_id", "_category"])
        matched_df = project(
            joined_df, "*", _next=f"get(filter(_children, child -> {match_expr}), 0)"
        )
        node_id_expr = "coalesce(_next.node_id, node_id)"
        df = project(
            matched_df, *columns, node_id=node_id_expr, _feature="_next.split_feature"
        )
        if depth % _JOINS_PER_CHECKPOINT == 0 and not df.isStreaming:
            df = checkpoint(df)
    return project(df, *columns, "node_id")


def _build_branch_lookup(
    nodes_df: DataFrame, features: Features, ranges: RangeColumns
) -> DataFrame:
    """Build a lookup table of candidate children, sorted by ID and keyed by parent and category."""
    low, high = ranges.value
    if ranges is RangeColumns.GAPLESS:
        low = f"coalesce({low}, double('-inf'))"
        high = f"coalesce({high}, double('inf'))"
    is_categorical_expr = (
        f"array_contains({string_array_literal(features.categorical)}, split_feature)"
    )
    parents_df = project(
        nodes_df, parent_id="node_id", _by_category=is_categorical_expr
    )
    children_df = project(
        nodes_df.join(parents_df, "parent_id"),
        "depth",
        "_by_category",
        child=f"struct(node_id, split_feature, {low} AS low, nanvl({high}, NULL) AS high)",
        node_id="parent_id",
        _category=category_key("if(_by_category, category, NULL)"),
    )
    group_keys = ["depth", "node_id", "_by_category", "_category"]
    return aggregate(
        children_df, group_keys, _children="sort_array(collect_list(child))"
    )
