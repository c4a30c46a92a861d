"""Structure reports for node tables, including tables corrupted by manual edits."""

from pyspark.sql import DataFrame

from txnlens.functions.values import literal
from txnlens.operators.frames import aggregate, over_clause, project
from txnlens.schema import TREE_FEATURES, Features
from txnlens.session import checkpoint

# Each iteration of ``with_paths`` multiplies the maximum path length by this factor.
_PATH_GROWTH = 6


def with_paths(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes reachable from a root, with their ``path`` of IDs from it and ``depth``.

    Partial paths are self-joined (pointer jumping), so the number of iterations is logarithmic in
    the tree height. Iteration stops once no complete path reaches the current maximum length,
    which excludes nodes in a cycle.
    """
    paths_df = project(nodes_df, "*", path="array(node_id)", above="parent_id")
    max_length = 1
    while True:
        ancestor_paths_df = project(
            paths_df, upper_path="path", upper_above="above", above="node_id"
        )
        for _ in range(_PATH_GROWTH - 1):
            joined_df = paths_df.join(ancestor_paths_df, "above", "left")
            paths_df = project(
                joined_df.filter("above IS NULL OR upper_path IS NOT NULL"),
                *nodes_df.columns,
                path="concat(coalesce(upper_path, array()), path)",
                above="upper_above",
            )
        paths_df = checkpoint(paths_df)
        max_length = max_length * _PATH_GROWTH
        complete_df = paths_df.filter("above IS NULL")
        if complete_df.filter(f"size(path) = {max_length}").isEmpty():
            return project(
                complete_df, *nodes_df.columns, "path", depth="size(path) - 1"
            )


def with_leaf_flag(nodes_df: DataFrame) -> DataFrame:
    """Add ``is_leaf``, which is true for nodes with no children."""
    parents_df = project(nodes_df, node_id="parent_id", is_leaf="false").distinct()
    return nodes_df.join(parents_df, "node_id", "left").fillna(True, ["is_leaf"])


def tree_leaves(nodes_df: DataFrame) -> DataFrame:
    """Return the leaves reachable from a root, with their ``path`` and ``depth``."""
    parents_df = project(nodes_df, node_id="parent_id")
    return with_paths(nodes_df.drop("depth")).join(parents_df, "node_id", "left_anti")


def tree_edges(nodes_df: DataFrame) -> DataFrame:
    """Return one row per edge: its feature and condition, and the child's split or leaf class."""
    parents_df = project(nodes_df, parent_id="node_id", feature="split_feature")
    return project(
        with_leaf_flag(nodes_df).join(parents_df, "parent_id"),
        "node_id",
        "parent_id",
        "model",
        "feature",
        "category",
        "observed_min",
        "observed_max",
        next_feature="if(is_leaf, NULL, split_feature)",
        leaf_class="if(is_leaf, prediction, NULL)",
    )


def extract_leaf_rules(nodes_df: DataFrame) -> DataFrame:
    """Return one row per leaf and node on its path, with the condition for entering that node."""
    path_nodes_df = project(
        tree_leaves(nodes_df),
        "model",
        "prediction",
        "node_id AS leaf_id",
        "posexplode(path) AS (depth, step_id)",
    )
    condition_columns = ("feature", "category", "observed_min", "observed_max")
    conditions_df = project(tree_edges(nodes_df), *condition_columns, step_id="node_id")
    rules_df = path_nodes_df.join(conditions_df, "step_id", "left")
    return project(
        rules_df, "leaf_id", "depth", "model", "prediction", *condition_columns
    )


def check_structure(
    nodes_df: DataFrame, features: Features = TREE_FEATURES
) -> DataFrame:
    """Return each model's node, root and structural error counts, max_depth and is_valid."""
    depths_df = project(
        with_paths(project(nodes_df, "node_id", "parent_id")), "node_id", "depth"
    )
    parents_df = project(nodes_df, parent_id="node_id", parent_exists="true")
    annotated_df = (
        with_leaf_flag(_with_overlap_flag(nodes_df.drop("depth")))
        .join(depths_df, "node_id", "left")
        .join(parents_df, "parent_id", "left")
    )
    known_feature_expr = f"split_feature IN ({', '.join(map(literal, features.names))})"
    counts_df = aggregate(
        annotated_df,
        ["model"],
        nodes="count(*)",
        roots="count_if(parent_id IS NULL)",
        orphans="count_if(parent_id IS NOT NULL AND parent_exists IS NULL)",
        unreachable="count_if(depth IS NULL)",
        bad_splits=f"count_if(if(is_leaf, split_feature IS NOT NULL, ({known_feature_expr}) IS NOT TRUE))",
        overlapping="count_if(overlaps)",
        max_depth="max(depth)",
    )
    return project(
        counts_df, "*", is_valid="unreachable + bad_splits + overlapping = 0"
    )


def _with_overlap_flag(nodes_df: DataFrame) -> DataFrame:
    """Add ``overlaps``, which flags nodes whose observed range overlaps a sibling's.

    With siblings sorted by lower bound, a range overlaps if an earlier range reaches its start or
    it reaches the start of the next one. This avoids a pairwise comparison of siblings.
    """
    non_empty_expr = (
        "(observed_min <= observed_max AND NOT isnan(observed_max)) IS TRUE"
    )
    flagged_df = project(
        nodes_df, "*", has_range=f"parent_id IS NOT NULL AND {non_empty_expr}"
    )
    partition_keys = ["parent_id", "has_range"]
    order_by = "observed_min, node_id"
    preceding_window = over_clause(
        partition_keys, f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    overlaps_preceding = f"max(observed_max) {preceding_window} >= observed_min"
    overlaps_next = (
        f"lead(observed_min) {over_clause(partition_keys, order_by)} <= observed_max"
    )
    return project(
        flagged_df,
        "*",
        overlaps=f"has_range AND ({overlaps_preceding} OR {overlaps_next})",
    )
