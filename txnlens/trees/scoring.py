"""Score rows with stored or freshly trained trees."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    create_local_df,
    project,
)
from txnlens.schema import TREE_FEATURES, Features
from txnlens.session import checkpoint
from txnlens.trees.nodes import (
    Node,
    RangeColumns,
    load_roots,
    build_node_table,
    assign_node_ids,
)
from txnlens.trees.routing import route_by_expression, route_by_joins
from txnlens.trees.structure import with_leaf_flag, with_paths

# Trees within these limits are inlined into the query plan. Larger ones are joined level by level.
MAX_INLINE_NODES = 5_000
MAX_INLINE_DEPTH = 24

_TERMINAL_NODE_SCHEMA = (
    "node_id bigint, model string, path array<bigint>, split_feature string, is_leaf boolean, "
    "prediction int, probability double"
)


@dataclass(frozen=True)
class TreeScorer:
    """Scores batch or streaming DataFrames with a set of named trees.

    ``nodes`` has one row per tree node: node_id, model, the ``path`` of IDs from the root,
    split_feature, is_leaf, prediction and probability.
    """

    features: Features
    root_ids: Mapping[str, int]
    nodes: DataFrame
    node_count: int
    inline_roots: Mapping[str, Node] | None

    @classmethod
    def stored(
        cls,
        nodes_df: DataFrame,
        models: Sequence[str],
        features: Features = TREE_FEATURES,
    ) -> TreeScorer:
        """Create a scorer from each model's first root in a node table, if the model has one."""
        roots = load_roots(nodes_df)
        if roots is not None:
            first_roots = {
                root.model: root for root in reversed(roots) if root.model in models
            }
            if _can_inline(first_roots.values()):
                return cls._inline(nodes_df.sparkSession, first_roots, features)
        return cls._joined(nodes_df, models, features)

    @classmethod
    def trained(
        cls,
        spark: SparkSession,
        trees: Mapping[str, Node],
        features: Features = TREE_FEATURES,
    ) -> TreeScorer:
        """Create a scorer from in-memory trees, assigning the same IDs as ``build_node_table``."""
        assign_node_ids(trees)
        if _can_inline(trees.values()):
            return cls._inline(spark, trees, features)
        return cls._joined(build_node_table(spark, trees), list(trees), features)

    def route(
        self,
        df: DataFrame,
        ranges: RangeColumns = RangeColumns.GAPLESS,
        only: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return one row per input row and tree, with the terminal ``node_id``.

        ``only`` maps a model to a SQL condition that filters its input rows.
        """
        df = df.drop("node_id")
        model_filters = {
            model: (only or {}).get(model, "true") for model in self.root_ids
        }
        if self.inline_roots is not None:
            root_filters = {
                self.inline_roots[model]: condition
                for model, condition in model_filters.items()
            }
            terminal_ids = {
                node: node.node_id for root in root_filters for node in root.walk()
            }
            return route_by_expression(
                df, root_filters, terminal_ids, self.features, ranges
            )
        root_ids_sql = ", ".join(
            f"if({model_filters[m]}, {root_id}L, NULL)"
            for m, root_id in self.root_ids.items()
        )
        exploded_df = project(
            df, "*", node_id=f"explode(CAST(array({root_ids_sql}) AS array<bigint>))"
        )
        return route_by_joins(exploded_df, self.nodes, self.features, ranges)

    def score(
        self,
        df: DataFrame,
        ranges: RangeColumns = RangeColumns.GAPLESS,
        only: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Route rows and add the terminal node's ``model``, ``prediction`` and ``probability``.

        With gapless ranges, a row that terminates at an internal node gets that node's majority
        class. With observed ranges, its prediction and probability are null. Existing score
        columns are overwritten.
        """
        df = df.drop("model", "prediction", "probability")
        can_predict_expr = "true" if ranges is RangeColumns.GAPLESS else "is_leaf"
        score_exprs = (
            f"if({can_predict_expr}, {c}, NULL) AS {c}"
            for c in ("prediction", "probability")
        )
        return self.look_up(self.route(df, ranges, only), "model", *score_exprs)

    def look_up(self, df: DataFrame, *columns: str, on: str = "node_id") -> DataFrame:
        """Add ``columns`` from the node table, joining on the node ID in the column ``on``."""
        lookup_df = project(self.nodes, f"node_id AS {on}", *columns)
        return df.join(broadcast_if_small(lookup_df, self.node_count), on)

    @classmethod
    def _inline(
        cls, spark: SparkSession, roots: Mapping[str, Node], features: Features
    ) -> TreeScorer:
        node_rows = [
            {
                **vars(node),
                "model": model,
                "path": [path_node.node_id for path_node in node.path()],
                "is_leaf": not node.children,
            }
            for model, root in roots.items()
            for node in root.walk()
        ]
        root_ids = {model: root.node_id for model, root in roots.items()}
        return cls(
            features,
            root_ids,
            create_local_df(spark, node_rows, _TERMINAL_NODE_SCHEMA),
            len(node_rows),
            roots,
        )

    @classmethod
    def _joined(
        cls, nodes_df: DataFrame, models: Sequence[str], features: Features
    ) -> TreeScorer:
        roots_df = nodes_df.filter(
            nodes_df.parent_id.isNull() & nodes_df.model.isin(list(models))
        )
        first_roots_df = aggregate(roots_df, ["model"], root_id="min(node_id)")
        reachable_df = project(
            with_paths(nodes_df.drop("model", "depth")), "*", root_id="path[0]"
        )
        model_nodes_df = checkpoint(
            with_leaf_flag(reachable_df.join(first_roots_df, "root_id"))
        )
        return cls(
            features,
            dict(first_roots_df.collect()),
            model_nodes_df,
            model_nodes_df.count(),
            None,
        )


def predict_tree(
    nodes_df: DataFrame,
    model: str,
    df: DataFrame,
    ranges: RangeColumns = RangeColumns.GAPLESS,
    features: Features = TREE_FEATURES,
) -> DataFrame:
    """Score rows with a single model from a node table. See ``TreeScorer.score``."""
    return TreeScorer.stored(nodes_df, [model], features).score(df, ranges)


def _can_inline(roots: Iterable[Node]) -> bool:
    depths = [node.depth for root in roots for node in root.walk()]
    return (
        len(depths) <= MAX_INLINE_NODES and max(depths, default=0) <= MAX_INLINE_DEPTH
    )
