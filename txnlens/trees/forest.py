"""Score rows with a stored forest, where each root of a model is one tree.

Trees are evaluated on Arrow batches within each partition, so rows are neither shuffled nor
duplicated per tree. As one SQL expression, a hundred trees take Spark longer to plan than to run.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from txnlens.functions.values import literal
from txnlens.operators.frames import aggregate, project, union_all
from txnlens.schema import TREE_FEATURES, Features
from txnlens.session import checkpoint, ship_package
from txnlens.trees.nodes import Node, RangeColumns, fits_in_memory, load_roots
from txnlens.trees.scoring import TreeScorer
from txnlens.trees.structure import with_paths

_NODE_COUNTS_SCHEMA = "node_id bigint, n bigint, frauds bigint"


def predict_forest(
    node_table: DataFrame, model: str, df: DataFrame, features: Features = TREE_FEATURES
) -> DataFrame:
    """Add or replace the trees' mean ``probability``, fraud ``votes`` and ``prediction`` columns.

    A forest too large for one process is applied one group of trees at a time, with the partial
    sums checkpointed between groups. The result is empty if the model has no root.
    """
    df = df.drop("probability", "votes", "prediction")
    totals = project(df, "*", _total="0D", _votes="0")
    num_trees = 0
    for group in _iter_tree_groups(node_table, model, features):
        group_sums = group.with_sums(checkpoint(totals) if num_trees else totals)
        totals = project(
            group_sums,
            *df.columns,
            _total="_total + _sums.p",
            _votes="_votes + _sums.v",
        )
        num_trees += group.trees
    scored_df = totals.filter(lit(num_trees > 0))
    averaged_df = project(
        scored_df, *df.columns, probability=f"_total / {num_trees or 1}", votes="_votes"
    )
    return project(averaged_df, "*", prediction="int(round(probability, 9) > 0.5)")


def compute_forest_node_counts(
    node_table: DataFrame, model: str, df: DataFrame, features: Features = TREE_FEATURES
) -> DataFrame:
    """Count the rows (``n``) and ``frauds`` reaching each ``node_id``, omitting unvisited nodes."""
    group_counts = [
        group.visits(df) for group in _iter_tree_groups(node_table, model, features)
    ]
    empty_df = project(node_table.limit(0), "node_id", n="0L", frauds="0L")
    return aggregate(
        union_all([empty_df, *group_counts]),
        ["node_id"],
        n="sum(n)",
        frauds="sum(frauds)",
    )


class _InMemoryTrees:
    """Trees flattened into lists for vectorized routing of a batch's row indices."""

    def __init__(self, roots: Sequence[Node], features: Features) -> None:
        nodes = [node for root in roots for node in root.walk()]
        index = {node: i for i, node in enumerate(nodes)}
        category_codes = {
            category: i for i, category in enumerate({node.category for node in nodes})
        }

        def get_interval(node: Node, child: Node) -> tuple[float, float]:
            if node.split_feature in features.categorical:
                return (
                    category_codes[child.category] - 1,
                    category_codes[child.category] + 1,
                )
            return child.interval(RangeColumns.GAPLESS)

        self.trees = len(roots)
        self._features = features
        self._categories = list(category_codes)
        self._starts = [index[root] for root in roots]
        self._results = [
            (node.node_id, node.probability, node.prediction) for node in nodes
        ]
        self._moves = [
            (
                [
                    (index[child], node.split_feature, *get_interval(node, child))
                    for child in node.children
                ]
                if node.split_feature in features.names
                else []
            )
            for node in nodes
        ]

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Add ``_sums`` with the terminal nodes' summed probabilities ``p`` and votes ``v``."""

        @arrow_udf("p double, v int")
        def sum_predictions(*columns: pa.Array) -> pa.Array:
            probability_sum = np.zeros(len(columns[0]))
            votes = np.zeros(len(columns[0]), np.int32)
            for (_, probability, prediction), _, terminal_rows in self._walk(columns):
                probability_sum[terminal_rows] += probability
                if prediction:
                    votes[terminal_rows] += 1
            return pa.StructArray.from_arrays([probability_sum, votes], ["p", "v"])

        ship_package(df.sparkSession)
        return df.withColumn("_sums", sum_predictions(*map(expr, self._inputs())))

    def visits(self, df: DataFrame) -> DataFrame:
        def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, is_fraud = batch.columns
                fraud_mask = np.asarray(is_fraud)
                counts = [
                    (result[0], len(rows), fraud_mask[rows].sum())
                    for result, rows, _ in self._walk(columns)
                ]
                yield pa.record_batch(
                    list(np.array(counts).T), names=["node_id", "n", "frauds"]
                )

        ship_package(df.sparkSession)
        is_fraud = f"{self._features.label} <=> 1"
        return project(df, *self._inputs(), _is_fraud=is_fraud).mapInArrow(
            count_visits, _NODE_COUNTS_SCHEMA
        )

    def _inputs(self) -> list[str]:
        categorical = self._features.categorical
        return [
            f"{'string' if c in categorical else 'double'}({c}) AS {c}"
            for c in self._features.names
        ]

    def _walk(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Yield each visited node's result, the row indices reaching it and those ending there."""
        categories = pa.array(self._categories, pa.string())
        categorical = self._features.categorical
        feature_values = {
            name: np.asarray(
                pc.index_in(column, categories) if name in categorical else column,
                float,
            )
            for name, column in zip(self._features.names, columns)
        }
        all_rows = np.arange(len(columns[0]))
        stack = [(root, all_rows) for root in self._starts]
        while stack:
            node, node_rows = stack.pop()
            remaining_rows = node_rows
            for child, feature, low, high in self._moves[node]:
                values = feature_values[feature].take(remaining_rows)
                branch_mask = (values > low) & (values < high)
                if branch_mask.any():
                    stack.append((child, remaining_rows.compress(branch_mask)))
                    remaining_rows = remaining_rows.compress(~branch_mask)
            yield self._results[node], node_rows, remaining_rows


class _DistributedTree:
    """The ``_InMemoryTrees`` interface for a single tree that is too large for one process."""

    trees = 1

    def __init__(self, scorer: TreeScorer) -> None:
        self._scorer = scorer

    def with_sums(self, df: DataFrame) -> DataFrame:
        packed_df = project(df, *self._scorer.features.names, _row="struct(*)")
        sums_expr = "struct(probability AS p, prediction AS v) AS _sums"
        return project(
            self._scorer.look_up(self._scorer.route(packed_df), sums_expr),
            "_row.*",
            "_sums",
        )

    def visits(self, df: DataFrame) -> DataFrame:
        frauds_expr = f"count_if({self._scorer.features.label} = 1)"
        terminal_counts = aggregate(
            self._scorer.route(df), ["node_id"], n="count(*)", frauds=frauds_expr
        )
        return project(
            self._scorer.look_up(terminal_counts, "path"),
            "n",
            "frauds",
            node_id="explode(path)",
        )


def _iter_tree_groups(
    node_table: DataFrame, model: str, features: Features
) -> Iterator[_InMemoryTrees | _DistributedTree]:
    """Yield the model's trees in groups that fit in memory. Oversized trees stay distributed."""
    if (roots := load_roots(node_table)) is not None:
        if model_roots := [root for root in roots if root.model == model]:
            yield _InMemoryTrees(model_roots, features)
        return
    roots = project(
        node_table.filter(f"parent_id IS NULL AND model = {literal(model)}"),
        root="node_id",
    )
    reachable = project(with_paths(node_table.drop("depth")), "*", root="path[0]").drop(
        "path"
    )
    nodes = checkpoint(reachable.join(roots, "root", "left_semi"))
    tree_sizes = aggregate(nodes, ["root"], size="count(*)").orderBy("root")
    for first, last in _compute_root_ranges(tree_sizes.toLocalIterator()):
        group = nodes.filter(f"root BETWEEN {first} AND {last}")
        if group_roots := load_roots(group):
            yield _InMemoryTrees(group_roots, features)
        else:
            yield _DistributedTree(TreeScorer.stored(group, [model], features))


def _compute_root_ranges(
    tree_sizes: Iterator[tuple[int, int]],
) -> list[tuple[int, int]]:
    ranges, group_size = [], 0
    for root, size in tree_sizes:
        if ranges and fits_in_memory(group_size + size):
            ranges[-1], group_size = (ranges[-1][0], root), group_size + size
        else:
            ranges.append((root, root))
            group_size = size
    return ranges
