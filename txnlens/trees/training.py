"""Cached datasets for training several trees at once."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnlens.operators.frames import (
    aggregate,
    cached,
    cached_compactly,
    project,
    project_once,
    repartition_if_small,
)
from txnlens.operators.histogram import choose_grid
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.schema import Features
from txnlens.trees.blocks import NodeRows, pack_blocks, count_by_flag
from txnlens.trees.nodes import Node
from txnlens.trees.routing import (
    explode_terminal_ids,
    route_by_expression,
    build_terminal_ids_expr,
)


@dataclass(frozen=True)
class BlockTrainingSet:
    """Training rows packed into blocks, with each root mapped to the column flagging its rows."""

    blocks: DataFrame
    features: Features
    roots: Mapping[Node, str]

    def rows_at(self, nodes: Sequence[Node]) -> NodeRows:
        """Return the training rows of unsplit nodes. Every scan routes them from the root."""
        return NodeRows(self.blocks, self.features, self.roots, nodes)


@contextmanager
def training_set(
    df: DataFrame, features: Features, subsets: Sequence[str]
) -> Iterator[BlockTrainingSet]:
    """Cache the training data as blocks, with one tree per SQL condition in ``subsets``."""
    flag_columns = [f"_in_tree_{subsets.index(subset)}" for subset in subsets]
    packed_df = pack_blocks(
        filter_trainable_rows(df, features), features, dict(zip(flag_columns, subsets))
    )
    with cached_compactly(packed_df) as blocks_df:
        roots = [
            Node.from_counts(*counts)
            for counts in count_by_flag(blocks_df, flag_columns)
        ]
        yield BlockTrainingSet(blocks_df, features, dict(zip(roots, flag_columns)))


@dataclass(frozen=True)
class RowTrainingSet:
    """Row-based variant of ``BlockTrainingSet``.

    Used by split searches that may leave any number of histogram cells unresolved.
    """

    rows: DataFrame
    features: Features
    roots: Sequence[Node]

    @contextmanager
    def rows_at(self, nodes: Sequence[Node]) -> Iterator[DataFrame]:
        """Yield the training rows of unsplit nodes, with the index in ``nodes`` as ``node_id``.

        Rows are routed from the root, so the query plan does not grow with each level. Routing
        runs once for all scans in the ``with`` block, because each row is cached with its terminal
        IDs for all trees.
        """
        root_filters = {root: f"_in_tree_{i}" for i, root in enumerate(self.roots)}
        terminal_ids = {node: i for i, node in enumerate(nodes)}
        if terminal_ids.keys() <= root_filters.keys():
            yield route_by_expression(
                self.rows, root_filters, terminal_ids, self.features
            )
            return
        terminal_ids_expr = build_terminal_ids_expr(
            root_filters, terminal_ids, self.features
        )
        routed_df = project_once(
            self.rows, *self.features.columns, _stops=terminal_ids_expr
        )
        with cached(routed_df.filter("array_max(_stops) IS NOT NULL")) as matched_df:
            yield explode_terminal_ids(matched_df)

    def grid_at(self, nodes: Sequence[Node]) -> int:
        """Choose the initial histogram grid for an exact search over these nodes' features."""
        return choose_grid([node.n for node in nodes for _ in self.features.numeric])


@contextmanager
def routed_set(
    df: DataFrame, features: Features, subsets: Sequence[str]
) -> Iterator[RowTrainingSet]:
    """Cache the training data as rows, with one tree per SQL condition in ``subsets``."""
    flag_exprs = {f"_in_tree_{i}": subset for i, subset in enumerate(subsets)}
    numeric_casts = {name: f"double({name})" for name in features.numeric}
    trainable_df = filter_trainable_rows(df, features)
    projected_df = project(
        trainable_df,
        *features.categorical,
        features.label,
        **numeric_casts,
        **flag_exprs,
    )
    count_exprs = {
        f: f"array(count_if({f}), count_if({f} AND {features.label} = 1))"
        for f in flag_exprs
    }
    with cached(repartition_if_small(projected_df)) as cached_df:
        roots = [
            Node.from_counts(*counts)
            for counts in aggregate(cached_df, (), **count_exprs).first()
        ]
        yield RowTrainingSet(cached_df, features, roots)
