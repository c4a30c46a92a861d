"""Columnar block storage and per-task histogram aggregation for cached training rows.

A row belongs to one node of every tree and has a value for every feature. Exploding these
combinations into rows would multiply the table size in each scan. Instead, each task aggregates a
few blocks at a time, column by column, and Spark merges the partial counts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    project,
    repartition_if_small,
)
from txnlens.operators.histogram import (
    count_sorted,
    assign_grid_cells,
    with_parent_positions,
)
from txnlens.schema import Features
from txnlens.session import ship_package
from txnlens.trees.nodes import Node

# Approximate number of rows a task holds in memory at a time, regardless of partition size.
ROW_BATCH_SIZE = 2**19

# Each category is a single-cell histogram, so it is aggregated along with the numeric features.
# Its key is "=" followed by its value. Null categories and numeric features use "" instead,
# because null keys increase the memory usage of aggregations.
GROUP_COLUMNS = ("node_id", "position", "category_key")
CATEGORY_FROM_KEY_EXPR = "substr(nullif(category_key, ''), 2)"

_CELLS_SCHEMA = (
    "node_id long, position int, category_key string, n long, frauds long, "
    "parent_rows_below long, cell double, low double, high double"
)
_COUNT_AGGREGATIONS = {"n": "sum(n)", "frauds": "sum(frauds)"}

# A column name and the exact value or half-open range that a row must match.
_BranchCondition = tuple[str, Any]
_Columns = Mapping[str, Any]
_CountBatches = Iterator[_Columns]


def pack_blocks(
    rows: DataFrame, features: Features, flags: Mapping[str, str]
) -> DataFrame:
    """Serialize the features and label of trainable rows into Arrow blocks.

    Each named SQL predicate in ``flags`` becomes a boolean column in the block. An output row holds
    one ``block`` and its row and fraud counts for each flag.
    """
    ship_package(rows.sparkSession)
    projected_df = project(
        rows,
        **{name: f"string({name})" for name in features.categorical},
        **{name: f"double({name})" for name in features.numeric},
        **{flag: f"({condition}) IS TRUE" for flag, condition in flags.items()},
        _is_fraud=f"{features.label} = 1",
    )
    count_fields = (
        f"{flag}_{count} long" for flag in flags for count in _COUNT_AGGREGATIONS
    )
    ddl = ", ".join(["block binary", *count_fields])
    return repartition_if_small(projected_df).mapInArrow(
        partial(_pack_batches, list(flags)), ddl
    )


def count_by_flag(blocks: DataFrame, flags: Sequence[str]) -> list[tuple[int, int]]:
    """Return the row count and fraud count for each flag."""
    names = [f"{flag}_{count}" for flag in flags for count in _COUNT_AGGREGATIONS]
    totals = project(
        blocks, **{name: f"coalesce(sum({name}), 0)" for name in names}
    ).first()
    return [(totals[f"{flag}_n"], totals[f"{flag}_frauds"]) for flag in flags]


class NodeRows:
    """A histogram ``CellCounter`` over the rows of unsplit nodes.

    Only features not yet used on a node's path are counted. ``flags`` maps each root to the boolean
    column that selects its rows. A node's index in ``nodes`` is its ``node_id``, and a feature's
    index is its ``position``.
    """

    def __init__(
        self,
        blocks: DataFrame,
        features: Features,
        flags: Mapping[Node, str],
        nodes: Sequence[Node],
    ) -> None:
        self._blocks = blocks
        self._features = features
        self._paths = [
            [
                (flags[root], True),
                *(_get_branch_condition(step, features) for step in steps),
            ]
            for root, *steps in map(Node.path, nodes)
        ]

    def on_grid(self, grid: int) -> DataFrame:
        return self._cells(
            partial(_count_features, self._unused(self._features.names), grid)
        )

    def within(self, unresolved_cells: DataFrame) -> tuple[DataFrame | None, bool]:
        """Subdivide unresolved cells and return the new cells and whether all are exact.

        Each unresolved cell contains a cut point, so the number collected to the driver is bounded
        by the trees rather than by the row count.
        """
        cell_columns = ("node_id", "position", "rows_below", "low", "high", "parts")
        parent_cells = project(unresolved_cells, *cell_columns).collect()
        if not parent_cells:
            return None, True
        ranges = defaultdict(list)
        for cell in sorted(parent_cells):
            ranges[cell[:2]].append(cell[2:])
        cells = self._cells(
            partial(_count_within_ranges, self._features.names, dict(ranges))
        )
        refined_cells = with_parent_positions(
            cells,
            broadcast_if_small(unresolved_cells, len(parent_cells)),
            GROUP_COLUMNS,
        )
        return refined_cells, all(cell.parts == 0 for cell in parent_cells)

    def _unused(self, names: Sequence[str]) -> list[dict[int, str]]:
        return [
            {
                position: name
                for position, name in enumerate(names)
                if name not in dict(path)
            }
            for path in self._paths
        ]

    def _cells(self, count: Callable[..., _CountBatches]) -> DataFrame:
        cells = _scan(self._blocks, self._paths, count, _CELLS_SCHEMA)
        keys = [*GROUP_COLUMNS, "parent_rows_below", "cell"]
        cell_key = f"xxhash64({', '.join(keys)})"
        return aggregate(
            cells,
            keys,
            cell_key=cell_key,
            low="min(low)",
            high="max(high)",
            **_COUNT_AGGREGATIONS,
        )


def _get_branch_condition(node: Node, features: Features) -> _BranchCondition:
    column = node.parent.split_feature
    low = node.lower_bound
    high = node.upper_bound
    if column in features.categorical:
        return column, node.category
    return column, (
        -math.inf if low is None else low,
        math.inf if high is None else high,
    )


def _scan(
    blocks: DataFrame,
    paths: Sequence[Sequence[_BranchCondition]],
    count: Callable[..., _CountBatches],
    ddl: str,
) -> DataFrame:
    """Return per-task counts. ``count`` receives a chunk, a path index and matching row indices."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _unpack_blocks(batches):
            count_batches = []
            for node_id, rows in chunk.route(
                dict(enumerate(paths)), np.arange(chunk.size)
            ):
                for columns in count(chunk, node_id, rows):
                    num_cells = len(columns["n"])
                    group_keys = {
                        "node_id": np.full(num_cells, node_id),
                        "position": np.full(num_cells, columns["position"]),
                        "category_key": columns.get(
                            "category_key", pa.repeat("", num_cells)
                        ),
                    }
                    count_batches.append(
                        pa.RecordBatch.from_pydict({**columns, **group_keys}, schema)
                    )
            if count_batches:
                yield pa.concat_batches(count_batches)

    return blocks.mapInArrow(count_partition, ddl)


def _pack_batches(
    flags: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            c if pa.types.is_primitive(c.type) else c.dictionary_encode() for c in batch
        ]
        encoded = pa.record_batch(columns, batch.schema.names)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema) as writer:
            writer.write_batch(encoded)
        packed = {"block": [sink.getvalue().to_pybytes()]}
        for flag in flags:
            packed[f"{flag}_n"] = [batch[flag].true_count]
            packed[f"{flag}_frauds"] = [
                pc.and_(batch[flag], batch["_is_fraud"]).true_count
            ]
        yield pa.record_batch(packed)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator["_Chunk"]:
    tables, num_rows = [], 0
    for block in (block for batch in batches for block in batch["block"]):
        tables.append(pa.ipc.open_stream(block.as_buffer()).read_all())
        num_rows += tables[-1].num_rows
        if num_rows >= ROW_BATCH_SIZE:
            yield _Chunk(pa.concat_tables(tables))
            tables, num_rows = [], 0
    if num_rows:
        yield _Chunk(pa.concat_tables(tables))


class _Chunk:
    """A batch of rows stored as one NumPy array per column.

    Categorical values are dictionary-encoded as indices into ``categories``, with null last.
    """

    def __init__(self, table: pa.Table) -> None:
        self.size = table.num_rows
        self.columns = {}
        self.categories = {}
        for name in table.column_names:
            column = table[name].combine_chunks()
            if pa.types.is_dictionary(column.type):
                dictionary = column.dictionary
                self.categories[name] = pa.concat_arrays(
                    [dictionary, pa.nulls(1, dictionary.type)]
                )
                column = column.indices.fill_null(len(dictionary))
            self.columns[name] = column.to_numpy(zero_copy_only=False)

    def frauds_among(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.columns["_is_fraud"][rows]]

    def route(
        self, paths: Mapping[int, Sequence[_BranchCondition]], rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each path's node ID and the ``rows`` that satisfy all of its conditions.

        Paths with no matching rows are skipped. Shared path prefixes are evaluated only once.
        """
        branches_by_column = defaultdict(lambda: defaultdict(dict))
        for node_id, path in paths.items():
            if path:
                (column, criterion), *subpath = path
                branches_by_column[column][criterion][node_id] = subpath
            else:
                yield node_id, rows
        for column, branches in branches_by_column.items():
            values = self.columns[column][rows]
            for criterion, subpaths in branches.items():
                if len(
                    matches := np.flatnonzero(self._passes(column, values, criterion))
                ):
                    yield from self.route(subpaths, rows[matches])

    def _passes(self, column: str, values: np.ndarray, criterion: Any) -> np.ndarray:
        if isinstance(criterion, tuple):
            return (values >= criterion[0]) & (values < criterion[1])
        if (dictionary := self.categories.get(column)) is not None:
            criterion = (
                len(dictionary) - 1
                if criterion is None
                else pc.index(dictionary, criterion).as_py()
            )
        return values == criterion


def _count_features(
    unused: Sequence[Mapping[int, str]],
    grid: int,
    chunk: _Chunk,
    node_id: int,
    rows: np.ndarray,
) -> _CountBatches:
    fraud_rows = chunk.frauds_among(rows)
    for position, name in unused[node_id].items():
        column = chunk.columns[name]
        if name in chunk.categories:
            cells = _count_categories(
                column[rows], column[fraud_rows], chunk.categories[name]
            )
        else:
            cells = _count_on_grid(np.sort(column[rows]), column[fraud_rows], grid)
        yield {"position": position, **cells}


def _count_categories(
    values: np.ndarray, fraud_values: np.ndarray, known: pa.Array
) -> _Columns:
    """Return one cell per ``known`` category in ``values``, treating null as its own category."""
    row_counts = np.bincount(values)
    fraud_counts = np.bincount(fraud_values, minlength=len(row_counts))
    observed = np.flatnonzero(row_counts)
    cells = dict.fromkeys(
        ("parent_rows_below", "cell", "low", "high"), np.zeros_like(observed)
    )
    keys = pc.binary_join_element_wise(
        "=", known.take(observed).cast(pa.string()), ""
    ).fill_null("")
    return {
        "category_key": keys,
        "n": row_counts[observed],
        "frauds": fraud_counts[observed],
        **cells,
    }


def _count_on_grid(
    ascending: np.ndarray, fraud_values: np.ndarray, grid: int
) -> _Columns:
    parent_offsets = np.zeros(len(ascending), np.int8)
    cells = {
        "parent_rows_below": parent_offsets,
        "cell": assign_grid_cells(ascending, grid),
    }
    return count_sorted(ascending, fraud_values, cells)


def _count_within_ranges(
    names: Sequence[str],
    ranges: Mapping[tuple[int, int], Sequence[tuple]],
    chunk: _Chunk,
    node_id: int,
    rows: np.ndarray,
) -> _CountBatches:
    fraud_rows = chunk.frauds_among(rows)
    for position, name in enumerate(names):
        if (node_id, position) in ranges:
            rows_below, low, high, parts = map(
                np.array, zip(*ranges[node_id, position])
            )
            values, range_idx = _filter_to_ranges(chunk.columns[name][rows], low, high)
            fraud_values, _ = _filter_to_ranges(
                chunk.columns[name][fraud_rows], low, high
            )
            subcell = np.floor(
                (values - low[range_idx]) / (high - low)[range_idx] * parts[range_idx]
            )
            cells = {
                "parent_rows_below": rows_below[range_idx],
                "cell": np.where(parts[range_idx] == 0, values, subcell),
            }
            if len(values):
                yield {
                    "position": position,
                    **count_sorted(values, fraud_values, cells),
                }


def _filter_to_ranges(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted values within the closed, ascending ranges and each value's range index."""
    values = np.sort(values)
    starts = np.searchsorted(values, low)
    stops = np.searchsorted(values, high, "right")
    filtered = np.concatenate(
        [values[start:stop] for start, stop in zip(starts, stops)]
    )
    return filtered, np.repeat(np.arange(len(low)), stops - starts)
