"""Adaptive histograms that refine only the relevant cells, without sorting the data.

Quantile cuts, best thresholds and ROC AUC all depend on the order of a column's values, and a
window over that order would put a whole group into one task. Instead, values are binned on a
coarse grid. The counts identify the few cells (bins) that can affect the result, and only those
are split and recounted, until each holds a single value or no longer needs refinement.

Every pass is a scan with map-side aggregation, so skew adds no cost, even if one value makes up a
third of the table. Windows run only over cells, whose number per group depends on the grid and
``CELL_BUDGET``, not on the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from txnlens.functions.values import quoted, round_to_bits
from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    null_safe_join,
    over_clause,
    project,
    running_sum,
    union_all,
)
from txnlens.session import checkpoint

# Approximate limit on the number of cells added per group in each pass.
CELL_BUDGET = 200_000

# Grid resolution is the number of significant bits retained: 6 bits give 32 cells per power of
# two. A fine grid needs fewer passes; a coarse grid works better with many groups.
COARSE_GRID = 6
FINE_GRID = 10
EXACT_GRID = 53

# In approximate mode, a cell that needs refinement is always split into this many parts.
_APPROXIMATE_PARTS = 4096
_MAX_APPROXIMATE_GRID = 14

# Up to this total value count, shuffling all values is cheaper than a second pass.
_FEW_VALUES = 2_000_000

# Parts per cell in the first refinement pass, low enough for effective map-side aggregation.
_FIRST_PARTS = 16

# Above this many cells per power of two across all groups, map-side aggregation is ineffective.
_MAX_CELLS_PER_DOUBLING = 30_000

_COUNTS = {
    "low": "min(value)",
    "high": "max(value)",
    "n": "count(*)",
    "frauds": "count_if(is_fraud)",
}
_NEEDS_REFINEMENT = "(low < high AND undecided IS TRUE)"
_POSITION_COLUMNS = (
    "rows_below",
    "frauds_below",
    "total_rows",
    "total_frauds",
    "next_low",
)


class CellCounter(Protocol):
    """Runs histogram passes, each returning cells as (group, cell_key, low, high, n, frauds)."""

    def on_grid(self, grid: int) -> DataFrame:
        """Bin all values on ``grid`` and return the counts per cell."""

    def within(self, cells_to_split: DataFrame) -> tuple[DataFrame | None, bool]:
        """Split each cell into ``parts`` child cells and count their values.

        Returns the child cells in the ``with_parent_positions`` schema (None if there is nothing
        to split), and whether every child cell holds a single value.
        """


class _RowCounter:
    """A ``CellCounter`` for a DataFrame with one row per value."""

    def __init__(self, values: DataFrame, by: Sequence[str]) -> None:
        self._placed = values
        self._by = by

    def on_grid(self, grid: int) -> DataFrame:
        cell = "value" if grid == EXACT_GRID else round_to_bits("value", grid)
        self._placed = project(self._placed, *self._by, "value", "is_fraud", cell=cell)
        return _count_cells(self._placed)

    def within(self, cells_to_split: DataFrame) -> tuple[DataFrame | None, bool]:
        count, is_final = aggregate(
            cells_to_split, (), n="count(*)", exact="every(parts = 0)"
        ).first()
        if count == 0:
            return None, True
        self._placed = _split_cells(
            self._placed, broadcast_if_small(cells_to_split, count), self._by
        )
        return _count_cells(self._placed), is_final


def build_adaptive_histogram(
    values: DataFrame | CellCounter,
    by: Sequence[str],
    undecided: str | Callable[[DataFrame], DataFrame],
    grid: int = FINE_GRID,
    relative_error: float = 0.0,
    first_parts: int | None = None,
) -> DataFrame:
    """Bin each group's values into disjoint cells, splitting them until none needs refinement.

    ``values`` has the ``by`` columns, a finite double ``value`` and a boolean ``is_fraud``. It is
    scanned once per pass and must be deterministic. For data stored in another format, pass a
    ``CellCounter`` instead.

    Returns one row per cell: its ``low`` and ``high`` values, its ``n`` and ``frauds`` counts, the
    next cell's minimum ``next_low``, and the group's ``rows_below``, ``frauds_below``,
    ``total_rows`` and ``total_frauds``. ``undecided`` selects the cells to refine. It is either a
    SQL predicate on a cell, or a function that receives all unresolved cells, so that it can
    compare them, and adds a boolean ``undecided`` column.

    In exact mode, ``grid`` and the group sizes only affect performance. If the caller leaves cells
    holding up to ``relative_error`` of the rows unsplit, cell boundaries affect its result. They
    are then derived from that tolerance alone, and do not change if the dataset is replicated.
    ``first_parts`` sets the number of parts per cell for the first refinement pass in exact mode.
    """
    if not 0 <= relative_error < 1:
        raise ValueError(f"relative_error must be from 0 up to 1, got {relative_error}")
    if relative_error:
        grid = min(
            max(math.floor(-math.log2(relative_error)), 2), _MAX_APPROXIMATE_GRID
        )
    parts = str(_APPROXIMATE_PARTS) if relative_error else _parts_within_budget(by)
    counter = _RowCounter(values, by) if isinstance(values, DataFrame) else values
    cells = _with_positions_in_group(counter.on_grid(grid), by)
    columns = (*by, *_COUNTS, *_POSITION_COLUMNS)
    resolved = []
    is_final = grid == EXACT_GRID
    while not is_final:
        is_coarse = first_parts and not resolved and not relative_error
        split_plan = _plan_cell_splits(
            cells, by, undecided, str(first_parts) if is_coarse else parts
        )
        cells = checkpoint(split_plan)
        child_cells, is_final = counter.within(cells.filter("parts IS NOT NULL"))
        if child_cells is None:
            break
        resolved.append(cells.filter("NOT undecided"))
        single_value_cells = project(cells.filter("undecided AND low = high"), *columns)
        cells = union_all(
            [_with_positions_in_parent(child_cells, by), single_value_cells]
        )
    result = union_all([project(df, *columns) for df in (*resolved, cells)])
    # Repartition by group once so downstream windows and aggregations share a single shuffle.
    return result.repartition(*by) if by and resolved else result


def choose_grid(group_sizes: Sequence[int]) -> int:
    """Choose the cheapest grid for an exact result, given the group sizes.

    A finer grid produces more cells in the first pass and leaves fewer values for the second. The
    two costs balance at about the square root of the group size.
    """
    num_groups = len(group_sizes)
    num_values = sum(group_sizes)
    if num_values <= _FEW_VALUES and max(group_sizes) <= CELL_BUDGET:
        return EXACT_GRID
    cells_per_doubling = min(
        math.sqrt(num_values / num_groups) / 6, _MAX_CELLS_PER_DOUBLING / num_groups
    )
    return max(1 + round(math.log2(cells_per_doubling)), 2)


def choose_first_parts(group_sizes: Sequence[int]) -> int | None:
    """Choose the number of parts per cell for the first refinement pass, or None for the default.

    Many groups force a coarse grid, whose unresolved cells may hold too many values to shuffle.
    """
    is_coarse = choose_grid(group_sizes) <= COARSE_GRID
    return (
        _FIRST_PARTS
        if is_coarse and sum(group_sizes) > _FIRST_PARTS * _FEW_VALUES
        else None
    )


def assign_grid_cells(values: np.ndarray, grid: int) -> np.ndarray:
    """Bin ascending values locally within a task, matching ``round_to_bits`` bit for bit."""
    if grid == EXACT_GRID:
        return values
    if max(-values[0], values[-1]) >= 1e290:
        scale = np.where(np.abs(values) < 1e290, 1.0, 2.0**64)
        with np.errstate(over="ignore"):
            return assign_grid_cells(values / scale, grid) * scale
    product = values * (2.0 ** (53 - grid) + 1)
    return np.subtract(product, product - values, out=product)


def count_sorted(
    values: np.ndarray, fraud_values: np.ndarray, cells: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Aggregate ascending values within a task, by runs of equal keys in all ``cells`` columns."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in cells.values()]
    )
    bounds = np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(values)]))
    low = values[bounds[:-1]]
    fraud_cells = np.searchsorted(low, np.sort(fraud_values), "right") - 1
    return {
        **{name: column[bounds[:-1]] for name, column in cells.items()},
        "low": low,
        "high": values[bounds[1:] - 1],
        "n": np.diff(bounds),
        "frauds": np.bincount(fraud_cells, minlength=len(low)),
    }


def with_parent_positions(
    cells: DataFrame, parent_cells: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the parent cell's position columns, joining on ``by`` and ``parent_rows_below``."""
    parents = project(
        parent_cells, *by, **{f"parent_{name}": name for name in _POSITION_COLUMNS}
    )
    return null_safe_join(cells, parents, [*by, "parent_rows_below"])


def _cell_columns(binned: DataFrame) -> list[str]:
    return [name for name in binned.columns if name not in ("value", "is_fraud")]


def _cell_key(binned: DataFrame) -> str:
    return f"xxhash64({', '.join(map(quoted, _cell_columns(binned)))})"


def _count_cells(binned: DataFrame) -> DataFrame:
    return aggregate(
        binned, _cell_columns(binned), cell_key=_cell_key(binned), **_COUNTS
    )


def _with_positions_in_group(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    # Use the same ordering as the running sums so the totals share their window operator.
    full_window = over_clause(
        by, "low ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return project(
        cells,
        "*",
        rows_below=f"{running_sum('n', by, 'low')} - n",
        frauds_below=f"{running_sum('frauds', by, 'low')} - frauds",
        total_rows=f"sum(n) {full_window}",
        total_frauds=f"sum(frauds) {full_window}",
        next_low=f"lead(low) {over_clause(by, 'low')}",
    )


def _with_positions_in_parent(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    parent_keys = [*by, "parent_rows_below"]
    return project(
        cells,
        "*",
        rows_below=f"parent_rows_below + {running_sum('n', parent_keys, 'low')} - n",
        frauds_below=f"parent_frauds_below + {running_sum('frauds', parent_keys, 'low')} - frauds",
        total_rows="parent_total_rows",
        total_frauds="parent_total_frauds",
        next_low=f"coalesce(lead(low) {over_clause(parent_keys, 'low')}, parent_next_low)",
    )


def _parts_within_budget(by: Sequence[str]) -> str:
    """Build SQL that divides ``CELL_BUDGET`` evenly among a group's cells to split.

    Evaluates to 0 (one cell per distinct value) if all their rows fit within the budget.
    """
    return f"""if(sum(if({_NEEDS_REFINEMENT}, n, 0)) {over_clause(by)} <= {CELL_BUDGET}, 0,
        greatest(2, {CELL_BUDGET} / count_if({_NEEDS_REFINEMENT}) {over_clause(by)}))"""


def _plan_cell_splits(
    cells: DataFrame,
    by: Sequence[str],
    undecided: str | Callable[[DataFrame], DataFrame],
    parts: str,
) -> DataFrame:
    """Add each cell's split count ``parts``: null for no split, 0 for one per distinct value."""
    flagged = (
        undecided(cells)
        if callable(undecided)
        else project(cells, "*", undecided=undecided)
    )
    columns = (*by, *_COUNTS, *_POSITION_COLUMNS, "cell_key")
    parts = f"if({_NEEDS_REFINEMENT}, {parts}, NULL)"
    return project(flagged, *columns, undecided="undecided IS TRUE", parts=parts)


def _split_cells(
    binned: DataFrame, cells_to_split: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter to the values in ``cells_to_split`` and assign each to an equal-width child cell.

    Most values have no match, and Spark rejects them several times faster with a single long join
    key than with a composite one. So the join uses a hash, then filters out hash collisions.
    """
    group_aliases = {f"parent_{name}": name for name in by}
    position_aliases = {f"parent_{name}": name for name in _POSITION_COLUMNS}
    parents = project(
        cells_to_split,
        "cell_key",
        "low",
        "high",
        "parts",
        **group_aliases,
        **position_aliases,
    )
    keyed = project(binned, *by, "value", "is_fraud", cell_key=_cell_key(binned))
    same_group = (f"{quoted(a)} <=> {quoted(b)}" for a, b in group_aliases.items())
    conditions = ["value BETWEEN low AND high", *same_group]
    return project(
        keyed.join(parents, "cell_key").filter(f"({' AND '.join(conditions)}) IS TRUE"),
        *by,
        "value",
        "is_fraud",
        *position_aliases,
        cell="if(parts = 0, value, floor((value - low) / (high - low) * parts))",
    )
