"""In-memory decision tree nodes and conversion to and from the stored node table."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import collect_if_small, create_local_df, project
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import SCHEMAS

# Node tables with more rows than this are never loaded into a single process.
MAX_LOCAL_NODES = 100_000

# Trained trees are stored with the ``tree_nodes`` schema, followed by training metadata columns.
NODE_SCHEMA = (
    f"{SCHEMAS['tree_nodes']}, name string, parent_name string, depth int, n bigint, "
    "frauds bigint, gain double, threshold double, stop_reason string"
)
_STORED_COLUMNS = tuple(
    column.split()[0] for column in SCHEMAS["tree_nodes"].split(", ")
)


class RangeColumns(Enum):
    """The pair of columns that bound the numeric values routed to a child node."""

    # Half-open, with null meaning unbounded, so every finite value matches a branch.
    GAPLESS = ("lower_bound", "upper_bound")
    # The closed range seen in training, empty if a bound is null. Other values match no branch.
    OBSERVED = ("observed_min", "observed_max")


@dataclass(eq=False)
class Node:
    """A decision tree node, including the split condition on its incoming branch."""

    prediction: int
    probability: float
    node_id: int | None = None
    model: str | None = None
    split_feature: str | None = None
    category: str | None = None
    observed_min: float | None = None
    observed_max: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    name: str = "r"
    depth: int = 0
    n: int | None = None
    frauds: int | None = None
    gain: float | None = None
    threshold: float | None = None
    stop_reason: str | None = None
    parent: Node | None = field(default=None, repr=False)
    children: list[Node] = field(default_factory=list, repr=False)

    @classmethod
    def from_counts(cls, n: int, frauds: int, **attributes: object) -> Node:
        """Create a node that predicts the majority class, or 0 on a tie or with no rows."""
        return cls(
            int(2 * frauds > n),
            frauds / n if n else 0.0,
            n=n,
            frauds=frauds,
            **attributes,
        )

    @property
    def is_pure(self) -> bool:
        return self.frauds in (0, self.n)

    def add_child(self, child: Node, suffix: str) -> None:
        """Attach a new child, naming it by appending ``suffix`` to this node's name."""
        child.parent, child.depth, child.name = self, self.depth + 1, self.name + suffix
        self.children.append(child)

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in breadth-first order."""
        queue = deque([self])
        while queue:
            node = queue.popleft()
            yield node
            queue.extend(node.children)

    def path(self) -> list[Node]:
        """Return the nodes on the path from the root to this node."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes[::-1]

    def interval(self, ranges: RangeColumns) -> tuple[float, float]:
        """Return the open interval containing exactly the finite values routed to this node."""
        low, high = (getattr(self, column) for column in ranges.value)
        if ranges is RangeColumns.GAPLESS:
            low = -math.inf if low is None else low
            high = math.inf if high is None else high
        elif high is not None:
            high = math.nextafter(high, math.inf)
        if low is None or high is None or not low < high:
            return 0.0, 0.0
        return math.nextafter(low, -math.inf), high


def assign_node_ids(trees: Mapping[str, Node]) -> list[Node]:
    """Assign each node its model name and an ID unique across all trees, and return the nodes."""
    nodes = []
    for model, root in trees.items():
        for node in root.walk():
            node.model, node.node_id = model, len(nodes) + 1
            nodes.append(node)
    return nodes


def build_node_table(spark: SparkSession, trees: Mapping[str, Node]) -> DataFrame:
    """Flatten trained trees to one row per node for storage, scoring and structure reports."""
    rows = [
        {
            **vars(node),
            "parent_id": node.parent and node.parent.node_id,
            "parent_name": node.parent and node.parent.name,
        }
        for node in assign_node_ids(trees)
    ]
    return create_local_df(spark, rows, NODE_SCHEMA)


def publish_trees(
    table: PublishedTable, trees: Mapping[str, Node], version: int | None = None
) -> DataFrame:
    """Publish the trees' node table as a single file and return it as read back from storage."""
    return table.publish(build_node_table(table.spark, trees).coalesce(1), version)


def fits_in_memory(node_count: int) -> bool:
    return node_count <= MAX_LOCAL_NODES


def load_roots(nodes_df: DataFrame) -> list[Node] | None:
    """Load a node table and return its roots, or None if it is too large for a single process.

    Roots and children are ordered by ID. Orphaned subtrees and nodes in a cycle are unreachable
    from any root and are dropped.
    """
    rows = collect_if_small(project(nodes_df, *_STORED_COLUMNS), MAX_LOCAL_NODES)
    if rows is None:
        return None
    parent_ids = {row["node_id"]: row.pop("parent_id") for row in rows}
    nodes_by_id = {row["node_id"]: Node(**row) for row in rows}
    roots = []
    for node_id, node in sorted(nodes_by_id.items()):
        node.parent = nodes_by_id.get(parent_ids[node_id])
        if node.parent:
            node.parent.children.append(node)
        elif parent_ids[node_id] is None:
            roots.append(node)
    for root in roots:
        for node in root.walk():
            node.depth = node.parent.depth + 1 if node.parent else 0
    return roots
