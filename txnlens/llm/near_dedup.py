"""Near-duplicate detection using a Chosen Path similarity join, verified on full shingle sets.

Documents with identical shingle sets are first collapsed to one representative. The representatives
traverse the ``chosen_path`` trees together, a few levels per shuffle. After each step:

1. Nodes with largely the same members, across all trees, are pooled so they are compared only once.
2. A small pool is a leaf: its sketches are compared pairwise and candidates verified on full sets.
3. A large pool is randomly split into leaves that each include its most central member. This
   connects a large near-duplicate cluster at linear cost. A pool that forms one component is done.
4. In any other pool, members outside the largest component are compared blockwise with all members,
   if that costs no more than branching or the maximum depth is reached. Otherwise the pool's
   nodes branch further.

No step emits all pairs of a group, and leaves and candidate bundles are bounded in size. The id
tables shrink quickly, so each is counted and, if small enough, broadcast instead of shuffled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from txnlens.llm import chosen_path
from txnlens.llm.chosen_path import LEVELS_PER_STEP, SimilarityConfig
from txnlens.llm.components import EDGES_SCHEMA, connected_components
from txnlens.llm.corpus import (
    semi_join_documents,
    anti_join_documents,
    select_texts,
    deduplicate_by_doc_id,
)
from txnlens.llm.tasks import map_batches, map_groups, map_texts
from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    fits_broadcast,
    project,
    repartition_if_small,
    union_all,
)
from txnlens.operators.skew import HotKeys, broadcast_or_salted_join, salted_join
from txnlens.sources.scratch import ScratchSpace, store

_SKETCHES_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint binary, sketch binary"

# Each traversal step roughly doubles the number of paths and shuffles each at least twice.
_ROWS_PER_PATH = 4
# Even with few documents, a step's dozen shuffles cost more than comparing this many leaves.
_LEAVES_PER_STEP = 256


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of pairs that meet the ``similarity`` threshold.

    Words are split on ASCII whitespace, with A to Z lowercased. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``,
    which is true for the document with that id.

    A text shorter than one shingle has a single shingle of all its words. A null, empty or blank
    text has no shingles and matches nothing. Long texts are not truncated, and the threshold is
    inclusive. Rows are deduplicated by ``doc_id``, rows with a null id are dropped, and empty input
    returns no rows.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    sketch_fn = partial(chosen_path.sketch_texts, similarity)
    with ScratchSpace(docs.sparkSession, "near-dedup") as scratch:
        sketches = scratch.store(
            map_texts(repartition_if_small(texts), sketch_fn, _SKETCHES_SCHEMA)
        )
        exact_groups = scratch.store(
            _group_identical_shingle_sets(sketches.drop("sketch"), scratch)
        )
        representatives = exact_groups.filter("doc_id = twin_id AND n_shingles > 0")
        search = _ChosenPathSearch(sketches, texts, similarity, scratch)
        components = search.components(representatives).toDF("twin_id", "component")
        n_matched = components.count()
        labelled = broadcast_or_salted_join(
            exact_groups, components, n_matched, ["twin_id"], "doc_id", "left"
        )
        component_id = "coalesce(component, twin_id)"
        result = project(labelled, "doc_id", "n_shingles", component_id=component_id)
        return store(
            project(result, "*", kept="doc_id = component_id"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each ``near_duplicates`` cluster, with all its columns."""
    duplicates = near_duplicates(docs, similarity).filter("NOT kept")
    return anti_join_documents(deduplicate_by_doc_id(docs), duplicates)


def _group_identical_shingle_sets(
    fingerprints: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    non_empty = fingerprints.filter("n_shingles > 0")
    groups = aggregate(non_empty, ["fingerprint"], first_id="min(doc_id)", n="count(*)")
    first_ids = scratch.store(groups.filter("n > 1").drop("n"))
    joined = broadcast_or_salted_join(
        fingerprints, first_ids, first_ids.count(), ["fingerprint"], "doc_id", "left"
    )
    return project(joined, "doc_id", "n_shingles", twin_id="coalesce(first_id, doc_id)")


class _ChosenPathSearch:
    """A single traversal of the Chosen Path trees, with intermediate tables in ``scratch``."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        scratch: ScratchSpace,
    ) -> None:
        self._sketches = sketches.select("doc_id", "n_shingles", "sketch")
        self._texts = texts
        self._similarity = similarity
        self._scratch = scratch
        self._links: list[DataFrame] = []

    def components(self, ids: DataFrame) -> DataFrame:
        """Return the ``component_id`` of each document in ``ids`` that has at least one edge."""
        leaf_size = self._similarity.leaf_size
        max_depth = self._similarity.max_depth
        frontier = semi_join_documents(self._sketches, ids)
        for depth in range(LEVELS_PER_STEP, max_depth + 1, LEVELS_PER_STEP):
            paths = self._shared_nodes(frontier)
            members = self._pool_members(paths)
            self._narrow_to(members)
            self._compare(_assign_random_leaves(members, leaf_size))
            oversized = members.filter(f"size > {leaf_size}")
            if oversized.isEmpty():
                break
            disconnected = self._divided_pools(oversized)
            if disconnected.isEmpty():
                break
            self._narrow_to(disconnected)
            should_branch = (
                _branch_condition(disconnected, leaf_size)
                if depth < max_depth
                else "false"
            )
            self._compare(
                _assign_block_pair_leaves(
                    disconnected.filter(f"NOT ({should_branch})"), leaf_size
                )
            )
            branching = disconnected.filter(should_branch)
            if branching.isEmpty():
                break
            branching = broadcast_if_small(branching, branching.count())
            nodes = paths.join(branching, ["pool", "doc_id"], "left_semi").drop("pool")
            frontier = _join_documents(
                self._scratch.store(nodes), self._sketches, "node"
            )
        return connected_components(union_all(self._links), self._scratch)

    def _narrow_to(self, ids: DataFrame) -> None:
        """Filter sketches and texts to the few remaining ``ids`` so later joins shuffle less."""
        self._sketches = self._scratch.store(semi_join_documents(self._sketches, ids))
        self._texts = self._scratch.store(semi_join_documents(self._texts, ids))

    def _shared_nodes(self, frontier: DataFrame) -> DataFrame:
        """Descend one step and return (``pool``, ``node``, ``doc_id``) for multi-document nodes.

        A node's pool id is its most central member, the one with the most collisions across all
        trees. This groups the nodes of a near-duplicate cluster around its original document.
        """
        descend_fn = partial(chosen_path.descend, self._similarity)
        assignments = self._scratch.store(
            map_batches(frontier, descend_fn, "node bigint, doc_id bigint")
        )
        node_sizes = self._scratch.store(
            aggregate(assignments, ["node"], size="count(*)").filter("size > 1")
        )
        join_on_node = _make_node_joiner(node_sizes)
        collision_count = "sum(size) OVER (PARTITION BY doc_id)"
        collisions = project(
            join_on_node(assignments, node_sizes),
            "node",
            "doc_id",
            meetings=collision_count,
        )
        collisions = self._scratch.store(collisions)
        central_doc_id = "max(struct(meetings, xxhash64(doc_id), doc_id)).doc_id"
        pools = aggregate(collisions, ["node"], pool=central_doc_id)
        return join_on_node(collisions.drop("meetings"), pools)

    def _pool_members(self, paths: DataFrame) -> DataFrame:
        members = self._scratch.store(
            aggregate(paths, ["pool", "doc_id"], paths="count(*)")
        )
        return self._with_summary(
            members, aggregate(members, ["pool"], size="count(*)")
        )

    def _divided_pools(self, members: DataFrame) -> DataFrame:
        """Return the members of pools that still span several components, with component labels."""
        components = connected_components(union_all(self._links), self._scratch)
        joined = members.join(
            broadcast_if_small(components, components.count()), "doc_id", "left"
        )
        label = "coalesce(component_id, doc_id)"
        labelled = self._scratch.store(
            project(joined, "pool", "doc_id", "paths", label=label)
        )
        pool_stats = aggregate(
            aggregate(labelled, ["pool", "label"], n="count(*)", paths="sum(paths)"),
            ["pool"],
            paths="sum(paths)",
            size="sum(n)",
            outsiders="sum(n) - max(n)",
            majority="max(struct(n, label)).label",
        )
        return self._with_summary(
            labelled.drop("paths"), pool_stats.filter("outsiders > 0")
        )

    def _with_summary(self, members: DataFrame, pool_stats: DataFrame) -> DataFrame:
        max_pools = members.count()
        return self._scratch.store(
            broadcast_or_salted_join(members, pool_stats, max_pools, ["pool"], "doc_id")
        )

    def _compare(self, leaves: DataFrame) -> None:
        """Add the edges within each ``leaf``: find candidates by sketch and verify on full sets."""
        screen_fn = partial(chosen_path.screen_leaves, self._similarity)
        leaf_sketches = _join_documents(leaves, self._sketches, "leaf")
        candidates = map_groups(
            leaf_sketches, "leaf", ["doc_id"], screen_fn, "doc_ids array<bigint>"
        )
        members = project(
            candidates.distinct(), bundle="xxhash64(doc_ids)", doc_id="explode(doc_ids)"
        )
        texts = _join_documents(self._scratch.store(members), self._texts, "bundle")
        verify_fn = partial(chosen_path.confirm_bundles, self._similarity)
        edges = map_groups(texts, "bundle", ["doc_id"], verify_fn, EDGES_SCHEMA)
        self._links.append(self._scratch.store(edges))


def _make_node_joiner(
    node_sizes: DataFrame,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that joins paths to any table with one row per node in ``node_sizes``."""
    if fits_broadcast(node_sizes.count()):
        return lambda paths, table: paths.join(table.hint("broadcast"), "node")
    return partial(HotKeys(node_sizes, ["node"], "size").join, spread_by="doc_id")


def _join_documents(
    assignments: DataFrame, docs: DataFrame, spread_by: str
) -> DataFrame:
    """Join ``assignments`` to ``docs`` by id. Only the narrow assignments are ever broadcast."""
    if fits_broadcast(assignments.count()):
        return assignments.hint("broadcast").join(docs, "doc_id")
    return salted_join(assignments, docs, ["doc_id"], spread_by)


def _branch_condition(members: DataFrame, leaf_size: int) -> str:
    """Return the SQL predicate for pools to branch, or ``false`` if few leaves cover them all."""
    n_blocks = f"2 * outsiders / {leaf_size}"
    is_expensive = f"size * ({n_blocks}) > {_ROWS_PER_PATH} * paths"
    block_rows = (
        aggregate(members.filter(is_expensive), (), n=f"sum({n_blocks})").first().n or 0
    )
    return is_expensive if block_rows > _LEAVES_PER_STEP * leaf_size else "false"


def _assign_random_leaves(members: DataFrame, leaf_size: int) -> DataFrame:
    """Hash each pool into the fewest leaves that fit, replicating its central member to all."""
    max_bucket = f"(size - 1) DIV {leaf_size}"
    hash_bucket = f"array(pmod(xxhash64(doc_id, pool), {max_bucket} + 1))"
    bucketed = project(
        members,
        "*",
        hand=f"explode(if(doc_id = pool, sequence(0L, {max_bucket}), {hash_bucket}))",
    )
    return project(bucketed, "doc_id", label="doc_id", leaf="xxhash64(pool, hand)")


def _assign_block_pair_leaves(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build two-block leaves pairing members outside a pool's largest component with all others."""
    minority_blocks = f"ceil(2 * outsiders / {leaf_size})"
    majority_blocks = f"ceil(2 * (size - outsiders) / {leaf_size})"
    doc_hash = "xxhash64(doc_id)"
    partner_blocks = f"sequence(0L, if(label = majority, {minority_blocks}, {minority_blocks} + {majority_blocks}) - 1)"
    block_pairs = project(
        members,
        "*",
        block=f"if(label = majority, {minority_blocks} + pmod({doc_hash}, {majority_blocks}), pmod({doc_hash}, {minority_blocks}))",
        partner=f"explode({partner_blocks})",
    )
    leaf = "xxhash64(pool, least(block, partner), greatest(block, partner))"
    return project(block_pairs.filter("block != partner"), "doc_id", "label", leaf=leaf)
