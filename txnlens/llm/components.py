"""Connected components of an edge table, computed by star contraction."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.llm.arrays import label_components
from txnlens.llm.tasks import Batches, Columns, map_partitions, numbers
from txnlens.operators.frames import aggregate, project
from txnlens.operators.skew import broadcast_or_salted_join
from txnlens.sources.scratch import ScratchSpace

EDGES_SCHEMA = "doc_id bigint, other_id bigint"

_STARS_SCHEMA = "doc_id bigint, centre bigint"


def connected_components(
    links: DataFrame,
    scratch: ScratchSpace,
    links_at_once: int = 500_000,
    level: int = 0,
) -> DataFrame:
    """Label each vertex with its ``component_id``, the smallest id in its connected component.

    ``links`` holds (``doc_id``, ``other_id``) edges. Each task contracts its edges, in batches of
    ``links_at_once``, into stars centred on the smallest ids. A vertex in several stars produces
    edges between their centres. This much smaller graph is contracted recursively until the
    remaining edges fit in one batch.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        return map(_contract_to_stars, _rebatch_to_tables(batches, links_at_once))

    num_partitions = ceil(links.count() / links_at_once)
    if num_partitions <= 1:
        stars = map_partitions(links.repartition(1), contract_partition, _STARS_SCHEMA)
        return scratch.store(stars.toDF("doc_id", "component_id"))
    partitioned = (
        _partition_by_random_endpoint(links, num_partitions, level) if level else links
    )
    stars = map_partitions(partitioned, contract_partition, _STARS_SCHEMA)
    stars = scratch.store(aggregate(stars, ["doc_id"], centres="collect_set(centre)"))
    labels = project(stars, "doc_id", centre="array_min(centres)")
    centre_edges = project(
        stars, doc_id="array_min(centres)", other_id="explode(centres)"
    )
    centre_edges = centre_edges.filter("doc_id != other_id")
    merged = connected_components(centre_edges, scratch, links_at_once, level + 1)
    merged = merged.toDF("centre", "merged")
    labels = broadcast_or_salted_join(
        labels, merged, merged.count(), ["centre"], "doc_id", "left"
    )
    return scratch.store(
        project(labels, "doc_id", component_id="coalesce(merged, centre)")
    )


def _partition_by_random_endpoint(
    links: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Range-partition and sort edges by a random endpoint. A hot vertex may span partitions."""
    hub_expr = (
        f"if(xxhash64(doc_id, {seed}) < xxhash64(other_id, {seed}), doc_id, other_id)"
    )
    sort_keys = ("hub", "doc_id", "other_id")
    partitioned = project(links, "*", hub=hub_expr).repartitionByRange(
        num_partitions, *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("hub")


def _rebatch_to_tables(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows > max_rows:
            yield buffer.slice(0, max_rows)
            buffer = buffer.slice(max_rows)
    if buffer is not None:
        yield buffer


def _contract_to_stars(links: pa.Table) -> Columns:
    endpoints = np.concatenate((numbers(links, "doc_id"), numbers(links, "other_id")))
    ids, indices = np.unique(endpoints, return_inverse=True)
    return {
        "doc_id": ids,
        "centre": ids[label_components(len(ids), *np.split(indices, 2))],
    }
