"""Merge-on-read upserts on plain Parquet, with cost proportional to the affected partitions.

The table is partitioned by key range. Each range consists of a snapshot plus later deltas, and an
upsert reads and writes only the ranges that contain its keys. It writes a pre-image (``sign`` -1)
and a post-image (``sign`` +1) of each affected row, so aggregates can be maintained incrementally
from the changes alone. Periodically, an upsert also compacts a range by copying its unchanged rows
(``sign`` 0), which makes that write the range's new snapshot.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlens.operators.frames import (
    aggregate,
    cached,
    filter_by_keys,
    project,
    union_all,
)
from txnlens.sources.published import PublishedTable

KEYS_PER_RANGE = 2**22

# Range IDs wrap around at this value, which bounds the number of partitions.
MAX_RANGES = 2**14

# Compact a range into a new snapshot after this many upserts to keep reads cheap.
UPSERTS_PER_SNAPSHOT = 16

# Maps each range ID to its snapshot version followed by its delta versions.
Layout = Mapping[int, Sequence[int]]


class KeyedTable:
    """A persisted table with one row per value of an integer ``key``, such as a row number.

    ``merge`` must reduce its input to one row per key and be commutative, associative and
    idempotent, so that late data and replayed batches cannot corrupt the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._key = key
        self._merge = merge
        self._range = f"pmod({key} DIV {KEYS_PER_RANGE}, {MAX_RANGES})"
        self._writes = PublishedTable(spark, path)
        self._folder = cache(self._writes.folder)

    def version(self) -> int:
        """Return the latest version, which increases with every write, or -1 if there is none."""
        return self._writes.latest_version()

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. Keys must be unique."""
        if self.version() < 0:
            self._publish(project(df, "*", sign="0"), 0, layout={}, changes={})

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table by key."""
        version = self.version() + 1
        layout, changes = (self._layout(), self._changes()) if version else ({}, {})
        with cached(self._merge(df)) as incoming_df:
            row_counts = self._sizes(incoming_df)
            affected = {r: layout[r] for r in row_counts if r in layout}
            to_compact = {
                r: versions
                for r, versions in affected.items()
                if len(versions) >= UPSERTS_PER_SNAPSHOT
            }
            layout |= {
                r: [version] if r in to_compact else [*affected[r], version]
                for r in affected
            }
            changes |= {
                r: 0 if r in to_compact else changes.get(r, 0) + row_counts[r]
                for r in affected
            }
            if not affected:
                self._publish(
                    project(incoming_df, "*", sign="1"), version, layout, changes
                )
                return
            keys_df = project(incoming_df, self._key)
            key_count = sum(row_counts.values())
            key_filter = partial(
                filter_by_keys, keys=keys_df, key=self._key, most_keys=key_count
            )
            existing_df = self._current(affected, partial(key_filter, how="left_semi"))
            # Two consumers populate this cache concurrently. The shuffle lets them share one scan
            # and co-partitions existing rows with incoming rows, which avoids another shuffle.
            with cached(existing_df.repartition(self._key)) as preimage_df:
                postimage_df = self._merge(incoming_df.unionByName(preimage_df))
                output_dfs = [
                    project(postimage_df, "*", sign="1"),
                    project(preimage_df, "*", sign="-1"),
                ]
                if to_compact:
                    unchanged_df = self._current(
                        to_compact, partial(key_filter, how="left_anti")
                    )
                    output_dfs.append(project(unchanged_df, "*", sign="0"))
                self._publish(union_all(output_dfs), version, layout, changes)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._layout())

    def changes_after(self, version: int) -> DataFrame:
        """Return the signed pre-images and post-images of all upserts after ``version``."""
        df = self._scan(self._writes.versions(version).values())
        return df.filter("sign != 0").drop("version")

    def _sizes(self, df: DataFrame) -> dict[int, int]:
        ranges_df = project(df, key_range=self._range)
        return dict(aggregate(ranges_df, ["key_range"], n="count(*)").collect())

    def _layout(self) -> dict[int, Sequence[int]]:
        return dict(self._writes.note()["layout"])

    def _changes(self) -> dict[int, float]:
        """Return the change count of each range with deltas, or infinity if it was not recorded."""
        metadata = self._writes.note()
        counts = dict(metadata.get("changes", ()))
        return {
            r: counts.get(r, math.inf)
            for r, versions in metadata["layout"]
            if len(versions) > 1
        }

    def _publish(
        self,
        signed_df: DataFrame,
        version: int,
        layout: Layout,
        changes: Mapping[int, float],
    ) -> None:
        """Write a version, which becomes the snapshot for any of its ranges not in ``layout``."""
        versioned_df = project(signed_df, "*", version=f"{version}L")
        rebalanced_df = project(versioned_df, "*", key_range=self._range).hint(
            "rebalance", "key_range"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("key_range", self._key)

        def build_metadata(folder: str) -> dict[str, object]:
            written_ranges = dict.fromkeys(
                self._writes.partitions(folder, "key_range"), [version]
            )
            return {
                "schema": versioned_df.schema.jsonValue(),
                "layout": list((written_ranges | layout).items()),
                "changes": [
                    (r, count) for r, count in changes.items() if count < math.inf
                ],
            }

        self._writes.publish(sorted_df, version, ["key_range"], build_metadata)

    def _current(
        self,
        layout: Layout,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows of the ranges in ``layout``, applying ``key_filter`` first."""

        def read_partitions(partitions: Iterable[tuple[int, int]]) -> DataFrame:
            df = self._scan(f"{self._folder(v)}/key_range={r}" for r, v in partitions)
            return key_filter(df.filter("sign >= 0").drop("sign"))

        changed = {r: versions for r, versions in layout.items() if len(versions) > 1}
        dfs = [
            read_partitions(
                (r, versions[0]) for r, versions in layout.items() if r not in changed
            )
        ]
        if changed:
            snapshot_df = read_partitions(
                (r, versions[0]) for r, versions in changed.items()
            )
            delta_df = read_partitions(
                (r, v) for r, versions in changed.items() for v in versions[1:]
            )
            change_count = sum(
                count for r, count in self._changes().items() if r in changed
            )
            unchanged_df = filter_by_keys(
                snapshot_df, delta_df, self._key, "left_anti", change_count
            )
            if any(len(versions) > 2 for versions in changed.values()):
                delta_df = aggregate(
                    delta_df, [self._key], newest="max_by(struct(*), version)"
                )
                delta_df = project(delta_df, "newest.*")
            dfs += [delta_df, unchanged_df]
        return union_all(dfs).drop("version")

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self._writes.spark.read.schema(
            StructType.fromJson(self._writes.note()["schema"])
        )
        return reader.parquet(*paths, recursiveFileLookup=True)
