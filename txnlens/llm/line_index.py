"""An LSM-style index of each line's document frequency, stored as levels of sorted runs.

A run is a Parquet table of (``line_hash``, ``n_docs``), bucketed and sorted by the hash. All runs
use the same bucketing, so Spark can merge them with a batch or with each other without shuffling
them. Each batch adds a run to level 0, and a full level is compacted into one run at the next
level. Each hash is therefore rewritten once per level, and the number of runs grows logarithmically
with the number of batches.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.values import literal
from txnlens.operators.frames import aggregate, project, union_all
from txnlens.session import get_shuffle_partitions
from txnlens.sources.published import PublishedTable


@dataclass(frozen=True)
class IndexRun:
    level: int
    name: str


class LineIndex:
    """A line index stored at ``path``. Lines in at least ``min_docs`` documents are boilerplate.

    The manifest of active runs is published after each batch, so an interrupted job leaves the
    index unchanged. An existing index keeps its ``buckets`` and must be opened with the same
    ``min_docs``. Cleanup of runs superseded by compaction is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_docs < 1 or runs_per_level < 2:
            raise ValueError(
                "min_docs must be at least 1 and runs_per_level at least 2"
            )
        self._spark = spark
        self._path = path.rstrip("/")
        self._min_docs = min_docs
        self._runs_per_level = runs_per_level
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._manifest = PublishedTable(spark, f"{self._path}/manifest")
        self.last_batch = self._manifest.latest_version()
        self.runs: list[IndexRun] = []
        if self.last_batch >= 0:
            manifest_rows = self._manifest.read(self.last_batch).collect()
            if manifest_rows[0].min_docs != min_docs:
                raise ValueError(
                    f"this index was built with min_docs={manifest_rows[0].min_docs}"
                )
            self._buckets = manifest_rows[0].buckets
            self.runs = [IndexRun(row.level, row.name) for row in manifest_rows]

    def add(self, batch_id: int, line_hashes: DataFrame) -> None:
        """Index a batch that has one ``line_hash`` row per distinct line in each document.

        Batch ids must increase, and replaying a batch is a no-op. Lines that already reach
        ``min_docs`` in an existing run are skipped, since they remain boilerplate regardless.
        """
        if batch_id <= self.last_batch:
            return
        counts = aggregate(line_hashes, ["line_hash"], n_docs="count(*)")
        new_counts = counts.repartition(self._buckets, "line_hash")
        for run in self.runs:
            known_boilerplate = self._read(run).filter(f"n_docs >= {self._min_docs}")
            new_counts = new_counts.join(
                known_boilerplate.hint("merge"), "line_hash", "left_anti"
            )
        runs = self._compact([*self.runs, self._write(new_counts, level=0)])
        self._publish(batch_id, runs)

    def boilerplate(self) -> DataFrame:
        """Return the ``line_hash`` of every line seen in at least ``min_docs`` documents so far."""
        return (
            self._merge(self.runs)
            .filter(f"n_docs >= {self._min_docs}")
            .select("line_hash")
        )

    def _compact(self, runs: list[IndexRun], level: int = 0) -> list[IndexRun]:
        level_runs = [run for run in runs if run.level == level]
        if len(level_runs) < self._runs_per_level:
            return runs
        others = [run for run in runs if run.level != level]
        return self._compact(
            [*others, self._write(self._merge(level_runs), level + 1)], level + 1
        )

    def _merge(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return project(self._spark.range(0), line_hash="binary(NULL)", n_docs="id")
        return aggregate(
            union_all([*map(self._read, runs)]), ["line_hash"], n_docs="sum(n_docs)"
        )

    def _publish(self, batch_id: int, runs: list[IndexRun]) -> None:
        values_sql = ", ".join(f"({run.level}, {literal(run.name)})" for run in runs)
        manifest_df = self._spark.sql(
            f"SELECT *, {self._min_docs} AS min_docs, {self._buckets} AS buckets "
            f"FROM VALUES {values_sql} AS runs(level, name)"
        )
        self._manifest.publish(manifest_df.coalesce(1), batch_id)
        self.last_batch, self.runs = batch_id, runs

    def _write(self, counts: DataFrame, level: int) -> IndexRun:
        """Write ``counts`` as a new bucketed run.

        Spark supports bucketed writes only for catalog tables. The table is external, so dropping
        it leaves the files in place.
        """
        run = IndexRun(level, f"line_run_{uuid.uuid4().hex}")
        writer = counts.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(run.name, format="parquet", path=f"{self._path}/{run.name}")
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        """Read a run, registering it as a bucketed table just long enough to plan the scan."""
        location = f"{self._path}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {run.name} (line_hash binary, n_docs bigint) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            return self._spark.table(run.name)
        finally:
            self._spark.sql(f"DROP TABLE {run.name}")
