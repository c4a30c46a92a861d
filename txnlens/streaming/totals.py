"""Versioned running totals, updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import aggregate
from txnlens.sources.published import PublishedTable


class RunningTotals:
    """Running sums of ``count_cols`` grouped by ``cells``. All-zero groups are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cells: Sequence[str],
        count_cols: Sequence[str],
    ) -> None:
        self._table = PublishedTable(spark, path)
        self._cells = cells
        self._counts = count_cols

    def version(self) -> int:
        """Return the latest published version, or -1 if there is none."""
        return self._table.latest_version()

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add ``increments_df`` to the previous totals and publish as ``version``. Idempotent."""
        if (previous_version := self._table.latest_version(before=version)) >= 0:
            increments_df = increments_df.unionByName(
                self._table.read(previous_version)
            )
        totals_df = aggregate(
            increments_df, self._cells, **{c: f"sum({c})" for c in self._counts}
        )
        self._table.publish(
            totals_df.filter(" OR ".join(f"{c} != 0" for c in self._counts)), version
        )

    def read(self) -> DataFrame:
        return self._table.read()
