"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens.llm.arrays import flatten_bytes, find_run_starts
from txnlens.session import ship_package

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Process about this many bytes of text at a time, so working arrays fit in the CPU cache.
_SLICE_BYTES = 2**19


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. Its output columns must match ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but slice each batch to about ``slice_bytes`` bytes of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``, preserving all columns.

    A scalar UDF would do the same, but start a second set of Python workers on every executor.
    """
    ship_package(df.sparkSession)

    def filter_partition(batches: Batches) -> Batches:
        return (
            batch.filter(predicate(batch["text"]))
            for batch in slice_text_batches(batches)
        )

    return df.mapInArrow(filter_partition, df.schema)


def map_groups(
    df: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete, sorted groups and the group offsets in each batch.

    This makes one Python call per batch, whereas ``applyInArrow`` makes one per group. The caller
    must ensure that groups are small, and ``key`` must be an integer column.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_starts = find_run_starts(numbers(batch, key))
            pending_group = batch.slice(group_starts[-1])
            if len(group_starts) > 1:
                yield func(batch.slice(0, group_starts[-1]), group_starts)
        if pending_group is not None:
            yield func(pending_group, np.array([0, pending_group.num_rows]))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key, *sort_cols),
        process_groups,
        schema,
    )


def slice_text_batches(batches: Batches, slice_bytes: int = _SLICE_BYTES) -> Batches:
    """Slice batches on row boundaries to at most ``slice_bytes`` bytes of text plus one row."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        for start, stop in pairwise(
            [*find_run_starts(offsets[:-1] // slice_bytes), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def numbers(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)
