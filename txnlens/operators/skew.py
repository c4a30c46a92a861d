"""Skew-resistant joins and running totals for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    fits_broadcast,
    project,
    running_sum,
)
from txnlens.session import checkpoint, get_shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if its row count exceeds the average shuffle partition size divided by this factor.
_PARTS_PER_PARTITION = 4
_MIN_HOT_ROWS = 64


class HotKeys:
    """Detects keys with too many rows for one task and assigns each a number of salt buckets.

    Each hot key holds over ``1 / (4 * partitions)`` of all rows, so there are fewer than four per
    shuffle partition, regardless of table size. This bounds the size of the broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str = "1") -> None:
        """Detect hot keys, weighting each row by ``weight``. ``df`` should be cheap to rescan."""
        total_weight = aggregate(df, (), total=f"sum({weight})").first().total or 0
        num_buckets = _PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        threshold = max(total_weight // num_buckets, _MIN_HOT_ROWS)
        salt_counts = aggregate(
            df, keys, _salts=f"int(ceil(sum({weight}) / {threshold}))"
        )
        self._keys = list(keys)
        self._hot = salt_counts.filter("_salts > 1").hint("broadcast")

    def salt(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add a salt column: a 1-based hash bucket of ``spread_by`` for hot keys, otherwise 0."""
        salt_expr = f"coalesce(1 + int(pmod(xxhash64({spread_by}), _salts)), 0)"
        return self._with_salt(df, salt_expr)

    def join(
        self, left: DataFrame, right: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Salt ``left`` and sort-merge join it to ``right``, replicating right rows per salt."""
        replicated = self._with_salt(
            right, "explode(coalesce(sequence(1, _salts), array(0)))"
        )
        salted = self.salt(left, spread_by)
        return salted.join(
            replicated.hint("merge"), [*self._keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return project(
            df.join(self._hot, self._keys, "left"), "*", **{SALT_COLUMN: salt_expr}
        ).drop("_salts")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` by ``spread_by``."""
    return HotKeys(left, keys).join(left, right, spread_by, how)


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    right_count: int,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``salted_join``, but broadcast a narrow ``right`` if its row count fits the limit."""
    if fits_broadcast(right_count):
        return left.join(right.hint("broadcast"), list(keys), how)
    return salted_join(left, right, keys, spread_by, how)


def look_up(
    df: DataFrame, lookup_df: DataFrame, lookup_count: int, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, broadcasting it if it is small enough and salting otherwise.

    Streams cannot be counted up front, so they are not salted and only batch size limits skew.
    """
    if fits_broadcast(lookup_count) or df.isStreaming:
        return df.join(broadcast_if_small(lookup_df, lookup_count), list(keys), "left")
    return salted_join(
        checkpoint(df), lookup_df, keys, "monotonically_increasing_id()", "left"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over all preceding rows sorted by ``order_by``.

    Rows are range-partitioned, each partition is summed separately, and one offset per partition
    is broadcast. ``materialize`` must store the partitioned rows, since range boundaries come from
    a random sample.
    """
    partitioned = materialize(
        project(df.repartitionByRange(*order_by), "*", _range="spark_partition_id()")
    )
    totals = aggregate(partitioned, ["_range"], total=f"sum({value})")
    offsets = project(
        totals, "_range", _offset=f"{running_sum('total', (), '_range')} - total"
    )
    local_running_sum = running_sum(value, ["_range"], ", ".join(order_by))
    joined = partitioned.join(offsets.hint("broadcast"), "_range")
    return project(
        joined, *df.columns, total_before=f"_offset + {local_running_sum} - {value}"
    )
