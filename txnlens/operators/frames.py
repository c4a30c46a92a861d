"""Shared DataFrame utilities for the operators, including all size checks."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens.functions.values import string_array_literal, literal, quoted
from txnlens.session import session_setting

# Maximum row count for broadcasting a table with a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000

_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
    "true",
)


def aggregate(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the ``by`` columns and compute each named SQL aggregate."""
    return df.groupBy(*map(quoted, by)).agg(*map(expr, _alias_exprs(measures)))


def project(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns (``"*"`` for all), then each named SQL expression."""
    return df.selectExpr(*_resolve_select_exprs(df, kept), *_alias_exprs(computed))


def project_once(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Like ``project``, but avoid re-evaluating expensive expressions in a downstream filter.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot do that with
    generator output, so each expression is evaluated once per row.
    """
    fields = ", ".join(f"{literal(name)}, {sql}" for name, sql in computed.items())
    return project(df, *kept, f"inline(array(named_struct({fields})))")


def over_clause(by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause partitioned on ``by`` and optionally sorted by ``order_by``."""
    partition = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    return (
        f"OVER ({partition} ORDER BY {order_by})" if order_by else f"OVER ({partition})"
    )


def running_sum(value: str, by: Sequence[str], order_by: str) -> str:
    """Build the SQL for a per-group cumulative sum of ``value``, including the current row."""
    return f"sum({value}) {over_clause(by, f'{order_by} ROWS UNBOUNDED PRECEDING')}"


def stack_columns(
    df: DataFrame, exprs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``exprs`` into (``keep``, position, value) rows so they can share a single scan.

    Grouping by ``position`` is about twice as fast as grouping by name. Use
    ``with_feature_names`` to add the names afterwards.
    """
    return project(
        df, *keep, f"posexplode(array({', '.join(exprs)})) AS (position, value)"
    )


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``position`` from ``stack_columns`` with a ``feature`` looked up in ``names``."""
    feature = f"{string_array_literal(names)}[position] AS feature"
    return project(
        df, *(feature if column == "position" else column for column in df.columns)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(a)} <=> {quoted(b)}" for a, b in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(rows: int) -> bool:
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the limit; otherwise the join shuffles."""
    return df.hint("broadcast") if fits_broadcast(rows) else df


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, how: str, most_keys: float = math.inf
) -> DataFrame:
    """Semi- or anti-join on an integer ``key``. ``keys`` should be cheap to rescan.

    Adjacent keys are packed into one 256-bit bitmap per row, so up to 256 times as many keys can
    be broadcast, which avoids shuffling and sorting ``rows``. Larger key sets use a shuffle join.
    The bitmaps are counted first, unless the upper bound ``most_keys`` fits the broadcast limit.
    """
    key_expr = f"bigint({quoted(key)})"
    block = f"shiftright({key_expr}, 8)"
    word = f"(shiftright({key_expr}, 6) & 3)"
    bit = f"shiftleft(1L, int({key_expr} & 63))"
    word_aggs = {f"_word_{i}": f"bit_or(if({word} = {i}, {bit}, 0L))" for i in range(4)}
    bitmaps = aggregate(project(keys, key, _block=block), ["_block"], **word_aggs)
    when_clauses = " ".join(f"WHEN {i} THEN {name}" for i, name in enumerate(word_aggs))
    join_condition = (
        f"_block = {block} AND (CASE {word} {when_clauses} END & {bit}) != 0"
    )
    max_bitmap_rows = most_keys if fits_broadcast(most_keys) else bitmaps.count()
    return rows.join(
        broadcast_if_small(bitmaps, max_bitmap_rows), expr(join_condition), how
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[dict[str, Any]] | None:
    """Collect ``df`` to the driver, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table.to_pylist() if table.num_rows <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as a model, without using Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before heavy work. Large ones are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_compactly(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but coalesce small shuffle partitions, since each adds a task per scan."""
    with ExitStack() as stack:
        with session_setting(df.sparkSession, *_COALESCE_CACHED_PARTITIONS):
            stack.enter_context(cached(df))
        yield df


def _resolve_select_exprs(df: DataFrame, kept: Sequence[str]) -> list[str]:
    """Quote items that are column names of ``df`` where needed; treat the rest as SQL."""
    to_quote = {
        item for item in kept if item not in ("*", quoted(item)) and item in df.columns
    }
    return [quoted(item) if item in to_quote else item for item in kept]


def _alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
