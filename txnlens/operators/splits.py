"""Deterministic train/test splits based on a unique key."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from txnlens.functions.sampling import HOLDOUT_SEED, SPLIT_SEED, draw, in_train_split
from txnlens.functions.values import is_binary_label, quoted
from txnlens.operators.frames import aggregate, project, project_once
from txnlens.schema import LABEL

# Stop narrowing the holdout boundary search once at most this many rows remain to be sorted.
MAX_BOUNDARY_ROWS = 100_000

# Right shift applied to the 32-bit hash on each pass, so a pass counts at most 4,096 prefixes.
_HASH_SHIFTS = (20, 8, 0)


def random_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'). Sampling is per row, so sizes are approximate."""
    is_train = in_train_split(quoted(key), train_fraction, seed)
    return project(df.drop("split"), "*", split=f"if({is_train}, 'train', 'test')")


def holdout_split(
    df: DataFrame, key: str, test_fraction: float = 0.1, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Add a ``split`` column that is 'test' for exactly ``ceil(test_fraction * n)`` rows.

    The test rows are those with the lowest hashes, with ties broken by key. To avoid sorting or
    shuffling the table, the boundary (last test) row is looked up and every row is compared with it.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must be between 0 and 1, got {test_fraction}")
    is_test = _holdout_condition(df, quoted(key), Fraction(str(test_fraction)), seed)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _holdout_condition(
    df: DataFrame, key: str, fraction: Fraction, seed: int
) -> Column:
    candidates = project_once(df, f"{key} AS row_key", draw=draw(key, seed))
    remaining = None
    for shift in _HASH_SHIFTS:
        prefixes = project(candidates, prefix=f"shiftright(draw, {shift})")
        prefix_counts = sorted(aggregate(prefixes, ["prefix"], n="count(*)").collect())
        if remaining is None:
            remaining = math.ceil(fraction * sum(n for _, n in prefix_counts))
        if remaining == 0:
            return lit(False)
        for prefix, n in prefix_counts:
            if n >= remaining:
                break
            remaining -= n
        candidates = candidates.filter(f"shiftright(draw, {shift}) = {prefix}")
        if n <= MAX_BOUNDARY_ROWS:
            break
    last_row = candidates.orderBy("draw", "row_key").offset(remaining - 1).first()
    boundary = struct(
        lit(last_row.draw).alias("draw"), lit(last_row.row_key).alias("row_key")
    )
    return expr(f"struct({draw(key, seed)} AS draw, {key} AS row_key)") <= boundary


def split_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count total, fraud and unlabelled rows for 'train', 'test' and 'all', even if empty."""
    counts = aggregate(
        df,
        ["split"],
        n="count(*)",
        frauds=f"count_if({quoted(label)} = 1)",
        unlabelled=f"count_if({is_binary_label(quoted(label))} IS NOT TRUE)",
    )

    def summarize(name: str, condition: str) -> str:
        sums = (
            f"coalesce(sum(if({condition}, {c}, 0)), 0) AS {c}"
            for c in counts.columns[1:]
        )
        return f"struct('{name}' AS split, {', '.join(sums)})"

    summaries = [
        summarize("train", "split = 'train'"),
        summarize("test", "split = 'test'"),
        summarize("all", "true"),
    ]
    return project(
        aggregate(counts, (), sides=f"array({', '.join(summaries)})"), "inline(sides)"
    )
