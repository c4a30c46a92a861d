"""Test salted joins and prefix sums on data with skewed keys."""

from itertools import accumulate

import pytest

from tests.helpers import collect_sorted_rows
from txnlens.operators.frames import aggregate, project
from txnlens.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    salted_join,
    with_exclusive_prefix_sum,
)
from txnlens.session import checkpoint


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END"
    return project(spark.range(6000), "id", key=key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = project(spark.range(400), key="id DIV 2", other="id")
    expected_df = rows.join(right_df, "key", how)
    assert collect_sorted_rows(
        salted_join(rows, right_df, ["key"], "id", how), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_only_hot_keys_are_salted(rows):
    salted_df = HotKeys(rows, ["key"]).salt(rows.filter("key IS NOT NULL"), "id")
    group_sizes = collect_sorted_rows(
        aggregate(salted_df, ["key", SALT_COLUMN], n="count(*)")
    )
    assert {key for key, salt, _ in group_sizes if salt} == {7}
    assert max(n for _, _, n in group_sizes) < 250


def test_exclusive_prefix_sum_accumulates_across_partitions(rows):
    totals_df = with_exclusive_prefix_sum(
        rows.filter("key IS NOT NULL"), ["key", "id"], "id", checkpoint
    )
    _, ids, prefix_sums = zip(
        *collect_sorted_rows(totals_df, "key", "id", "total_before")
    )
    assert list(prefix_sums) == [0, *accumulate(ids[:-1])]
