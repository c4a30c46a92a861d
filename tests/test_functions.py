"""Tests for row-level SQL expressions."""

import math
import sys

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import create_df, collect_sorted_rows
from txnlens.functions.entropy import entropy
from txnlens.functions.parsing import (
    narrowest_type_index,
    parse_decimal,
    parse_integer,
    type_name,
)
from txnlens.functions.sampling import draw, assign_fold, in_train_split
from txnlens.functions.values import literal, period_number, round_to_bits

FINITE = st.floats(allow_nan=False, allow_infinity=False)
hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.text() | st.floats(allow_nan=False), min_size=1, max_size=20))
@example(
    ["' OR '1'='1", "back\\slash", "${spark.app.name}", "", 5e-324, sys.float_info.max]
)
def test_literals_round_trip(spark, values):
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@hypothesis_settings
@given(st.lists(FINITE, min_size=20, max_size=200), st.integers(2, 52))
@example(
    [sys.float_info.max, -sys.float_info.max, 1e290, -1e290, 5e-324, 0.0, 1.0, 1.25], 2
)
def test_round_to_bits_is_monotonic(spark, values, bits):
    neighbours = {x for value in values for x in (value, math.nextafter(value, 0))}
    numbers_df = create_df(spark, "x double", [(x,) for x in neighbours])
    rounded = [
        value
        for _, value in collect_sorted_rows(
            numbers_df.selectExpr("x", round_to_bits("x", bits))
        )
    ]
    assert not any(map(math.isnan, rounded))
    assert rounded == sorted(rounded)


def test_round_to_bits_keeps_requested_precision(spark):
    numbers_df = create_df(
        spark, "x double", [(x,) for x in (8.0, 8.9, 9.1, 15.1, -1000.0)]
    )
    rounded = [row[0] for row in numbers_df.selectExpr(round_to_bits("x", 3)).collect()]
    assert rounded == [8, 8, 10, 16, -1024]


def test_numeric_parsing_is_strict(spark):
    # Synthetic malformed and boundary values.
    cases = [
        ("+007", 7, 7.0, "int"),
        ("-2147483648", -(2**31), -(2.0**31), "int"),
        ("2147483648", None, 2.0**31, "bigint"),
        ("9223372036854775808", None, 2.0**63, "double"),
        ("1.0", None, 1.0, "double"),
        ("-.5E1", None, -5.0, "double"),
        ("1e999", None, math.inf, "string"),
        *(
            (text, None, None, "string")
            for text in ("", ".", "77d", "NaN", "１", "1\n", "\t1")
        ),
    ]
    texts_df = create_df(spark, "t string", [case[:1] for case in cases])
    dtype_expr = type_name(narrowest_type_index("t"))
    parsed_df = texts_df.selectExpr(
        "t", parse_integer("t"), parse_decimal("t"), dtype_expr
    )
    assert list(map(tuple, parsed_df.collect())) == cases


def test_entropy_is_exact_at_extremes_and_symmetric(spark):
    counts_df = create_df(
        spark, "frauds long, n long", [(0, 8), (8, 8), (4, 8), (3, 8), (5, 8)]
    )
    rows = counts_df.selectExpr(
        entropy("frauds", "n"), entropy("frauds", "n", 5)
    ).collect()
    assert [row[0] for row in rows[:3]] == [0, 0, 1]
    assert rows[3][0] == rows[4][0] == pytest.approx(0.954434003)
    assert rows[3][1] == pytest.approx(0.53064 + 0.42379, abs=1e-12)


def test_random_draws_are_reproducible_without_spark(spark):
    keys_df = create_df(spark, "k long", [(-1,), (0,), (2**62,)])
    for key, actual in keys_df.selectExpr("k", draw("k", 7)).collect():
        assert actual == brute_force.draw(key, 7)


def test_periods_start_at_step_one(spark):
    steps_df = create_df(spark, "step int", [(0,), (1,), (24,), (25,)])
    assert collect_sorted_rows(steps_df.selectExpr(period_number("step", 24))) == [
        (-1,),
        (0,),
        (0,),
        (1,),
    ]


def test_rejects_invalid_sampling_arguments():
    with pytest.raises(ValueError, match="between 0 and 1"):
        in_train_split("k", 80)
    with pytest.raises(ValueError, match="two folds"):
        assign_fold("k", 1)
