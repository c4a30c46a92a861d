"""Test data preparation, splits, information gain and metrics on manually verifiable cases."""

import math

import pytest

from tests import brute_force
from tests.helpers import create_df, collect_sorted_rows
from txnlens.operators import prepare, splits
from txnlens.operators.evaluation import (
    outcome_counts,
    outcome_counts_by_model,
    with_metrics,
)
from txnlens.operators.frames import cached, collect_if_small
from txnlens.operators.information import information_gain, rank_features
from txnlens.operators.roc import area_under_roc
from txnlens.schema import Features

X = Features(("x",))


@pytest.mark.parametrize(
    ("names", "categorical"),
    [
        ((), ()),
        (("a", "a"), ()),
        (("a",), ("b",)),
        (("isfraud",), ()),
        (("old balance",), ()),
    ],
)
def test_invalid_feature_lists_are_rejected(names, categorical):
    with pytest.raises(ValueError):
        Features(names, categorical)


def test_cast_columns_converts_unparseable_values_to_null(spark):
    df = create_df(
        spark, "amount string, isfraud string", [("1.5", "1"), ("n/a", "yes")]
    )
    cast_df = prepare.cast_columns(df, {"amount": "double", "isfraud": "int"})
    assert collect_sorted_rows(cast_df) == [(None, None), (1.5, 1)]


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="name_orig"):
        prepare.drop_columns(
            create_df(spark, "nameorig string, x int", []), ["name_orig"]
        )


def test_rows_are_trainable_or_rejected_with_first_validation_error(spark):
    rows = [(1, 1.0, 0), (2, None, None), (3, None, 2), (4, None, 1), (5, -math.inf, 0)]
    df = create_df(spark, "id int, x double, isfraud int", rows)
    assert collect_sorted_rows(prepare.filter_trainable_rows(df, X), "id") == [(1,)]
    assert collect_sorted_rows(prepare.get_rejected_rows(df, X), "id", "reason") == [
        (2, "label_missing"),
        (3, "label_not_0_or_1"),
        (4, "value_not_finite"),
        (5, "value_not_finite"),
    ]


def test_random_split_is_independent_of_partitioning_and_other_rows(spark):
    full_split = dict(splits.random_split(spark.range(5000), "id").collect())
    subset_split = dict(
        splits.random_split(spark.range(0, 5000, 3).repartition(5), "id").collect()
    )
    assert subset_split.items() <= full_split.items()
    assert abs(list(full_split.values()).count("test") - 1000) < 2 * math.sqrt(5000)


@pytest.mark.parametrize(
    ("n", "fraction", "size"), [(30, 0.1, 3), (31, 0.1, 4), (9, 0, 0), (9, 1, 9)]
)
def test_holdout_split_has_exact_size(spark, n, fraction, size):
    keys = [f"account {i}" for i in range(n)]
    split_df = splits.holdout_split(
        create_df(spark, "k string", zip(keys)), "k", fraction
    )
    expected = sorted(keys, key=lambda key: brute_force.draw(key, 0))[:size]
    assert collect_sorted_rows(split_df.filter("split = 'test'"), "k") == sorted(
        zip(expected)
    )


def test_hash_collision_at_holdout_boundary_is_resolved_by_key(spark):
    key_by_hash = {}
    second_key = next(
        k
        for k in range(10**6)
        if key_by_hash.setdefault(brute_force.draw(k, 0), k) != k
    )
    first_key = key_by_hash[brute_force.draw(second_key, 0)]
    split_df = splits.holdout_split(
        create_df(spark, "k long", [(second_key,), (first_key,)]), "k", 0.5
    )
    assert collect_sorted_rows(split_df) == [(first_key, "test"), (second_key, "train")]


def test_gain_ties_are_ranked_in_feature_order(spark):
    df = create_df(
        spark, "b double, kind string, a int, bad int", [(1, "x", 1, 0), (1, "x", 1, 1)]
    )
    features = Features(("b", "kind", "a"), categorical=("kind",), label="bad")
    ranked_df = rank_features(information_gain(df, features), features)
    expected = [(1, "b", 0), (2, "kind", 0), (3, "a", 0)]
    assert collect_sorted_rows(ranked_df, "feature_rank", "feature", "gain") == expected


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((3, 1, 14, 2), (0.75, 0.6, 2 / 3, 0.75, 0.85, 23 / 30)),
        ((0, 0, 8, 2), (0.1, 0, 0, 0, 0.8, 0.5)),
        ((0, 1, 7, 2), (0, 0, 0, 0, 0.7, 0.4375)),
        ((0, 0, 10, 0), (0.1, 0.1, 0, 0.1, 1, None)),
        ((0, 0, 0, 0), (0.1, 0.1, 0, 0.1, None, None)),
    ],
)
def test_metrics_match_expected_values(spark, cells, expected):
    pairs = [
        pair
        for pair, n in zip([(1, 1), (0, 1), (0, 0), (1, 0)], cells)
        for _ in range(n)
    ]
    scored_df = create_df(
        spark, "isfraud int, prediction int", [*pairs, (2, 1), (1, None)]
    )
    report_df = with_metrics(outcome_counts(scored_df))
    assert collect_sorted_rows(report_df, "tp", "fp", "tn", "fn", "left_out") == [
        (*cells, 2)
    ]
    metrics = collect_sorted_rows(
        report_df, "precision", "recall", "f1", "f_beta", "accuracy", "roc_area"
    )
    assert metrics[0] == pytest.approx(expected)
    assert area_under_roc(scored_df, "prediction").first().roc_area == pytest.approx(
        expected[-1]
    )


def test_outcome_counts_include_models_without_predictions(spark):
    scored_df = create_df(
        spark, "model string, isfraud int, prediction int", [("a", 1, 1)]
    )
    assert collect_sorted_rows(
        outcome_counts_by_model(scored_df, ["a", "b"]), "model", "tp"
    ) == [("a", 1), ("b", 0)]


def test_collect_if_small_returns_none_above_limit(spark):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_cached_unpersists_only_data_it_persisted(spark):
    df = spark.range(17)
    with cached(df):
        with cached(spark.range(17)):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
