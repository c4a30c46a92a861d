"""Tests that operators treat column names as identifiers, never as SQL expressions."""

import pytest

from tests.helpers import assert_same_rows, create_df, collect_sorted_rows
from txnlens.operators import (
    buckets,
    evaluation,
    information,
    prepare,
    profile,
    roc,
    splits,
)
from txnlens.sources.tables import read_table
from txnlens.trees.scoring import predict_tree

PLAIN_NAMES = ("k", "c", "x", "y")
SPECIAL_CHAR_NAMES = ("row id", "kind.`of`", "amount-1", "is fraud?")

OPERATORS = {
    "cast": lambda df, k, c, x, y: prepare.cast_columns(
        df, {x: "int", k: "string", c: "int"}
    ),
    "frauds": lambda df, k, c, x, y: prepare.filter_label(df, 1, y),
    "subset": lambda df, k, c, x, y: prepare.filter_category(df, c, "b"),
    "vectors": lambda df, k, c, x, y: prepare.assemble_features(df, y, [k, c]),
    "split": lambda df, k, c, x, y: splits.split_summary(splits.random_split(df, k), y),
    "holdout": lambda df, k, c, x, y: splits.holdout_split(df, k),
    "classes": lambda df, k, c, x, y: profile.class_profile(df, c, x, y).drop(
        "section"
    ),
    "numbers": lambda df, k, c, x, y: profile.numeric_profile(df, [x], y),
    "accounts": lambda df, k, c, x, y: profile.top_fraud_accounts(df, c, 2, x, y),
    "buckets": lambda df, k, c, x, y: buckets.quantile_buckets(
        df, [x], 3, keep=[k], by=[c]
    ),
    "cells": lambda df, k, c, x, y: buckets.bucket_label_counts(df, [x], 3, y, 0.01),
    "entropy": lambda df, k, c, x, y: information.categorical_entropy(df, [c], y),
    "outcomes": lambda df, k, c, x, y: evaluation.outcome_counts(df, [c], x, y),
    "curve": lambda df, k, c, x, y: roc.roc_curve(df, x, [c], y),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_special_characters_in_column_names_do_not_affect_results(spark, name):
    rows = [(i, "abc"[i % 3], i * 7 % 5, i % 2) for i in range(30)]
    df = create_df(spark, "k long, c string, x double, y int", rows)
    plain_df, special_char_df = (
        OPERATORS[name](df.toDF(*names), *names)
        for names in (PLAIN_NAMES, SPECIAL_CHAR_NAMES)
    )
    assert_same_rows(
        special_char_df.drop("feature").collect(), plain_df.drop("feature").collect()
    )


def test_column_name_is_not_evaluated_as_expression(spark):
    df = create_df(spark, "amount int, other string", [(7, "100")]).toDF(
        "amount", "amount-1"
    )
    assert collect_sorted_rows(prepare.cast_columns(df, {"amount-1": "double"})) == [
        (7, 100.0)
    ]


def test_rescoring_overwrites_prediction_columns(spark, tiny_dir):
    nodes_df = read_table(spark, tiny_dir, "tree_nodes")
    log_df = read_table(spark, tiny_dir, "txn_log").withColumnRenamed("step", "hour-1")
    scored_df = predict_tree(nodes_df, "small", log_df)
    rescored_df = predict_tree(
        nodes_df, "small", predict_tree(nodes_df, "wide", log_df)
    )
    assert rescored_df.columns == scored_df.columns
    assert_same_rows(rescored_df.collect(), scored_df.collect())
