"""Test that every query with an exact expected result matches its reference SQL."""

import pytest

from tests.helpers import QUERIES, SQL, assert_matches_sql

STORED_TREE_QUERIES = [name for name, sql in SQL.items() if "tree_nodes" in sql]
SIZE_LIMITED_QUERIES = [
    "holdout_split",
    "feed_upsert",
    "bucket_ranges_by_type",
    "best_binary_thresholds",
    "best_threshold",
    "multiway_tree_holdout",
    "binary_tree_fit",
    "score_and_evaluate_trees",
    "score_forest",
    "tree_node_traffic",
    "unscored_rows_report",
    "alert_decision_paths",
    "stream_hourly_alerts",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, hostile_dir, name):
    assert_query_matches_sql(spark, name, hostile_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_without_transactions(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", STORED_TREE_QUERIES)
def test_matches_sql_without_stored_trees(spark, treeless_dir, name):
    assert_query_matches_sql(spark, name, treeless_dir)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", SIZE_LIMITED_QUERIES)
def test_matches_sql_when_size_limits_are_exceeded(spark, hostile_dir, name):
    assert_query_matches_sql(spark, name, hostile_dir)
