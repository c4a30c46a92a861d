"""Check query results against hand-computed values on small synthetic tables."""

import math
from datetime import datetime

import pytest

from tests.helpers import QUERIES, assert_same_rows
from tests.hostile_tables import HEADER, write_tables

_ = None


def table(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# 'wide' splits on type, then splits transfers on amount. 'draft' is a single orphaned node.
NODES = table(
    "node_id model parent_id split_feature category observed_min observed_max "
    "lower_bound upper_bound prediction probability",
    [
        (1, "wide", _, "type", _, _, _, _, _, 0, 0.3),
        (2, "wide", 1, _, "PAYMENT", _, _, _, _, 0, 0.0),
        (3, "wide", 1, "amount", "TRANSFER", _, _, _, _, 1, 0.6),
        (4, "wide", 3, _, _, 10, 40, _, 60, 0, 0.2),
        (5, "wide", 3, _, _, 60, 90, 60, _, 1, 0.9),
        (10, "forest", _, _, _, _, _, _, _, 0, 0.25),
        (11, "forest", _, "amount", _, _, _, _, _, 1, 0.75),
        (12, "forest", 11, _, _, _, _, _, 50, 0, 0.0),
        (13, "forest", 11, _, _, _, _, 50, _, 1, 1.0),
        (20, "draft", 99, _, _, _, _, _, _, 0, 0.0),
    ],
)
LOG = table(
    "txn_id type amount isfraud",
    [
        (1, "PAYMENT", 20, 0),
        (2, "TRANSFER", 20, 0),
        (3, "TRANSFER", 50, 0),
        (4, "TRANSFER", 70, 1),
        (5, "TRANSFER", math.nan, 1),
        (6, "DEBIT", _, 1),
    ],
)
FEED = table(
    "msg_id txn_id sent_at amount",
    [
        (1, 1, datetime(2024, 4, 1), 99),
        (3, 7, datetime(2024, 4, 1), 99),
        (2, 7, datetime(2024, 4, 2), 5),
        (4, 8, datetime(2024, 4, 1), 50),
    ],
)
SCORES = table(
    "txn_id model isfraud predictedfraud",
    [
        (1, "a", 0, 1),
        (4, "a", 1, 1),
        (4, "a", 1, 0),
        (5, "a", 1, 1),
        (9, "a", 1, 0),
        (1, "b", 0, 0),
        (4, "b", 2, 1),
        (5, "b", 1, _),
        (9, "b", 0, 0),
    ],
)
LINES = table(
    "line_id file_name line",
    [
        (0, "a.csv", HEADER),
        (1, "a.csv", "1,DEBIT,5,C1,1.5,0,C2,3000000000,1e3,1,0"),
        (2, "a.csv", "2,DEBIT, 7 ,C1,2,0,,0,0,2,0"),
        (3, "a.csv", "  "),
        (4, "a.csv", "3,cut off"),
        (5, "b.csv", "4,DEBIT,,C1,2,0,C2,0,0,0,true"),
        (6, "b.csv", "5,DEBIT,,C1,NaN,0,C2,0,0,0,0"),
        (7, "c.csv", "6,DEBIT,1e999,C1,2,0,C2,0,0,0,0"),
    ],
)

EXPECTED_RESULTS = {
    "tree_leaves": [
        (2, "wide", 1, 0, 0.0),
        (4, "wide", 2, 0, 0.2),
        (5, "wide", 2, 1, 0.9),
        (10, "forest", 0, 0, 0.25),
        (12, "forest", 1, 0, 0.0),
        (13, "forest", 1, 1, 1.0),
    ],
    "tree_edges": [
        (2, 1, "wide", "type", "PAYMENT", _, _, _, 0),
        (3, 1, "wide", "type", "TRANSFER", _, _, "amount", _),
        (4, 3, "wide", "amount", _, 10, 40, _, 0),
        (5, 3, "wide", "amount", _, 60, 90, _, 1),
        (12, 11, "forest", "amount", _, _, _, _, 0),
        (13, 11, "forest", "amount", _, _, _, _, 1),
    ],
    "tree_leaf_rules": [
        (2, 0, "wide", 0, _, _, _, _),
        (2, 1, "wide", 0, "type", "PAYMENT", _, _),
        (4, 0, "wide", 0, _, _, _, _),
        (4, 1, "wide", 0, "type", "TRANSFER", _, _),
        (4, 2, "wide", 0, "amount", _, 10, 40),
        (5, 0, "wide", 1, _, _, _, _),
        (5, 1, "wide", 1, "type", "TRANSFER", _, _),
        (5, 2, "wide", 1, "amount", _, 60, 90),
        (10, 0, "forest", 0, _, _, _, _),
        (12, 0, "forest", 0, _, _, _, _),
        (12, 1, "forest", 0, "amount", _, _, _),
        (13, 0, "forest", 1, _, _, _, _),
        (13, 1, "forest", 1, "amount", _, _, _),
    ],
    "score_forest": [
        (1, 0.125, 0, 0),
        (2, 0.125, 0, 0),
        (3, 0.625, 1, 1),
        (4, 0.625, 1, 1),
        (5, 0.5, 1, 0),
        (6, 0.5, 1, 0),
    ],
    "tree_depth_outcomes": [
        (0, 0, 0, 3, 3, 0.0),
        (1, 2, 2, 1, 1, 4 / 7),
        *((depth, 2, 0, 3, 1, 0.8) for depth in range(2, 7)),
    ],
    "prune_stored_tree": [
        (1, False, 6, 1, 1),
        (2, True, 1, 0, 0),
        (3, False, 4, 0, 0),
        (4, True, 2, 0, 0),
        (5, True, 1, 0, 0),
    ],
    "alert_decision_paths": [
        (4, 1, 3, "type", _, 0.6),
        (4, 2, 5, "amount", 70, 0.9),
        (5, 1, 3, "type", _, 0.6),
    ],
    "unscored_rows_report": [
        (1, "unseen_type", 1, 1),
        (3, "missing_value", 1, 1),
        (3, "outside_ranges", 1, 0),
    ],
    "bucket_drift": [
        ("amount", 0, 0, 1, 0.0, 0.5),
        ("amount", 1, 2, 0, 0.5, 0.0),
        ("amount", 2, 1, 1, 0.25, 0.5),
        ("amount", 3, 1, 0, 0.25, 0.0),
    ],
    "metrics_by_type": [
        ("a", "PAYMENT", 0, 1, 0, 0, _, 0, 0),
        ("a", "TRANSFER", 2, 0, 0, 1, 2 / 3, 70, 70),
        ("b", "PAYMENT", 0, 0, 1, 0, _, 0, 0),
    ],
    "model_agreement": [("a", "b", 1, 1, 0, 1, 2 / 3)],
    "csv_validation_report": [
        ("a.csv", 5, 1, 1, 1, 1, 0, 0, 1),
        ("b.csv", 2, 0, 0, 0, 0, 2, 0, 0),
        ("c.csv", 1, 0, 0, 0, 0, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    names = ("tree_nodes", "txn_log", "txn_feed", "scored_txns", "txn_csv")
    tables = dict(zip(names, (NODES, LOG, FEED, SCORES, LINES)))
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(QUERIES[name](spark, worked_dir).collect(), EXPECTED_RESULTS[name])


def test_infers_csv_field_types(spark, worked_dir):
    types_df = QUERIES["csv_schema_inference"](spark, worked_dir)
    actual = {row[:2]: row[2:] for row in types_df.collect()}
    expected = {
        ("a.csv", "step"): (2, "int", "int"),
        ("a.csv", "amount"): (2, "int", "string"),
        ("a.csv", "oldbalanceorg"): (2, "double", "string"),
        ("a.csv", "namedest"): (1, "string", "string"),
        ("a.csv", "oldbalancedest"): (2, "bigint", "bigint"),
        ("b.csv", "amount"): (0, "string", "string"),
        ("b.csv", "newbalancedest"): (2, "int", "double"),
        ("b.csv", "isflaggedfraud"): (2, "string", "string"),
        ("c.csv", "amount"): (1, "string", "string"),
    }
    assert len(actual) == 33
    assert expected.items() <= actual.items()
