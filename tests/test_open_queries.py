"""Test error bounds, row counts and holdout accuracy for queries without reference SQL."""

import math
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import QUERIES, SQL, open_duckdb, collect_sorted_rows
from tests.hostile_tables import generate_edge_case_tables, write_tables
from txnlens.jobs.end_to_end import run_experiments, run_fraud_tree, run_tree_and_forest
from txnlens.plans import evaluation, gains, profiles, quantiles, training
from txnlens.plans.shared_sql import EXPORT_LINES, FINITE_MONEY, try_cast_decimal
from txnlens.schema import (
    MONEY_COLUMNS,
    MONEY_FEATURES,
    NUMERIC_FEATURES,
    TEXT_COLUMNS,
    TREE_FEATURES,
)
from txnlens.sources.tables import get_table_path

QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL]
VALID_LINES_SQL = (
    f"FROM {EXPORT_LINES} WHERE len(f) = 11 AND f[10] IN ('0', '1') AND {FINITE_MONEY}"
)


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def log_rows(data_dir, features=None):
    rows = pq.read_table(get_table_path(data_dir, "txn_log")).to_pylist()
    return [
        row for row in rows if not features or brute_force.is_trainable(row, features)
    ]


def compute_f1(row):
    return 2 * row.tp / (2 * row.tp + row.fp + row.fn)


def assert_close_deciles(values, cuts):
    sorted_values = sorted(values)
    for j in range(1, 10):
        errors = [
            brute_force.compute_rank_error(sorted_values, cut, j * len(values) / 10)
            for cut in cuts
        ]
        assert (errors[j - 1] if len(cuts) == 9 else min(errors)) <= 0.01 * len(
            values
        ) + 1


def test_approximate_cuts(spark, data_dir):
    cut_rows = collect_sorted_rows(quantiles.quantile_cuts_approx(spark, data_dir))
    for name in MONEY_COLUMNS:
        values = [r[name] for r in log_rows(data_dir) if brute_force.is_finite(r[name])]
        rows = [row for row in cut_rows if row[0] == name]
        assert [row[1:3] for row in rows] == [(j, len(values)) for j in range(1, 10)]
        assert_close_deciles(values, [row[3] for row in rows])


def test_approximate_ranking_gains_are_exact_for_reported_cuts(spark, data_dir):
    rows = log_rows(data_dir, TREE_FEATURES)
    ranking = (
        gains.feature_ranking_approx(spark, data_dir).orderBy("feature_rank").collect()
    )
    assert [(row.feature_rank, row.n) for row in ranking] == [
        (i, len(rows)) for i in range(1, 7)
    ]
    assert all(a.gain >= b.gain for a, b in pairwise(ranking))
    for row in ranking:
        branches = brute_force.branches(rows, row.feature, row.cuts)
        assert row.gain == brute_force.gain(brute_force.get_group_labels(branches))
        if row.feature != "type":
            assert len(row.cuts) == 9
            assert_close_deciles([r[row.feature] for r in rows], row.cuts)


def test_approximate_cardinalities(spark, data_dir):
    estimates = profiles.category_cardinality_approx(spark, data_dir).collect()
    by_feature = {row.feature: row for row in estimates}
    for name in TEXT_COLUMNS:
        values = [row[name] for row in log_rows(data_dir)]
        distinct = len(set(values) - {None})
        nulls = values.count(None)
        assert (by_feature[name].filled, by_feature[name].nulls) == (
            len(values) - nulls,
            nulls,
        )
        assert by_feature[name].approx_distinct == pytest.approx(distinct, rel=0.05)


def test_approximate_roc_auc(spark, data_dir):
    exact = collect_sorted_rows(evaluation.roc_area_of_scores(spark, data_dir))
    estimated = collect_sorted_rows(evaluation.roc_area_approx(spark, data_dir))
    assert estimated == [pytest.approx(row, abs=0.005) for row in exact]


def test_approximate_tree_has_exact_node_counts(spark, sample_dir):
    nodes_by_parent = defaultdict(list)
    for node in (
        training.multiway_tree_fit_approx(spark, sample_dir)
        .orderBy("node_id")
        .collect()
    ):
        nodes_by_parent[node.parent_id].append(node)
    all_rows = log_rows(sample_dir, TREE_FEATURES)
    leaves = []
    stack = [(*nodes_by_parent[None], all_rows)]
    while stack:
        node, rows = stack.pop()
        assert (node.n, node.frauds) == (len(rows), sum(row["isfraud"] for row in rows))
        children, feature = nodes_by_parent[node.node_id], node.split_feature
        if not children:
            leaves.append(rows)
            continue
        lower_bounds = (
            None if feature == "type" else [child.observed_min for child in children]
        )
        stack += zip(
            children, brute_force.branches(rows, feature, lower_bounds), strict=True
        )
        if lower_bounds:
            sorted_values = sorted(row[feature] for row in rows)
            for rank in (j * node.n / 10 for j in range(1, 10)):
                error = min(
                    brute_force.compute_rank_error(sorted_values, bound, rank)
                    for bound in lower_bounds
                )
                assert error <= 0.01 * node.n + 1
    root_entropy = brute_force.entropy([row["isfraud"] for row in all_rows])
    assert brute_force.gain(brute_force.get_group_labels(leaves)) > 0.4 * root_entropy


@pytest.mark.parametrize(
    ("query", "min_f1", "min_area"),
    [
        (training.binary_tree_predictions, 0.45, 0.65),
        (training.random_forest_predictions, 0.25, 0.8),
    ],
)
def test_holdout_predictions(spark, sample_dir, query, min_f1, min_area):
    scored = query(spark, sample_dir).collect()
    ids = [row["txn_id"] for row in log_rows(sample_dir, NUMERIC_FEATURES)]
    holdout_ids = sorted(ids, key=lambda i: (brute_force.draw(i, 0), i))[
        : math.ceil(len(ids) / 10)
    ]
    assert sorted(row.txn_id for row in scored) == sorted(holdout_ids)
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    true_positives = sum(row.isfraud * row.prediction for row in scored)
    assert (
        2 * true_positives / sum(row.isfraud + row.prediction for row in scored)
        >= min_f1
    )
    assert (
        brute_force.roc_area([(row.probability, row.isfraud) for row in scored])
        >= min_area
    )


@pytest.mark.parametrize(
    "query", [training.random_forest_predictions, training.multiway_tree_holdout]
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, hostile_dir, tmp_path, query
):
    baseline = dict(
        collect_sorted_rows(query(spark, hostile_dir), "txn_id", "probability")
    )
    txn_log = generate_edge_case_tables()["txn_log"]
    flipped = [
        {**r, "isfraud": 1 - r["isfraud"]} if r["txn_id"] in baseline else r
        for r in txn_log
    ]
    rescored_df = query(spark, write_tables(tmp_path, {"txn_log": flipped[::-1]}))
    assert dict(collect_sorted_rows(rescored_df, "txn_id", "probability")) == baseline


def test_forest_feature_importances(spark, sample_dir):
    rows = training.forest_feature_importance(spark, sample_dir).collect()
    rank = {row.feature: row.feature_rank for row in rows}
    assert sorted(rank.values()) == list(range(1, 8))
    assert {row.n for row in rows} == {len(log_rows(sample_dir, NUMERIC_FEATURES))}
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert max(rank["amount"], rank["oldbalanceorg"]) < min(
        rank["step"], rank["isflaggedfraud"]
    )


def test_fraud_tree_workflow(spark, sample_dir, tmp_path):
    run = run_fraud_tree(spark, get_table_path(sample_dir, "txn_csv"), str(tmp_path))
    report = run.report.first()
    valid_counts = (
        open_duckdb(sample_dir)
        .sql(f"SELECT count(*), sum(isfraud) {VALID_LINES_SQL}")
        .fetchall()
    )
    assert [(report.usable_rows, report.frauds)] == valid_counts
    assert report.train_rows + report.test_rows == report.usable_rows
    assert abs(report.test_rows - report.usable_rows / 5) <= 2 * math.sqrt(
        report.usable_rows
    )
    assert (
        report.tp + report.fp + report.tn + report.fn + report.unscored
        == report.test_rows
    )
    assert report.roc_area >= 0.6
    assert report.unscored < 0.15 * report.test_rows
    assert run.scored.count() == report.test_rows
    train_counts = collect_sorted_rows(
        run.splits.filter("split = 'train'"), "n", "frauds"
    )
    assert (
        collect_sorted_rows(run.nodes.filter("parent_id IS NULL"), "n", "frauds")
        == train_counts
    )


def test_tree_and_forest_workflow(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    run = run_tree_and_forest(spark, get_table_path(data_dir, "txn_csv"), str(tmp_path))
    numeric_filter = f"{try_cast_decimal('f[1]')} IS NOT NULL AND {try_cast_decimal('f[11]')} IS NOT NULL"
    count_sql = f"SELECT count(*) {VALID_LINES_SQL} AND {numeric_filter}"
    [(n_valid,)] = open_duckdb(data_dir).sql(count_sql).fetchall()
    tree, forest = run.report.orderBy("model").collect()
    for row in (tree, forest):
        assert row[1:4] == (
            n_valid,
            n_valid - math.ceil(n_valid / 10),
            math.ceil(n_valid / 10),
        )
        assert row.f1 == pytest.approx(compute_f1(row))
        matrix = collect_sorted_rows(
            run.confusion.filter(f"model = '{row.model}'"), "label", "prediction", "n"
        )
        assert [n for _, _, n in matrix] == [row.tn, row.fp, row.fn, row.tp]
    assert tree.tp + tree.fn == forest.tp + forest.fn
    assert tree.f1 >= 0.45
    assert forest.f1 >= 0.25


def test_experiments_workflow(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    run = run_experiments(spark, get_table_path(data_dir, "txn_csv"), str(tmp_path))
    lines = (
        open_duckdb(data_dir)
        .sql(f"SELECT line_id, isfraud {VALID_LINES_SQL}")
        .fetchall()
    )
    bucketed_labels = [
        (brute_force.draw(line_id, 13241) % 10000, label) for line_id, label in lines
    ]
    node_counts = dict(run.nodes.groupBy("model").count().collect())
    max_nodes = {f"multiway_{limit}": limit + 20 for limit in (50, 200, 400)}
    max_nodes |= {"binary_tree": 31, "random_forest": 3100}
    report = run.report.collect()
    assert {row[:2] for row in report} == {
        ("multiway_400", 80),
        *((m, 90) for m in max_nodes),
    }
    for row in report:
        test_labels = [
            label
            for bucket, label in bucketed_labels
            if bucket >= 100 * row.train_percent
        ]
        assert row[3:6] == (
            len(bucketed_labels) - len(test_labels),
            len(test_labels),
            sum(test_labels),
        )
        assert 1 < row.nodes <= max_nodes[row.model]
        assert (
            node_counts.pop(f"{row.model}_at_{row.train_percent}", row.nodes)
            == row.nodes
        )
        assert row.f1 == pytest.approx(compute_f1(row))
        assert row.score_roc_area >= 0.75
    assert not node_counts


def test_ratio_sweep_and_model_comparison_match_reference_holdout(spark, sample_dir):
    labels = {
        row["txn_id"]: row["isfraud"] for row in log_rows(sample_dir, TREE_FEATURES)
    }
    scored = open_duckdb(sample_dir).sql(SQL["multiway_tree_holdout"]).fetchall()
    pairs = [(labels[txn_id], prediction) for txn_id, prediction, _ in scored]
    confusion_counts = tuple(
        pairs.count(pair) for pair in [(1, 1), (0, 1), (0, 0), (1, 0)]
    )

    split_80, split_90 = (
        training.split_ratio_sweep(spark, sample_dir).orderBy("train_percent").collect()
    )
    assert (split_80.tp, split_80.fp, split_80.tn, split_80.fn) == confusion_counts
    assert split_90.train_rows == sum(
        brute_force.draw(i, 13241) % 10000 < 9000 for i in labels
    )
    for row in (split_80, split_90):
        assert row.train_rows + row.test_rows == len(labels)
        assert row.roc_area >= 0.6

    models = {
        row.model: row for row in training.model_comparison(spark, sample_dir).collect()
    }
    multiway = models["multiway_tree"]
    assert set(models) == {"multiway_tree", "binary_tree", "random_forest"}
    assert (multiway.tp, multiway.fp, multiway.tn, multiway.fn) == confusion_counts
    expected_auc = brute_force.roc_area(
        [(score, labels[txn_id]) for txn_id, _, score in scored]
    )
    assert multiway.roc_area == pytest.approx(expected_auc)
    for row in models.values():
        assert (row.test_rows, row.test_frauds) == (
            split_80.test_rows,
            split_80.test_frauds,
        )
        assert row.f1 >= 0.35
        assert row.roc_area >= 0.7


def test_cross_validation(spark, sample_dir):
    folds = defaultdict(list)
    for row in log_rows(sample_dir, TREE_FEATURES):
        folds[brute_force.draw(row["txn_id"], 13241) % 5].append(row["isfraud"])
    report = training.tree_cross_validation(spark, sample_dir).collect()
    assert sorted(row[:2] for row in report) == [
        (n, f) for n in (50, 200, 400) for f in range(5)
    ]
    for row in report:
        assert (row.test_rows, row.test_frauds) == (
            len(folds[row.fold]),
            sum(folds[row.fold]),
        )
        assert row.train_rows + row.test_rows == sum(map(len, folds.values()))
        assert row.nodes <= row.node_limit + 13
        assert row.train_roc_area >= 0.75
        assert row.test_roc_area >= 0.75


def test_backtest_trains_only_on_earlier_weeks(spark, sample_dir, tmp_path):
    rows = [
        row for row in log_rows(sample_dir, MONEY_FEATURES) if (row["step"] or 0) >= 1
    ]
    weeks = [(row["step"] - 1) // 168 for row in rows]
    report = training.weekly_backtest(spark, sample_dir).orderBy("week_no").collect()
    assert [row.week_no for row in report] == sorted(set(weeks))[1:]
    for row in report:
        assert row.train_rows == sum(week < row.week_no for week in weeks)
        assert row.test_rows == weeks.count(row.week_no)
        assert row.test_frauds < 40 or row.f1 >= 0.45

    truncated_dir = write_tables(
        tmp_path, {"txn_log": [r for r, week in zip(rows, weeks) if week <= 1]}
    )
    assert training.weekly_backtest(spark, truncated_dir).collect() == report[:1]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_edge_case_and_empty_tables_produce_same_schema(
    spark, hostile_dir, empty_dir, name
):
    fixed_row_counts = {
        "fraud_tree_end_to_end": 1,
        "tree_and_forest_end_to_end": 2,
        "split_ratio_sweep": 2,
        "model_comparison": 3,
        "category_cardinality_approx": 3,
        "tree_cross_validation": 15,
        "experiments_end_to_end": 6,
        "prune_stored_tree": 1,
    }
    edge_case_df = QUERIES[name](spark, hostile_dir)
    empty_input_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert edge_case_df.collect()
    assert len(empty_input_df.collect()) == fixed_row_counts.get(name, 0)
