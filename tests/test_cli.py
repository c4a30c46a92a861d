"""Tests for the command-line interface, using CSV files on disk."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    collect_sorted_rows,
)
from txnlens.cli import main
from txnlens.jobs.end_to_end import profile_exports, rank_export_features
from txnlens.jobs.loading import compute_file_totals
from txnlens.operators.prepare import cast_columns
from txnlens.plans import exports, exports_sql, profiles_sql, streams_sql
from txnlens.plans.catalog import all_queries
from txnlens.schema import FIELD_TYPES, FIELDS, TREE_FEATURES
from txnlens.session import session_setting
from txnlens.sources.exports import read_csv
from txnlens.sources.published import PublishedTable


@pytest.fixture
def csv_dir(tiny_dir, tmp_path):
    """Rebuild the original CSV files from the sample export lines and return their directory."""
    file_contents = defaultdict(str)
    for row in (
        pq.read_table(f"{tiny_dir}/txn_csv.parquet").sort_by("line_id").to_pylist()
    ):
        file_contents[row["file_name"]] += row["line"] + "\n"
    (tmp_path / "csv").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "csv" / name).write_text(text, encoding="utf-8")
    return str(tmp_path / "csv")


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_publishes_its_result(spark, tiny_dir, tmp_path):
    main(["query", "class_counts", tiny_dir, "--output", str(tmp_path)])
    published_df = PublishedTable(spark, str(tmp_path)).read()
    assert_matches_sql(published_df, profiles_sql.CLASS_COUNTS, tiny_dir)


def test_streaming_query_resumes_from_checkpoint(spark, tiny_dir, tmp_path):
    for _ in range(2):
        main(["query", "stream_score_feed", tiny_dir, "--folder", str(tmp_path)])
    scores_df = PublishedTable(spark, f"{tmp_path}/scores").read_appended()
    assert_matches_sql(scores_df, streams_sql.STREAM_SCORE_FEED, tiny_dir)


def test_query_without_storage_rejects_folder_option(tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["query", "class_counts", tiny_dir, "--folder", str(tmp_path)])


def test_live_scores_each_message_and_publishes_a_model_per_period(
    spark, tiny_dir, tmp_path
):
    main(["live", tiny_dir, str(tmp_path), "--once"])
    scores_df = PublishedTable(spark, f"{tmp_path}/scoring/scores").read_appended()
    assert_matches_sql(
        scores_df.select("msg_id"), "SELECT DISTINCT msg_id FROM txn_feed", tiny_dir
    )
    period_expr = "floor(epoch(sent_at) / (72 * 3600))"
    periods_sql = f"SELECT DISTINCT {period_expr} FROM txn_feed WHERE isfraud IN (0, 1)"
    versions = PublishedTable(spark, f"{tmp_path}/training/models").versions()
    assert list(versions) == list(
        range(1 + len(open_duckdb(tiny_dir).sql(periods_sql).fetchall()))
    )


def test_csv_file_results_match_raw_lines_table(spark, tiny_dir, csv_dir, tmp_path):
    main(["load", csv_dir, f"{tmp_path}/out"])
    totals_df = compute_file_totals(PublishedTable(spark, f"{tmp_path}/out").read())
    ranking_df = rank_export_features(spark, csv_dir)
    profile_df = profile_exports(spark, csv_dir)
    assert_matches_sql(totals_df, streams_sql.STREAM_CSV_LOAD, tiny_dir)
    assert_matches_sql(ranking_df, exports_sql.FEATURE_RANKING_END_TO_END, tiny_dir)
    assert_matches_sql(profile_df, exports_sql.FRAUD_PROFILE_END_TO_END, tiny_dir)


def test_fraud_tree_applies_options_and_is_deterministic(spark, csv_dir, tmp_path):
    for _ in range(2):
        main(
            [
                "fraud-tree",
                csv_dir,
                f"{tmp_path}/out",
                "--buckets",
                "3",
                "--max-depth",
                "1",
            ]
        )
    nodes_table = PublishedTable(spark, f"{tmp_path}/out/models/fraud_tree")
    report_table = PublishedTable(spark, f"{tmp_path}/out/report")
    assert {row.depth for row in nodes_table.read().collect()} == {0, 1}
    assert report_table.read(0).collect() == report_table.read(1).collect()


def test_tree_and_forest_prints_both_models(spark, csv_dir, tmp_path, capsys):
    main(["tree-and-forest", csv_dir, f"{tmp_path}/out", "--test-fraction", "0.25"])
    assert capsys.readouterr().out.count("random_forest") == 5
    for row in PublishedTable(spark, f"{tmp_path}/out/report").read().collect():
        assert row.test_rows == -(-row.usable_rows // 4)


@pytest.mark.parametrize(
    ("command", "model", "options"),
    [
        ("fraud-tree", "fraud_tree", ["--observed"]),
        ("tree-and-forest", "random_forest", []),
    ],
)
def test_results_are_independent_of_partitioning_and_saved_models_reproduce_scores(
    spark, csv_dir, tmp_path, command, model, options
):
    for setting, value in [("minPartitionNum", "1"), ("maxPartitionBytes", "9000")]:
        with session_setting(spark, f"spark.sql.files.{setting}", value):
            main([command, csv_dir, f"{tmp_path}/out"])
    report_table = PublishedTable(spark, f"{tmp_path}/out/report")
    assert collect_sorted_rows(report_table.read(0)) == collect_sorted_rows(
        report_table.read(1)
    )

    model_args = ["--models", f"{tmp_path}/out/models", "--name", model, *options]
    main(["score", csv_dir, f"{tmp_path}/new", *model_args])
    test_scores_df = (
        PublishedTable(spark, f"{tmp_path}/out/scored")
        .read()
        .filter(f"model = '{model}'")
    )
    rescored_df = (
        PublishedTable(spark, f"{tmp_path}/new")
        .read()
        .join(test_scores_df, "line_id", "left_semi")
    )
    columns = ("line_id", "prediction", "probability")
    assert_same_rows(
        collect_sorted_rows(rescored_df, *columns),
        collect_sorted_rows(test_scores_df, *columns),
    )


def test_experiments_can_split_by_account(spark, csv_dir, tmp_path):
    main(
        [
            "experiments",
            csv_dir,
            f"{tmp_path}/out",
            "--key",
            "nameorig",
            "--train-percents",
            "70",
        ]
    )
    report_rows = PublishedTable(spark, f"{tmp_path}/out/report").read().collect()
    usable_count = PublishedTable(spark, f"{tmp_path}/out/rows").read().count()
    sizes = [(row.train_percent, row.train_rows + row.test_rows) for row in report_rows]
    assert sizes == [(70, usable_count)] * 5


def test_line_parsing_matches_csv_reader(spark, tiny_dir, csv_dir):
    column_types = {name: FIELD_TYPES[name] for name in TREE_FEATURES.columns}
    csv_df = cast_columns(
        read_csv(spark, csv_dir, quote="").toDF(*FIELDS), column_types
    )
    records_df = csv_df.filter("NOT trim(step) <=> 'step'")
    assert_same_rows(
        collect_sorted_rows(exports.read_csv(spark, tiny_dir), *column_types),
        collect_sorted_rows(records_df, *column_types),
    )
