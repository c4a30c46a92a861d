"""Tests that streaming results are independent of batching, arrival order, restarts and replays."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.hostile_tables import HEADER, generate_edge_case_tables, write_table
from txnlens.jobs.loading import get_quarantined_lines, get_loaded_transactions
from txnlens.plans import exports_sql, streams, streams_sql
from txnlens.schema import MONEY_COLUMNS
from txnlens.sources.exports import stream_export_lines
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import read_table, stream_table
from txnlens.streaming import monitors
from txnlens.streaming.loading import ExportLoader
from txnlens.streaming.retraining import Retrainer, HotSwapScorer
from txnlens.streaming.scoring import FeedScorer, HourlyAlerts
from txnlens.trees.multiway import TreeSettings
from txnlens.trees.scoring import TreeScorer

# Job class -> (constructor fixtures, source table, SQL for the expected final result).
JOBS = {
    FeedScorer: (["scorer"], "txn_feed", streams_sql.STREAM_SCORE_FEED),
    HourlyAlerts: (["scorer"], "txn_feed", streams_sql.STREAM_HOURLY_ALERTS),
    monitors.TypeClassCounts: ([], "txn_feed", streams_sql.STREAM_TYPE_CLASS_COUNTS),
    monitors.LateLabelOutcomes: (
        ["scorer"],
        "txn_feed",
        streams_sql.STREAM_LATE_LABEL_OUTCOMES,
    ),
    monitors.FeatureRanking: (["log"], "txn_feed", streams_sql.STREAM_FEATURE_RANKING),
    monitors.ModelMetrics: ([], "scored_txns", streams_sql.STREAM_MODEL_METRICS),
}


@pytest.fixture
def scorer(spark, hostile_dir):
    return TreeScorer.stored(read_table(spark, hostile_dir, "tree_nodes"), ["wide"])


@pytest.fixture
def log(spark, hostile_dir):
    return read_table(spark, hostile_dir, "txn_log")


def write_stream_file(data_dir, table, part, rows):
    """Write a source file atomically so a running stream never reads a partial file."""
    staging_path = data_dir / f"{table}.parquet" / f".{part}"
    write_table(staging_path, table, rows)
    staging_path.rename(staging_path.with_name(f"{part}.parquet"))


def stop_after_next_publish(patch):
    original_publish = PublishedTable.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    patch.setattr(PublishedTable, "publish", publish_then_fail)


@pytest.mark.parametrize("job_class", JOBS)
def test_job_recovers_from_crash_after_publish(
    spark, hostile_dir, tmp_path, request, job_class
):
    fixture_names, table, expected_sql = JOBS[job_class]
    job_args = [request.getfixturevalue(name) for name in fixture_names]
    rows = generate_edge_case_tables()[table]

    def run_job():
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        return job.catch_up(stream_table(spark, str(tmp_path), table))

    write_stream_file(tmp_path, table, 0, rows[0::3])
    assert not run_job().isEmpty()
    write_stream_file(tmp_path, table, 1, rows[1::3])
    with pytest.MonkeyPatch.context() as patch:
        stop_after_next_publish(patch)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_job()
    write_stream_file(tmp_path, table, 2, rows[2::3])
    run_job()
    assert_matches_sql(run_job(), expected_sql, hostile_dir)


def test_feature_ranking_keeps_initial_bucket_boundaries_when_log_grows(
    spark, hostile_dir, tmp_path
):
    log_rows, feed_rows = (
        generate_edge_case_tables()[name] for name in ("txn_log", "txn_feed")
    )
    high_amounts = dict.fromkeys(MONEY_COLUMNS, 90.0)
    high_amount_rows = [
        {**row, "txn_id": -1000 - i, **high_amounts} for i, row in enumerate(log_rows)
    ]
    for part, log_batch in enumerate([log_rows, high_amount_rows]):
        write_stream_file(tmp_path, "txn_log", part, log_batch)
        write_stream_file(tmp_path, "txn_feed", part, feed_rows[part::2])
        ranking_df = streams.stream_feature_ranking(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_matches_sql(ranking_df, streams_sql.STREAM_FEATURE_RANKING, hostile_dir)


def test_backlog_is_processed_in_micro_batches(
    spark, hostile_dir, tmp_path, scorer, monkeypatch
):
    monkeypatch.setattr("txnlens.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for part in range(3):
        write_stream_file(
            tmp_path, "txn_feed", part, generate_edge_case_tables()["txn_feed"][part::3]
        )
    job = FeedScorer(spark, str(tmp_path / "job"), scorer)
    scores_df = job.catch_up(stream_table(spark, str(tmp_path), "txn_feed"))
    assert len(PublishedTable(spark, f"{job.folder}/scores").versions()) == 3
    assert_matches_sql(scores_df, streams_sql.STREAM_SCORE_FEED, hostile_dir)


def test_export_lines_are_loaded_exactly_once_on_batch_replay(
    spark, hostile_dir, tmp_path
):
    lines = generate_edge_case_tables()["txn_csv"]
    loader = ExportLoader(spark, str(tmp_path / "job"))
    write_stream_file(tmp_path, "txn_csv", 0, lines[0::2])
    loader.catch_up(stream_table(spark, str(tmp_path), "txn_csv"))
    # Delete the commit log to simulate a crash after the batch was written but before it committed.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_stream_file(tmp_path, "txn_csv", 1, lines[1::2])
    totals_df = loader.catch_up(stream_table(spark, str(tmp_path), "txn_csv"))

    assert_matches_sql(totals_df, streams_sql.STREAM_CSV_LOAD, hostile_dir)
    assert_matches_sql(
        get_loaded_transactions(loader.table()), exports_sql.CSV_LOAD, hostile_dir
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    loader = ExportLoader(spark, str(tmp_path / "job"))
    # Synthetic export lines, one deliberately truncated.
    for name, line in [("a.csv", "1,DEBIT,5,C1,5,0,C2,0,5,1,0"), ("b.csv", "2,DEB")]:
        (source_dir / name).write_text(f"{HEADER}\n{line}\n")
        totals_df = loader.catch_up(stream_export_lines(spark, str(source_dir)))
    assert collect_sorted_rows(totals_df) == [
        ("a.csv", 1, 0, 1, 1, 5),
        ("b.csv", 0, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        get_quarantined_lines(loader.table()), "file_name", "line"
    ) == [("b.csv", "2,DEB")]


def test_running_scorer_switches_to_retrained_model(spark, tmp_path):
    template = {
        **generate_edge_case_tables()["txn_feed"][0],
        **dict.fromkeys(MONEY_COLUMNS, 1.0),
    }

    def make_messages(first_id, **fields):
        return [
            {**template, "msg_id": first_id + i, "txn_id": i, **fields}
            for i in range(5)
        ]

    history = [
        {**row, "txn_id": row["msg_id"]}
        for row in make_messages(900, type="DEBIT", isfraud=0)
    ]
    write_stream_file(tmp_path, "txn_log", 0, history)
    write_stream_file(
        tmp_path, "txn_feed", 0, make_messages(0, type="VOUCHER", isfraud=None)
    )
    feed_stream = stream_table(spark, str(tmp_path), "txn_feed")
    trainer = Retrainer(spark, str(tmp_path / "training"), TreeSettings(max_depth=1))
    trainer.bootstrap(read_table(spark, str(tmp_path), "txn_log"))
    scorer = HotSwapScorer(spark, str(tmp_path / "scoring"), trainer.models)

    def wait_for_scores(count):
        deadline = time.monotonic() + 60
        query.processAllAvailable()
        while scorer.result().count() < count and time.monotonic() < deadline:
            query.processAllAvailable()

    query = scorer.start(feed_stream, interval="100 milliseconds")
    try:
        wait_for_scores(5)
        trainer.catch_up(feed_stream)
        assert list(trainer.models.versions()) == [0], "no label has arrived yet"
        write_stream_file(
            tmp_path, "txn_feed", 1, make_messages(10, type="VOUCHER", isfraud=1)
        )
        wait_for_scores(10)
        trainer.catch_up(feed_stream)
        redelivered = make_messages(0, type="VOUCHER", isfraud=None)
        write_stream_file(
            tmp_path,
            "txn_feed",
            2,
            redelivered + make_messages(20, type="VOUCHER", isfraud=None),
        )
        wait_for_scores(15)
    finally:
        query.stop()

    scores = collect_sorted_rows(
        scorer.result(), "msg_id", "model_version", "prediction"
    )
    assert [score[1:] for score in scores] == [(0, 0)] * 10 + [(1, 1)] * 5


def test_starting_job_preserves_session_config(spark, hostile_dir, tmp_path):
    original_conf = spark.conf.getAll
    scores_stream = stream_table(spark, hostile_dir, "scored_txns")
    monitors.ModelMetrics(spark, str(tmp_path)).catch_up(scores_stream)
    assert spark.conf.getAll == original_conf
    assert list(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    ), "state is kept in RocksDB"
