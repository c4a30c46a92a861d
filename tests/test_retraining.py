"""Test periodic retraining on the feed and point-in-time scoring of each message."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.helpers import collect_sorted_rows
from tests.hostile_tables import write_tables
from txnlens.operators.frames import create_local_df
from txnlens.plans.streams import stream_retrain_and_swap
from txnlens.schema import MONEY_COLUMNS
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import SCHEMAS, get_table_path
from txnlens.streaming.retraining import Retrainer
from txnlens.streaming.scoring import SCORE_COLUMNS
from txnlens.trees.multiway import fit_multiway_tree
from txnlens.trees.scoring import TreeScorer


def read_sorted_feed(data_dir):
    messages = {
        m["msg_id"]: m
        for m in pq.read_table(get_table_path(data_dir, "txn_feed")).to_pylist()
    }
    return sorted(messages.values(), key=lambda m: (m["sent_at"], m["msg_id"]))


def expected_upserted_transactions(data_dir, messages):
    """Return the latest record for each transaction, preserving its last valid (0/1) label."""
    txn_log = pq.read_table(get_table_path(data_dir, "txn_log")).to_pylist()
    rows = {row["txn_id"]: row for row in txn_log}
    for message in messages:
        label_source = (
            message
            if message["isfraud"] in (0, 1)
            else rows.get(message["txn_id"], message)
        )
        rows[message["txn_id"]] = {**message, "isfraud": label_source["isfraud"]}
    return list(rows.values())


def read_root_counts(spark, job_dir):
    models = PublishedTable(spark, f"{job_dir}/training/models")
    roots = (
        models.read(v).filter("parent_id IS NULL").first() for v in models.versions()
    )
    return [(root.n, root.frauds) for root in roots]


def test_messages_are_scored_by_model_trained_on_all_prior_periods(
    spark, sample_dir, tmp_path
):
    scores_df = stream_retrain_and_swap(spark, sample_dir, str(tmp_path))
    feed = read_sorted_feed(sample_dir)
    assert collect_sorted_rows(scores_df, "msg_id", "txn_id") == sorted(
        (m["msg_id"], m["txn_id"]) for m in feed
    )
    version_by_msg_id = dict(collect_sorted_rows(scores_df, "msg_id", "model_version"))
    versions = [version_by_msg_id[message["msg_id"]] for message in feed]
    assert versions == sorted(versions)
    assert len(set(versions)) >= 3

    def fit_batch_tree(messages):
        history_df = create_local_df(
            spark,
            expected_upserted_transactions(sample_dir, messages),
            SCHEMAS["txn_log"],
        )
        return fit_multiway_tree(history_df, relative_error=0.01)

    for version in (0, 2):
        start = versions.index(version)
        size = versions.count(version)
        scorer = TreeScorer.trained(spark, {"batch": fit_batch_tree(feed[:start])})
        expected_df = scorer.score(
            create_local_df(spark, feed[start : start + size], SCHEMAS["txn_feed"])
        )
        actual_df = scores_df.filter(f"model_version = {version}")
        assert collect_sorted_rows(actual_df, *SCORE_COLUMNS) == collect_sorted_rows(
            expected_df, *SCORE_COLUMNS
        )
    final_tree = fit_batch_tree(feed)
    assert read_root_counts(spark, tmp_path)[-1] == (final_tree.n, final_tree.frauds)


def test_model_versions_exceed_minimum_roc_auc(spark, data_root):
    # The smaller datasets and the last few late messages have too few fraud cases for ROC AUC.
    data_dir = f"{data_root}/sf0.1"
    labels = {
        message["msg_id"]: message["isfraud"] for message in read_sorted_feed(data_dir)
    }
    pairs_by_version = {}
    for row in stream_retrain_and_swap(spark, data_dir).collect():
        if labels[row.msg_id] in (0, 1):
            pairs_by_version.setdefault(row.model_version, []).append(
                (row.probability, labels[row.msg_id])
            )
    eval_sets = [
        pairs
        for pairs in pairs_by_version.values()
        if sum(label for _, label in pairs) >= 100
    ]
    assert len(eval_sets) >= 2
    assert min(map(brute_force.roc_area, eval_sets)) > 0.75


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retraining_preserves_labels_and_recovers_from_failure(
    spark, tmp_path, after_publishing
):
    def make_message(week, txn_id, label):
        sent_at = datetime(2024, 4, 1) + timedelta(weeks=week)
        amounts = dict.fromkeys(MONEY_COLUMNS, 1.0)
        return {
            "msg_id": week,
            "txn_id": txn_id,
            "sent_at": sent_at,
            "isfraud": label,
            **amounts,
        }

    feed = [
        make_message(0, 1, 1),
        make_message(1, 1, None),
        make_message(2, 2, 1),
        make_message(3, 2, 7),
    ]
    data_dir = write_tables(tmp_path, {"txn_feed": feed})
    original_train = Retrainer._train

    def train_with_failure(self, progress):
        if after_publishing or progress[0] < 0:
            original_train(self, progress)
        if progress[0] >= 0:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Retrainer, "_train", train_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            stream_retrain_and_swap(spark, data_dir, f"{tmp_path}/job")
    scores_df = stream_retrain_and_swap(spark, data_dir, f"{tmp_path}/job")
    assert collect_sorted_rows(scores_df, "msg_id", "model_version") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert read_root_counts(spark, tmp_path / "job") == [(0, 0), (1, 1), (2, 2)]
