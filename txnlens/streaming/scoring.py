"""Score feed messages as they arrive and monitor alert rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnlens.operators.frames import aggregate, project
from txnlens.sources.published import PublishedTable
from txnlens.streaming.base import (
    StreamJob,
    deduplicate_stream,
    for_each_stateful_batch,
)
from txnlens.streaming.totals import RunningTotals
from txnlens.trees.scoring import TreeScorer

SCORE_COLUMNS = ("msg_id", "txn_id", "node_id", "prediction", "probability")


class FeedScorer(StreamJob):
    """Append exactly one score per message to a table, even with late or duplicate deliveries."""

    def __init__(self, spark: SparkSession, folder: str, scorer: TreeScorer) -> None:
        super().__init__(spark, folder)
        self._scorer = scorer
        self._scores = PublishedTable(spark, f"{self.folder}/scores")

    def result(self) -> DataFrame:
        return self._scores.read_appended()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Route before deduplicating so that the state store holds a few IDs instead of features.
        routed_df = project(
            self._scorer.route(stream_df), "msg_id", "txn_id", "node_id"
        )
        return for_each_stateful_batch(
            deduplicate_stream(routed_df, ["msg_id"]), "update", self._append
        )

    def _append(self, routed_df: DataFrame, batch_id: int) -> None:
        scored_df = self._scorer.look_up(routed_df, "prediction", "probability")
        self._scores.publish(project(scored_df, *SCORE_COLUMNS), batch_id)


class HourlyAlerts(StreamJob):
    """Count distinct messages, transactions and alerted transactions per transaction hour.

    Structured Streaming does not support distinct counts. Instead, each message is unpivoted into
    up to three (step, kind, id) rows, which are deduplicated and counted into the running totals.
    """

    _COUNTS = ("messages", "txns", "alerted_txns")

    def __init__(self, spark: SparkSession, folder: str, scorer: TreeScorer) -> None:
        super().__init__(spark, folder)
        self._scorer = scorer
        self._hours = RunningTotals(
            spark, f"{self.folder}/hours", ["step"], self._COUNTS
        )

    def result(self) -> DataFrame:
        return project(self._hours.read(), "*", alert_rate="alerted_txns / txns")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ids_df = project(
            self._scorer.score(stream_df),
            "step",
            "stack(3, 0, msg_id, 1, txn_id, 2, if(prediction = 1, txn_id, NULL)) AS (kind, id)",
        )
        new_ids_df = deduplicate_stream(ids_df.filter("id IS NOT NULL"), ids_df.columns)
        return for_each_stateful_batch(new_ids_df, "update", self._add)

    def _add(self, new_ids_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            name: f"count_if(kind = {kind})" for kind, name in enumerate(self._COUNTS)
        }
        self._hours.add(aggregate(new_ids_df, ["step"], **count_exprs), batch_id)
