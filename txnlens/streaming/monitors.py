"""Streaming monitors for the transaction feed and scored transactions."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnlens.functions.values import is_binary_label
from txnlens.operators.buckets import fit_cuts
from txnlens.operators.evaluation import OUTCOMES, outcome_counts, with_metrics
from txnlens.operators.frames import aggregate, create_local_df, project
from txnlens.operators.information import (
    count_branches_at_cuts,
    compute_split_gain,
    rank_features,
)
from txnlens.operators.messages import MESSAGE_ORDER, get_latest_messages
from txnlens.schema import LABEL, MONEY_COLUMNS, TREE_FEATURES
from txnlens.sources.keyed import KeyedTable
from txnlens.sources.published import PublishedTable
from txnlens.streaming.base import StreamJob, for_each_stateful_batch
from txnlens.streaming.totals import RunningTotals
from txnlens.trees.scoring import TreeScorer

_CUTS_SCHEMA = "feature string, cuts array<double>"


class ModelMetrics(StreamJob):
    """Track each model's confusion matrix, accuracy and F1 over all rows scored so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._metrics = PublishedTable(spark, f"{self.folder}/metrics")

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metrics_df = with_metrics(
            outcome_counts(stream_df, ["model"], "predictedfraud")
        )
        report_df = project(
            metrics_df, "model", "left_out", *OUTCOMES, "accuracy", "f1"
        )
        return for_each_stateful_batch(report_df, "complete", self._metrics.publish)


class TransactionMonitor(StreamJob):
    """Base class for transaction counts that stay correct when later messages update a transaction.

    Spark's streaming aggregations do not support retractions. Instead, each transaction's state is
    stored in a keyed table, and each batch applies that table's changes to the running totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cells: Sequence[str],
        count_cols: Sequence[str] = ("n",),
    ) -> None:
        super().__init__(spark, folder)
        self._states = KeyedTable(
            spark, f"{self.folder}/transactions", "txn_id", self._merge
        )
        self._totals = RunningTotals(spark, f"{self.folder}/totals", cells, count_cols)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._apply(batch_df)
        )

    def _apply(self, messages_df: DataFrame) -> None:
        self._states.upsert(self._as_states(messages_df))
        # If a previous run stopped between the two writes, this also recovers the missed changes.
        changes_df = self._states.changes_after(self._totals.version())
        self._totals.add(self._count(changes_df), self._states.version())

    def _as_states(self, messages_df: DataFrame) -> DataFrame:
        """Convert each message independently to a transaction state row."""
        return messages_df

    @abstractmethod
    def _merge(self, states_df: DataFrame) -> DataFrame:
        """Merge state rows into one row per transaction."""

    @abstractmethod
    def _count(self, changes_df: DataFrame) -> DataFrame:
        """Convert state changes, weighted by ``sign``, into increments for the running totals."""


class TypeClassCounts(TransactionMonitor):
    """Count transactions by type and label, using the latest message for each transaction."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ["type", LABEL])

    def _merge(self, states_df: DataFrame) -> DataFrame:
        return get_latest_messages(states_df, ["type", LABEL])

    def _count(self, changes_df: DataFrame) -> DataFrame:
        return project(changes_df, "type", LABEL, n="sign")


class LateLabelOutcomes(TransactionMonitor):
    """Count transactions by first-message prediction and latest label (null while pending)."""

    def __init__(self, spark: SparkSession, folder: str, scorer: TreeScorer) -> None:
        super().__init__(spark, folder, ["prediction", "label"])
        self._scorer = scorer

    def _as_states(self, messages_df: DataFrame) -> DataFrame:
        order_sql = ", ".join(MESSAGE_ORDER)
        return project(
            self._scorer.score(messages_df),
            "txn_id",
            first_score=f"struct({order_sql}, prediction)",
            last_label=f"if({is_binary_label(LABEL)}, struct({order_sql}, {LABEL} AS label), NULL)",
        )

    def _merge(self, states_df: DataFrame) -> DataFrame:
        return aggregate(
            states_df,
            ["txn_id"],
            first_score="min(first_score)",
            last_label="max(last_label)",
        )

    def _count(self, changes_df: DataFrame) -> DataFrame:
        return project(
            changes_df, "first_score.prediction", "last_label.label", n="sign"
        )


class FeatureRanking(TransactionMonitor):
    """Rank the six features by information gain over the latest messages, using fixed cut points.

    The cut points are fitted on ``history_df`` on the first run and saved in the job's directory.
    Refitting them could make a correction retract a message from the wrong bucket.
    """

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame) -> None:
        super().__init__(spark, folder, ["feature", "branch"], ["n", "frauds"])
        cuts_table = PublishedTable(spark, f"{self.folder}/cuts", _CUTS_SCHEMA)
        if cuts_table.latest_version() < 0:
            cut_rows = [
                {"feature": f, "cuts": cuts}
                for f, cuts in fit_cuts(history_df, MONEY_COLUMNS).items()
            ]
            cuts_table.publish(
                create_local_df(spark, cut_rows, _CUTS_SCHEMA).coalesce(1)
            )
        self._cuts = dict(cuts_table.read().collect())
        self._ranking = PublishedTable(spark, f"{self.folder}/ranking")

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _apply(self, messages_df: DataFrame) -> None:
        super()._apply(messages_df)
        ranked_df = rank_features(
            compute_split_gain(self._totals.read(), ["feature"]), TREE_FEATURES
        )
        self._ranking.publish(
            project(ranked_df, "feature", "n", "gain", "feature_rank")
        )

    def _merge(self, states_df: DataFrame) -> DataFrame:
        return get_latest_messages(states_df, TREE_FEATURES.columns)

    def _count(self, changes_df: DataFrame) -> DataFrame:
        return count_branches_at_cuts(
            changes_df, TREE_FEATURES, self._cuts, weight="sign"
        )
