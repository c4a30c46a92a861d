"""Upsert the change feed of new transactions, late labels and corrections into stored tables.

Each stored row tracks its source message and is only replaced by a newer one. Upserts are
therefore idempotent and independent of message order and batching.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import project
from txnlens.operators.messages import (
    MESSAGE_ORDER,
    as_baseline_messages,
    get_latest_messages,
)
from txnlens.schema import FIELDS
from txnlens.sources.keyed import KeyedTable
from txnlens.trees.scoring import TreeScorer

_SCORE_COLUMNS = ("node_id", "prediction", "probability")


class TransactionTable:
    """A stored copy of the transaction log that the change feed is merged into."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "txn_id",
            lambda df: get_latest_messages(df, FIELDS, logged="max(logged)"),
        )

    def create(self, transactions_df: DataFrame) -> None:
        """Create the table from the transaction log if it does not already exist."""
        self._table.create(
            as_baseline_messages(
                project(transactions_df, "txn_id", *FIELDS, logged="true")
            )
        )

    def apply(self, messages_df: DataFrame) -> None:
        """Upsert a batch of messages, writing only the affected transactions."""
        self._table.upsert(project(messages_df, "*", logged="false"))

    def read(self) -> DataFrame:
        """Return each transaction's latest state and its ``origin``: kept, updated or inserted."""
        origin_expr = "if(msg_id IS NULL, 'kept', if(logged, 'updated', 'inserted'))"
        return project(self._table.read(), "txn_id", *FIELDS, origin=origin_expr)


class ScoreTable:
    """A stored table with one score per transaction, computed by a single tree."""

    def __init__(self, spark: SparkSession, path: str, scorer: TreeScorer) -> None:
        self._scorer = scorer
        self._table = KeyedTable(
            spark,
            path,
            "txn_id",
            lambda df: get_latest_messages(
                df, _SCORE_COLUMNS, logged_prediction="max(logged_prediction)"
            ),
        )

    def create(self, transactions_df: DataFrame) -> None:
        """Create the table by scoring the full transaction log, unless it already exists."""
        scores_df = project(
            self._scorer.score(transactions_df),
            "txn_id",
            *_SCORE_COLUMNS,
            logged_prediction="prediction"
        )
        self._table.create(as_baseline_messages(scores_df))

    def apply(self, messages_df: DataFrame) -> None:
        """Score and upsert the batch's latest message per transaction. Other rows are unchanged."""
        scored_df = self._scorer.score(
            get_latest_messages(messages_df, self._scorer.features.names)
        )
        columns = ("txn_id", *MESSAGE_ORDER, *_SCORE_COLUMNS)
        self._table.upsert(project(scored_df, *columns, logged_prediction="int(NULL)"))

    def read(self) -> DataFrame:
        """Return txn_id, node_id, prediction and probability for every transaction."""
        return project(self._table.read(), "txn_id", *_SCORE_COLUMNS)

    def rescored(self) -> DataFrame:
        """Return the baseline (if any) and current prediction for each transaction in the feed."""
        return project(
            self._table.read().filter("msg_id IS NOT NULL"),
            "txn_id",
            "logged_prediction AS old_prediction",
            "prediction AS new_prediction",
            "node_id",
        )
