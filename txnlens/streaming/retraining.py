"""Retrain the fraud tree on the labels received so far and hot-swap it into live scoring.

Training and scoring are independent streams on the same feed, linked only by a published model
table, so scoring never blocks on training and either can be restarted separately. Each model
records a high-water mark (``horizon``), the latest message it was trained on, and scores only later
messages. A backlog is therefore scored as it would have been live, without leaking future data.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlens.functions.values import is_binary_label
from txnlens.operators.frames import aggregate, cached, project, union_all
from txnlens.operators.messages import (
    MESSAGE_ORDER,
    as_baseline_messages,
    get_latest_messages,
)
from txnlens.schema import LABEL, TREE_FEATURES
from txnlens.sources.keyed import KeyedTable
from txnlens.sources.published import PublishedTable
from txnlens.streaming.base import (
    StreamJob,
    deduplicate_stream,
    for_each_stateful_batch,
)
from txnlens.streaming.scoring import SCORE_COLUMNS
from txnlens.trees.multiway import TreeSettings, fit_multiway_tree
from txnlens.trees.nodes import NODE_SCHEMA, build_node_table
from txnlens.trees.scoring import TreeScorer

MODEL_NAME = "fraud_tree"

_SCORED_FIELDS = ("txn_id", *MESSAGE_ORDER, *TREE_FEATURES.names)
_SENT_AT_MICROS = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', sent_at)"
)
_MICROS_PER_HOUR = 3_600_000_000

# Orders feed messages by send time, then by message ID.
_MESSAGE_SORT_KEY = f"array({_SENT_AT_MICROS}, msg_id)"


class Retrainer(StreamJob):
    """Upsert the feed into a copy of the log and publish a new tree whenever labels arrive.

    A batch spanning several periods of ``period_hours`` produces one tree per period with labels.
    Training uses the features of each transaction's latest message and its latest 0/1 label.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: TreeSettings = TreeSettings(),
        relative_error: float = 0.01,
        period_hours: int = 72,
    ) -> None:
        super().__init__(spark, folder)
        self.models = PublishedTable(spark, f"{self.folder}/models", NODE_SCHEMA)
        self._transactions = KeyedTable(
            spark, f"{self.folder}/transactions", "txn_id", _merge
        )
        self._settings = settings
        self._relative_error = relative_error
        self._period = f"{_SENT_AT_MICROS} DIV {period_hours * _MICROS_PER_HOUR}"

    def bootstrap(self, log_df: DataFrame) -> None:
        """Copy the log and train model version 0 on it, unless a previous run already did."""
        self._transactions.create(_as_states(as_baseline_messages(log_df)))
        if self.models.latest_version() < 0:
            self._train(progress=[-1, 0])

    def result(self) -> DataFrame:
        """Return the node table of the latest model."""
        return self.models.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _as_states(stream_df).writeStream.foreachBatch(self._learn)

    def _learn(self, states: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart resumes after the last tree it published.
        last_progress = self.models.note()["progress"]
        with cached(project(states, "*", period=self._period)) as pending_df:
            labelled_periods_df = (
                pending_df.filter("last_label IS NOT NULL").select("period").distinct()
            )
            for (period,) in sorted(labelled_periods_df.collect()):
                if [batch_id, period] > last_progress:
                    self._transactions.upsert(pending_df.filter(f"period <= {period}"))
                    self._train(progress=[batch_id, period])
                pending_df = pending_df.filter(f"period > {period}")
            if not pending_df.isEmpty():
                self._transactions.upsert(pending_df)

    def _train(self, progress: list[int]) -> None:
        states = self._transactions.read()
        (horizon,) = aggregate(
            states.filter("msg_id IS NOT NULL"), (), at=f"max({_MESSAGE_SORT_KEY})"
        ).first()
        train_df = project(states, *TREE_FEATURES.names, f"last_label.{LABEL}")
        root = fit_multiway_tree(
            train_df, TREE_FEATURES, self._settings, self._relative_error
        )
        nodes_df = build_node_table(self.spark, {MODEL_NAME: root}).coalesce(1)
        self.models.publish(
            nodes_df, note={"progress": progress, "horizon": horizon or []}
        )


class HotSwapScorer(StreamJob):
    """Score each message once, using the latest published model trained only on earlier data."""

    def __init__(
        self, spark: SparkSession, folder: str, models: PublishedTable
    ) -> None:
        super().__init__(spark, folder)
        self._models = models
        self._scores = PublishedTable(spark, f"{self.folder}/scores")
        self._loaded: dict[int, TreeScorer] = {}

    def result(self) -> DataFrame:
        """Return all scores so far, each with the ``model_version`` that produced it."""
        return self._scores.read_appended()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # The model is selected per batch, so the features must pass through the state store.
        messages_df = deduplicate_stream(
            project(stream_df, *_SCORED_FIELDS), _SCORED_FIELDS
        )
        return for_each_stateful_batch(messages_df, "update", self._append)

    def _append(self, messages_df: DataFrame, batch_id: int) -> None:
        dfs_by_version = dict(self._divide_by_model(messages_df))
        self._loaded = {v: self._loaded.get(v) or self._load(v) for v in dfs_by_version}
        scored_dfs = [
            project(
                self._loaded[version].score(df),
                *SCORE_COLUMNS,
                model_version=str(version),
            )
            for version, df in dfs_by_version.items()
        ]
        self._scores.publish(union_all(scored_dfs), batch_id)

    def _divide_by_model(
        self, messages_df: DataFrame
    ) -> Iterator[tuple[int, DataFrame]]:
        (min_sort_key,) = aggregate(
            messages_df, (), at=f"min({_MESSAGE_SORT_KEY})"
        ).first()
        for version in range(self._models.latest_version(), -1, -1):
            horizon = self._models.note(version)["horizon"]
            is_after_horizon = f"{_MESSAGE_SORT_KEY} > CAST(array({', '.join(map(str, horizon))}) AS array<bigint>)"
            yield version, messages_df.filter(is_after_horizon)
            if min_sort_key is None or min_sort_key > horizon:
                return
            messages_df = messages_df.filter(f"NOT ({is_after_horizon})")

    def _load(self, version: int) -> TreeScorer:
        return TreeScorer.stored(self._models.read(version), [MODEL_NAME])


def start_live_scoring(
    log_df: DataFrame,
    feed_df: DataFrame,
    folder: str,
    scoring_interval: str | None = "10 seconds",
    retraining_interval: str | None = "1 day",
) -> list[StreamingQuery]:
    """Start or resume scoring and retraining on the streaming ``feed_df``.

    The initial tree is trained on ``log_df``. Scores are appended to ``<folder>/scoring/scores``
    and trees are published as versions of ``<folder>/training/models``. A query with no interval
    stops once it has processed all available input.
    """
    trainer, scorer = _create_jobs(log_df, folder)
    return [
        scorer.start(feed_df, scoring_interval),
        trainer.start(feed_df, retraining_interval),
    ]


def catch_up_live_scoring(
    log_df: DataFrame, feed_df: DataFrame, folder: str
) -> DataFrame:
    """Process the backlog in ``feed_df``, scoring each message with the latest eligible model.

    Returns the scores. ``start_live_scoring`` can then resume from the same ``folder``.
    """
    trainer, scorer = _create_jobs(log_df, folder)
    trainer.catch_up(feed_df)
    return scorer.catch_up(feed_df)


def _create_jobs(log_df: DataFrame, folder: str) -> tuple[Retrainer, HotSwapScorer]:
    trainer = Retrainer(log_df.sparkSession, f"{folder}/training")
    trainer.bootstrap(log_df)
    return trainer, HotSwapScorer(
        log_df.sparkSession, f"{folder}/scoring", trainer.models
    )


def _as_states(messages_df: DataFrame) -> DataFrame:
    last_label_expr = f"if({is_binary_label(LABEL)}, struct({', '.join(MESSAGE_ORDER)}, {LABEL}), NULL)"
    return project(messages_df, *_SCORED_FIELDS, last_label=last_label_expr)


def _merge(states: DataFrame) -> DataFrame:
    return get_latest_messages(
        states, TREE_FEATURES.names, last_label="max(last_label)"
    )
