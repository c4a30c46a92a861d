"""Deduplicate messages to one row per transaction, handling out-of-order and repeated delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlens.operators.frames import aggregate, project

# Sort key for a transaction's messages. Nulls sort first.
MESSAGE_ORDER = ("sent_at", "msg_id")


def get_latest_messages(
    messages: DataFrame, columns: Sequence[str], **measures: str
) -> DataFrame:
    """Return the latest message per txn_id (sent_at, msg_id, ``columns``), plus any ``measures``.

    Map-side aggregation reduces transactions with very many messages before the shuffle.
    """
    sort_key = ", ".join(MESSAGE_ORDER)
    latest_expr = (
        f"max_by(struct({sort_key}, {', '.join(columns)}), struct({sort_key}))"
    )
    latest_df = aggregate(messages, ["txn_id"], newest=latest_expr, **measures)
    return project(latest_df, "txn_id", "newest.*", *measures)


def get_new_transactions(
    messages: DataFrame, log_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest message for each transaction that is not yet in the log."""
    return get_latest_messages(messages, columns).join(log_df, "txn_id", "left_anti")


def as_baseline_messages(log_df: DataFrame) -> DataFrame:
    """Add null sent_at and msg_id to logged rows so that any real message supersedes them."""
    return project(
        log_df, "*", sent_at="CAST(NULL AS timestamp_ntz)", msg_id="bigint(NULL)"
    )
