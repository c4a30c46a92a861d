"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from txnlens.plans.evaluation_sql import OUTCOMES_PER_MODEL
from txnlens.plans.shared_sql import (
    ACCURACY,
    EXPORT_LINES,
    F1,
    FEATURE_ORDER,
    FINITE_MONEY,
    FRAUD_COUNT,
    LOG_CUTS,
    LATEST_MESSAGES,
    unpivot_finite_values,
    gain,
    build_routing_ctes,
)

_ROUTED_MESSAGES = build_routing_ctes("(SELECT DISTINCT * FROM txn_feed)", "msg_id")

STREAM_CSV_LOAD = f"""
    SELECT file_name, count(*) FILTER (kind = 'record') AS loaded,
           count(*) FILTER (kind = 'malformed') AS quarantined,
           count(*) FILTER (kind IN ('blank', 'header')) AS skipped,
           count(*) FILTER (kind = 'record' AND f[10] = '1') AS frauds,
           coalesce(sum(amount) FILTER (kind = 'record'), 0) AS total_amount
    FROM {EXPORT_LINES} GROUP BY file_name"""

STREAM_SCORE_FEED = f"""{_ROUTED_MESSAGES}
    SELECT msg_id, txn_id, node_id, prediction, probability FROM stops"""

STREAM_HOURLY_ALERTS = f"""{_ROUTED_MESSAGES}
    SELECT step, count(*) AS messages, count(DISTINCT txn_id) AS txns,
           count(DISTINCT txn_id) FILTER (prediction = 1) AS alerted_txns,
           alerted_txns / txns AS alert_rate
    FROM stops GROUP BY step"""

STREAM_TYPE_CLASS_COUNTS = f"""
    SELECT type, isfraud, count(*) AS n FROM {LATEST_MESSAGES} GROUP BY ALL"""

STREAM_LATE_LABEL_OUTCOMES = f"""{_ROUTED_MESSAGES}
    SELECT prediction, label, count(*) AS n
    FROM (SELECT first(prediction ORDER BY sent_at, msg_id) AS prediction,
                 last(isfraud ORDER BY sent_at, msg_id) FILTER (isfraud IN (0, 1)) AS label
          FROM stops GROUP BY txn_id)
    GROUP BY ALL"""

STREAM_FEATURE_RANKING = f"""
    WITH cuts AS MATERIALIZED {LOG_CUTS},
    usable AS (FROM {LATEST_MESSAGES} WHERE isfraud IN (0, 1) AND {FINITE_MONEY}),
    placed AS (
        SELECT 'type' AS feature, type AS branch, isfraud FROM usable
        UNION ALL
        SELECT feature,
               (SELECT count(*) FROM cuts WHERE feature = v.feature AND cut <= value)::VARCHAR,
               isfraud
        FROM {unpivot_finite_values("usable")} v)
    SELECT feature, sum(n)::BIGINT AS n, {gain()} AS gain,
           row_number() OVER (ORDER BY gain DESC, {FEATURE_ORDER})::INT AS feature_rank
    FROM (SELECT feature, branch, count(*) AS n, {FRAUD_COUNT} AS frauds FROM placed GROUP BY ALL)
    GROUP BY feature"""

STREAM_MODEL_METRICS = (
    f"SELECT *, {ACCURACY} AS accuracy, {F1} AS f1 FROM {OUTCOMES_PER_MODEL}"
)
