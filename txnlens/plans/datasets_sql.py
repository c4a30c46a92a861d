"""DuckDB reference SQL for the queries in ``datasets``."""

from txnlens.plans.shared_sql import (
    FIELDS_SQL,
    FRAUD_COUNT,
    MONEY_COLUMNS_SQL,
    LATEST_MESSAGES,
    NUMERIC_TRAINABLE,
    TRAINABLE,
    draw,
)

MODELLING_TABLE = f"SELECT txn_id, type, {MONEY_COLUMNS_SQL}, isfraud FROM {TRAINABLE}"

FEATURE_MATRIX = f"""
    SELECT txn_id, [step, {MONEY_COLUMNS_SQL}, isflaggedfraud] AS features, isfraud AS label
    FROM {NUMERIC_TRAINABLE}"""

FRAUD_ROWS = "SELECT * EXCLUDE (isfraud) FROM txn_log WHERE isfraud = 1"

CATEGORY_SUBSET = f"SELECT txn_id, type, {MONEY_COLUMNS_SQL}, isfraud FROM txn_log WHERE type = 'TRANSFER'"

TYPE_BRANCH_SPLIT = f"""
    SELECT type, count(*) AS n, {FRAUD_COUNT} AS frauds,
           min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id
    FROM txn_log GROUP BY type"""

RANDOM_SPLIT = f"""
    SELECT txn_id, isfraud, if({draw(13241)} % 10000 < 8000, 'train', 'test') AS split
    FROM txn_log"""

HOLDOUT_SPLIT = f"""
    SELECT txn_id, if(row_number() OVER (ORDER BY {draw(0)}, txn_id) <= ceil(count(*) OVER () / 10),
                      'test', 'train') AS split
    FROM txn_log"""

SPLIT_SUMMARY = f"""
    SELECT side AS split, count(txn_id) AS n, {FRAUD_COUNT} AS frauds,
           count(txn_id) FILTER (isfraud IS NULL OR isfraud NOT IN (0, 1)) AS unlabelled
    FROM (VALUES ('train'), ('test'), ('all')) sides(side)
    LEFT JOIN ({RANDOM_SPLIT}) drawn ON side IN (drawn.split, 'all')
    GROUP BY side"""

FEED_UPSERT = f"""
    SELECT txn_id, {FIELDS_SQL},
           if(txn_id IN (SELECT txn_id FROM txn_log), 'updated', 'inserted') AS origin
    FROM {LATEST_MESSAGES}
    UNION ALL
    SELECT txn_id, {FIELDS_SQL}, 'kept' FROM txn_log ANTI JOIN txn_feed USING (txn_id)"""
