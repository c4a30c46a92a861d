"""DuckDB reference SQL for the queries in ``profiles``."""

from txnlens.plans.shared_sql import (
    FRAUD_COUNT,
    LABELLED,
    MONEY_COLUMNS_SQL,
    MONEY_COLUMN_NAMES,
)

CLASS_COUNTS = "SELECT isfraud, count(*) AS n FROM txn_log GROUP BY ALL"

CATEGORY_LABEL_COUNTS = "SELECT type, isfraud, count(*) AS n FROM txn_log GROUP BY ALL"

POSITIVE_COUNTS = f"SELECT * FROM ({CATEGORY_LABEL_COUNTS}) WHERE isfraud = 1"

POSITIVE_MEAN = """
    SELECT count(*) AS n, avg(oldbalanceorg) AS mean_value
    FROM txn_log WHERE isfraud = 1 AND isfinite(oldbalanceorg)"""

DISTINCT_VALUES = "SELECT DISTINCT type FROM txn_log"

CLASS_MONEY_PROFILE = f"""
    SELECT isfraud, feature, count(value) AS n, count(*) - count(value) AS missing,
           count(*) FILTER (value = 0) AS zeros,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT isfraud, unnest({MONEY_COLUMN_NAMES}) AS feature,
                 unnest([if(isfinite(x), x, NULL) FOR x IN [{MONEY_COLUMNS_SQL}]]) AS value
          FROM {LABELLED})
    GROUP BY ALL"""

TOP_FRAUD_RECEIVERS = f"""
    SELECT namedest, row_number() OVER (ORDER BY frauds DESC, namedest)::INT AS receiver_rank,
           frauds, n, fraud_amount
    FROM (SELECT namedest, {FRAUD_COUNT} AS frauds, count(*) AS n,
                 coalesce(sum(amount) FILTER (isfraud = 1 AND isfinite(amount)), 0) AS fraud_amount
          FROM txn_log GROUP BY namedest)
    WHERE namedest IS NOT NULL AND frauds > 0
    QUALIFY receiver_rank <= 100"""

SENDER_MAJORITY_CLASS = f"""
    SELECT nameorig, count(*) AS n, {FRAUD_COUNT} AS frauds, (avg(isfraud) > 0.5)::INT AS majority,
           min(isfraud) = max(isfraud) AS is_pure
    FROM {LABELLED} GROUP BY nameorig"""
