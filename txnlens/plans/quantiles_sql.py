"""DuckDB reference SQL for the queries in ``quantiles``."""

from txnlens.plans.shared_sql import (
    LABELLED,
    LOG_BUCKETS,
    LOG_CUTS,
    MONEY_COLUMNS_SQL,
    LATEST_MESSAGES,
    TRAINABLE,
    assign_buckets,
    unpivot_finite_values,
)

QUANTILE_CUTS = f"""
    SELECT feature, bucket AS cut_no, value AS cut, min(place) - 1 AS rows_below
    FROM {LOG_BUCKETS} GROUP BY ALL HAVING bool_or(is_cut)"""

QUANTILE_BUCKETS = f"SELECT txn_id, feature, bucket FROM {LOG_BUCKETS}"

BUCKET_CLASS_COUNTS = f"""
    SELECT feature, bucket, isfraud, count(*) AS row_count
    FROM {assign_buckets(unpivot_finite_values(LABELLED), "feature", 10)} GROUP BY ALL"""

BUCKET_RANGES_BY_TYPE = f"""
    SELECT type, feature, bucket, min(value) AS observed_min, max(value) AS observed_max,
           count(*) AS row_count
    FROM {assign_buckets(unpivot_finite_values("txn_log"), "type, feature", 5)} GROUP BY ALL"""

BUCKET_SUBSET = f"""
    SELECT txn_id, type, {MONEY_COLUMNS_SQL}, isfraud
    FROM {assign_buckets(unpivot_finite_values(TRAINABLE, "amount"), "type", 10)}
    WHERE type = 'TRANSFER' QUALIFY bucket = max(bucket) OVER ()"""

BUCKET_DRIFT = f"""
    WITH cuts AS MATERIALIZED {LOG_CUTS},
    transactions AS (
        SELECT {MONEY_COLUMNS_SQL}, false AS is_new FROM txn_log
        UNION ALL
        SELECT {MONEY_COLUMNS_SQL}, true FROM {LATEST_MESSAGES} ANTI JOIN txn_log USING (txn_id)),
    placed AS (
        SELECT feature, is_new,
               (SELECT count(*) FROM cuts WHERE feature = v.feature AND cut <= value)::INT AS bucket
        FROM {unpivot_finite_values("transactions")} v SEMI JOIN cuts USING (feature))
    SELECT *, log_rows / nullif(sum(log_rows) OVER (PARTITION BY feature), 0) AS log_share,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY feature), 0) AS new_share
    FROM (SELECT feature, bucket, count(*) FILTER (NOT is_new) AS log_rows,
                 count(*) FILTER (is_new) AS new_rows
          FROM placed GROUP BY ALL)"""
