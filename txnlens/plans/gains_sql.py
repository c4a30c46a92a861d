"""DuckDB reference SQL for the queries in ``gains``."""

from txnlens.plans.shared_sql import (
    F1,
    FEATURE_ORDER,
    FRAUD_COUNT,
    LABELLED,
    NUMERIC_TRAINABLE,
    TRAINABLE,
    assign_buckets,
    conditional_entropy,
    entropy,
    feature_gains,
    unpivot_finite_values,
    gain,
    outcomes,
    threshold_gains,
)

RANK_FEATURES = f"""
    WITH usable AS (SELECT *, 0 AS part FROM {TRAINABLE})
    SELECT row_number() OVER (ORDER BY gain DESC, {FEATURE_ORDER})::INT AS feature_rank,
           feature, gain, branches
    FROM {feature_gains("usable", "part")}"""

LABEL_ENTROPY_BY_STEP = f"""
    SELECT step, count(*) AS n, {FRAUD_COUNT} AS frauds, {entropy("frauds", "n")} AS entropy
    FROM {LABELLED} GROUP BY step"""

RECEIVER_BRANCH_ENTROPY = f"""
    SELECT *, entropy * n / sum(n) OVER () AS weighted_entropy
    FROM (SELECT namedest, count(*) AS n, {FRAUD_COUNT} AS frauds, {entropy("frauds", "n")} AS entropy
          FROM {LABELLED} GROUP BY namedest)"""

CATEGORICAL_ENTROPY = f"""
    SELECT feature, count(*) AS categories,
           round({conditional_entropy()}, 9) AS conditional_entropy, {gain()} AS gain
    FROM (SELECT feature, category, count(*) AS n, {FRAUD_COUNT} AS frauds
          FROM (SELECT isfraud, unnest(['type', 'nameorig', 'namedest']) AS feature,
                       unnest([type, nameorig, namedest]) AS category
                FROM {LABELLED})
          GROUP BY ALL)
    GROUP BY feature"""

NUMERIC_ENTROPY = f"""
    WITH per_k AS (SELECT *, unnest([5, 10]) AS k FROM {TRAINABLE})
    SELECT feature, k, count(*)::INT AS buckets,
           round({conditional_entropy()}, 9) AS conditional_entropy
    FROM (SELECT feature, k, bucket, count(*) AS n, {FRAUD_COUNT} AS frauds
          FROM {assign_buckets(unpivot_finite_values("per_k"), "feature, k", "k")} GROUP BY ALL)
    GROUP BY feature, k"""

INFORMATION_GAIN_BY_TYPE = f"""
    SELECT type, feature, sum(n)::BIGINT AS n, {gain()} AS gain
    FROM (SELECT type, feature, bucket, count(*) AS n, {FRAUD_COUNT} AS frauds
          FROM {assign_buckets(unpivot_finite_values(TRAINABLE), "type, feature", 10)} GROUP BY ALL)
    GROUP BY type, feature"""

BEST_FEATURE_BY_DAY = f"""
    WITH dated AS (
        SELECT *, floor((step - 1.0) / 24)::INT AS day_no FROM {TRAINABLE} WHERE step IS NOT NULL)
    SELECT day_no, n, feature, gain FROM {feature_gains("dated", "day_no")}
    QUALIFY row_number() OVER (PARTITION BY day_no ORDER BY gain DESC, {FEATURE_ORDER}) = 1"""

BEST_BINARY_THRESHOLDS = f"""
    WITH usable AS (SELECT *, 0 AS part FROM {NUMERIC_TRAINABLE})
    SELECT feature, threshold, gain, left_rows, left_frauds FROM {threshold_gains("usable", "part")}
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1"""

RULE_FLAG_BASELINE = f"""
    WITH sides AS (
        SELECT count(*) AS n, {FRAUD_COUNT} AS frauds
        FROM {LABELLED} WHERE isflaggedfraud IN (0, 1) GROUP BY isflaggedfraud)
    SELECT total - tp - fp - tn - fn AS left_out, tp, fp, tn, fn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {F1} AS f1,
           (SELECT coalesce({gain()}, 0) FROM sides) AS gain
    FROM (SELECT count(*) AS total, {outcomes("isflaggedfraud")} FROM txn_log)"""
