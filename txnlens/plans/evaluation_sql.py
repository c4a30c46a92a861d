"""DuckDB reference SQL for the queries in ``evaluation``."""

from txnlens.plans.shared_sql import ACCURACY, F1, FRAUD_COUNT, REPORT_METRICS, outcomes

OUTCOMES_PER_MODEL = f"""(
    SELECT model, total - tp - fp - tn - fn AS left_out, tp, fp, tn, fn
    FROM (SELECT model, count(*) AS total, {outcomes("predictedfraud")}
          FROM scored_txns GROUP BY model))"""

_VALID_SCORES = "(FROM scored_txns WHERE isfraud IN (0, 1) AND isfinite(score))"

_OUTCOMES_PER_THRESHOLD = f"""(
    SELECT model, score AS threshold,
           (sum(frauds) OVER descending)::BIGINT AS tp, (sum(honest) OVER descending)::BIGINT AS fp,
           (sum(honest) OVER whole)::BIGINT - fp AS tn, (sum(frauds) OVER whole)::BIGINT - tp AS fn
    FROM (SELECT model, score, sum(isfraud) AS frauds, sum(1 - isfraud) AS honest
          FROM {_VALID_SCORES} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model), descending AS (PARTITION BY model ORDER BY score DESC))"""

CONFUSION_COUNTS = """
    SELECT model, predictedfraud AS predict, isfraud AS label, count(*) AS n
    FROM scored_txns WHERE NOT isnan(predictedfraud) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY model, label), 0) AS share
    FROM (SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
                 unnest([tn, fp, fn, tp]) AS n
          FROM {OUTCOMES_PER_MODEL})"""

PRECISION_RECALL_REPORT = f"SELECT *, {REPORT_METRICS} FROM {OUTCOMES_PER_MODEL}"

F1_LEADERBOARD = f"""
    SELECT model, row_number() OVER (ORDER BY round({F1}, 9) DESC, model)::INT AS model_rank,
           tp + fp + tn + fn AS n, {F1} AS f1, {ACCURACY} AS accuracy,
           (tn + fp) / n AS baseline_accuracy
    FROM {OUTCOMES_PER_MODEL} WHERE n > 0"""

# ROC AUC via the Mann-Whitney U statistic, computed from the mean ranks of the fraud scores.
ROC_AREA_OF_SCORES = f"""
    SELECT model, {FRAUD_COUNT} AS frauds, count(*) FILTER (isfraud = 0) AS honest,
           (sum(isfraud * mean_rank) - frauds * (frauds + 1) / 2) / nullif(frauds * honest, 0)
               AS roc_area
    FROM (SELECT DISTINCT model FROM scored_txns)
    LEFT JOIN (SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
                         + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mean_rank
               FROM {_VALID_SCORES}) USING (model)
    GROUP BY model"""

ROC_CURVE = f"""
    SELECT model, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
           tp / (tp + fp) AS precision
    FROM {_OUTCOMES_PER_THRESHOLD}"""

BEST_THRESHOLD = f"""
    SELECT *, {F1} AS f1 FROM {_OUTCOMES_PER_THRESHOLD}
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(f1, 9) DESC, threshold DESC) = 1"""

METRICS_BY_TYPE = f"""
    SELECT model, type, {outcomes("predictedfraud")}, tp / nullif(tp + fn, 0) AS recall,
           sum(if(isfinite(amount), amount * isfraud * predictedfraud, 0)) AS caught_amount,
           sum(if(isfinite(amount), amount * isfraud * (1 - predictedfraud), 0)) AS missed_amount
    FROM scored_txns JOIN (SELECT txn_id, type, amount FROM txn_log) USING (txn_id)
    WHERE isfraud IN (0, 1) AND predictedfraud IN (0, 1) GROUP BY model, type"""

MODEL_AGREEMENT = """
    WITH verdicts AS (
        SELECT txn_id, model, max(predictedfraud) = 1 AS alert
        FROM scored_txns WHERE predictedfraud IN (0, 1) GROUP BY ALL)
    SELECT a.model AS model_a, b.model AS model_b,
           count(*) FILTER (a.alert AND b.alert) AS both_alert,
           count(*) FILTER (a.alert AND NOT b.alert) AS only_a,
           count(*) FILTER (b.alert AND NOT a.alert) AS only_b,
           count(*) FILTER (NOT a.alert AND NOT b.alert) AS neither,
           avg((a.alert = b.alert)::INT) AS agreement
    FROM verdicts a JOIN verdicts b ON a.txn_id = b.txn_id AND a.model < b.model GROUP BY ALL"""
