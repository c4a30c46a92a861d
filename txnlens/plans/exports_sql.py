"""DuckDB reference SQL for the queries in ``exports``."""

from txnlens.plans.shared_sql import (
    EXPORT_LINES,
    FEATURE_ORDER,
    FIELDS_SQL,
    FINITE_MONEY,
    try_cast_decimal,
    try_cast_integer,
    feature_gains,
)

_LABELLED = f"(SELECT * FROM {EXPORT_LINES} WHERE len(f) = 11 AND f[10] IN ('0', '1'))"

FEATURE_RANKING_END_TO_END = f"""
    WITH usable AS MATERIALIZED (SELECT *, 0 AS part FROM {_LABELLED} WHERE {FINITE_MONEY})
    SELECT feature, row_number() OVER (ORDER BY gain DESC, {FEATURE_ORDER})::INT AS feature_rank,
           gain, branches
    FROM {feature_gains("usable", "part", digits=5)}"""

FRAUD_PROFILE_END_TO_END = f"""
    WITH labelled AS {_LABELLED}
    SELECT 'type_class' AS section, type, isfraud, count(*) AS n,
           avg(oldbalanceorg) AS mean_oldbalanceorg
    FROM labelled GROUP BY ALL
    UNION ALL
    SELECT 'fraud_type', type, isfraud, count(*), avg(oldbalanceorg)
    FROM labelled WHERE isfraud = 1 GROUP BY ALL
    UNION ALL
    SELECT 'class', NULL, isfraud, count(*), avg(oldbalanceorg) FROM labelled GROUP BY ALL"""

CSV_LOAD = f"SELECT line_id, {FIELDS_SQL} FROM {EXPORT_LINES} WHERE kind = 'record'"

CSV_SCHEMA_INFERENCE = f"""
    WITH texts AS (
        SELECT file_name, unnest({FIELDS_SQL.split(", ")}) AS field, unnest(f) AS text
        FROM {EXPORT_LINES} WHERE kind = 'record'),
    widths AS (
        SELECT *, CASE WHEN text = '' THEN NULL
                       WHEN {try_cast_integer("text")} IS NOT NULL THEN 1
                       WHEN {try_cast_integer("text", "BIGINT")} IS NOT NULL THEN 2
                       WHEN {try_cast_decimal("text")} IS NOT NULL THEN 3 ELSE 4 END AS width
        FROM texts)
    SELECT file_name, field, count(width) AS filled,
           ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS file_type,
           ['int', 'bigint', 'double', 'string'][
               coalesce(max(max(width)) OVER (PARTITION BY field), 4)] AS overall_type
    FROM widths GROUP BY file_name, field"""

CSV_VALIDATION_REPORT = f"""
    SELECT file_name, count(*) AS total_lines,
           count(*) FILTER (verdict = 'blank') AS blank_lines,
           count(*) FILTER (verdict = 'header') AS header_lines,
           count(*) FILTER (verdict = 'malformed') AS malformed_lines,
           count(*) FILTER (verdict = 'label') AS bad_label,
           count(*) FILTER (verdict = 'empty') AS empty_money,
           count(*) FILTER (verdict = 'money') AS bad_money,
           count(*) FILTER (verdict = 'usable') AS usable_lines
    FROM (SELECT file_name,
                 CASE WHEN kind != 'record' THEN kind
                      WHEN f[10] NOT IN ('0', '1') THEN 'label'
                      WHEN '' IN (f[3], f[5], f[6], f[8], f[9]) THEN 'empty'
                      WHEN {FINITE_MONEY} THEN 'usable' ELSE 'money' END AS verdict
          FROM {EXPORT_LINES})
    GROUP BY file_name"""
