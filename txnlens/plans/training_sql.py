"""DuckDB reference SQL for the exact tree queries in ``training``, unrolled by tree level."""

from txnlens.plans.shared_sql import (
    FEATURE_ORDER,
    FRAUD_COUNT,
    MONEY_COLUMNS_SQL,
    LATEST_MESSAGES,
    NUMERIC_TRAINABLE,
    TRAINABLE,
    assign_buckets,
    draw,
    unpivot_finite_values,
    gain,
    threshold_gains,
    feature_value_expr,
)

_SPLIT_BUCKET = f"{draw(13241)} % 10000"

# A path uses each of the six features at most once.
_MULTIWAY_DEPTH = 6
_BINARY_DEPTH = 4


def _build_multiway_level_ctes(
    depth: int, k: int, node_limit: int, digits: int | None
) -> str:
    """Build the CTEs that derive the next level's rows and nodes from those at ``depth``."""
    node_count_sql = " + ".join(
        f"(SELECT count(*) FROM nodes{i})" for i in range(depth + 1)
    )
    return f"""
    mixed{depth} AS MATERIALIZED (
        SELECT * FROM rows{depth} WHERE node_id IN (SELECT node_id FROM nodes{depth} WHERE frauds % n > 0)),
    options{depth} AS MATERIALIZED (
        SELECT * FROM (
            SELECT txn_id, node_id, used, isfraud, 'type' AS feature, NULL AS value,
                   type AS category,
                   dense_rank() OVER (PARTITION BY node_id ORDER BY type NULLS LAST) AS branch
            FROM mixed{depth}
            UNION ALL
            SELECT txn_id, node_id, used, isfraud, feature, value, NULL,
                   dense_rank() OVER (PARTITION BY node_id, feature ORDER BY bucket)
            FROM {assign_buckets(unpivot_finite_values(f"mixed{depth}"), "node_id, feature", k)})
        WHERE NOT list_contains(used, feature)),
    best{depth} AS (
        SELECT node_id, feature, count(*) AS width, {gain(digits)} AS gain
        FROM (SELECT node_id, feature, branch, count(*) AS n, {FRAUD_COUNT} AS frauds
              FROM options{depth} GROUP BY ALL)
        GROUP BY node_id, feature
        QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY gain DESC, {FEATURE_ORDER}) = 1),
    splits{depth} AS MATERIALIZED (
        SELECT node_id, feature FROM best{depth}
        QUALIFY {node_count_sql} + sum(width) OVER (ORDER BY node_id) - width <= {node_limit}),
    moves{depth} AS MATERIALIZED (
        SELECT *, printf('%s.%04d', node_id, branch - 1) AS child_id
        FROM options{depth} SEMI JOIN splits{depth} USING (node_id, feature)),
    rows{depth + 1} AS MATERIALIZED (
        SELECT r.* REPLACE (child_id AS node_id, list_append(r.used, feature) AS used)
        FROM rows{depth} r JOIN moves{depth} USING (txn_id)),
    nodes{depth + 1} AS MATERIALIZED (
        SELECT child_id AS node_id, m.node_id AS parent_id, category, min(value) AS observed_min,
               max(value) AS observed_max, count(*) AS n, {FRAUD_COUNT} AS frauds
        FROM moves{depth} m GROUP BY ALL)"""


def _build_multiway_tree_ctes(
    condition: str, k: int = 10, node_limit: int = 400, digits: int | None = None
) -> str:
    """Build a WITH clause whose final CTE, ``tree``, fits trainable rows matching ``condition``."""
    depths = range(_MULTIWAY_DEPTH)
    nodes_sql = " UNION ALL BY NAME ".join(
        f"FROM nodes{d}" for d in range(_MULTIWAY_DEPTH + 1)
    )
    splits_sql = " UNION ALL ".join(f"FROM splits{d}" for d in depths)
    return f"""
    WITH RECURSIVE rows0 AS MATERIALIZED (
        SELECT txn_id, type, {MONEY_COLUMNS_SQL}, isfraud, 'r' AS node_id, []::VARCHAR[] AS used
        FROM {TRAINABLE} WHERE {condition}),
    nodes0 AS (SELECT node_id, count(*) AS n, {FRAUD_COUNT} AS frauds FROM rows0 GROUP BY node_id),
    {",".join(_build_multiway_level_ctes(d, k, node_limit, digits) for d in depths)},
    tree AS MATERIALIZED (
        SELECT *, feature AS split_feature, (2 * frauds > n)::INT AS prediction
        FROM ({nodes_sql}) LEFT JOIN ({splits_sql}) USING (node_id))"""


def _build_level_summary_sql(k: int, node_limit: int, train_percent: int) -> str:
    return f"""(
    {_build_multiway_tree_ctes(f"{_SPLIT_BUCKET} < {100 * train_percent}", k, node_limit)}
    SELECT {node_limit} AS node_limit, (len(string_split(node_id, '.')) - 1)::INT AS depth,
           {k} AS buckets, count(*) AS nodes, count(*) - count(feature) AS leaves,
           sum(n)::BIGINT AS n
    FROM tree GROUP BY depth)"""


def _build_binary_level_ctes(depth: int) -> str:
    value = feature_value_expr("feature", f"step, {MONEY_COLUMNS_SQL}, isflaggedfraud")
    return f"""
    splits{depth} AS MATERIALIZED (
        SELECT node_id, feature, threshold FROM {threshold_gains(f"rows{depth}", "node_id")}
        WHERE frauds % n > 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY node_id ORDER BY gain DESC, {FEATURE_ORDER}, threshold)),
    rows{depth + 1} AS MATERIALIZED (
        SELECT r.* REPLACE (node_id || if({value} <= threshold, 'L', 'R') AS node_id)
        FROM rows{depth} r JOIN splits{depth} USING (node_id))"""


MULTIWAY_TREE_FIT = f"""
    {_build_multiway_tree_ctes("true")}
    SELECT node_id, split_feature, category, observed_min, observed_max, n, frauds, prediction
    FROM tree"""

MULTIWAY_TREE_HOLDOUT = f"""
    {_build_multiway_tree_ctes(f"{_SPLIT_BUCKET} < 8000")},
    visits AS (
        SELECT *, 'r' AS node_id FROM {TRAINABLE} WHERE {_SPLIT_BUCKET} >= 8000
        UNION ALL
        SELECT v.* REPLACE (c.node_id AS node_id)
        FROM visits v JOIN tree p USING (node_id) JOIN tree c ON c.parent_id = p.node_id
        WHERE if(p.feature = 'type', c.category IS NOT DISTINCT FROM type,
                 c.observed_min <= {feature_value_expr("p.feature")} OR c.node_id LIKE '%.0000')
        QUALIFY c.node_id = max(c.node_id) OVER (PARTITION BY txn_id))
    SELECT txn_id, prediction, frauds / n AS probability
    FROM (SELECT txn_id, max(node_id) AS node_id FROM visits GROUP BY txn_id)
    JOIN tree USING (node_id)"""

TRAIN_AND_SCORE_NEW_TXNS = f"""
    {_build_multiway_tree_ctes("true", digits=5)},
    visits AS (
        SELECT *, 'r' AS node_id FROM {LATEST_MESSAGES} ANTI JOIN txn_log USING (txn_id)
        UNION ALL
        SELECT v.* REPLACE (c.node_id AS node_id)
        FROM visits v JOIN tree p USING (node_id) JOIN tree c ON c.parent_id = p.node_id
        WHERE if(p.feature = 'type', c.category IS NOT DISTINCT FROM type,
                 {feature_value_expr("p.feature")} BETWEEN c.observed_min AND c.observed_max))
    SELECT txn_id, prediction, frauds / n AS probability
    FROM visits JOIN tree USING (node_id) WHERE feature IS NULL"""

TREE_SETTINGS_SWEEP = " UNION ALL ".join(
    [
        _build_level_summary_sql(10, 400, 80),
        _build_level_summary_sql(5, 200, 90),
        _build_level_summary_sql(5, 50, 90),
    ]
)

BINARY_TREE_FIT = f"""
    WITH rows0 AS MATERIALIZED (SELECT *, 'r' AS node_id FROM {NUMERIC_TRAINABLE}),
    {",".join(_build_binary_level_ctes(d) for d in range(_BINARY_DEPTH))}
    SELECT node_id, feature AS split_feature, threshold, count(*) AS n, {FRAUD_COUNT} AS frauds,
           (avg(isfraud) > 0.5)::INT AS prediction
    FROM ({" UNION ALL ".join(f"FROM rows{d}" for d in range(_BINARY_DEPTH + 1))})
    LEFT JOIN ({" UNION ALL ".join(f"FROM splits{d}" for d in range(_BINARY_DEPTH))})
    USING (node_id)
    GROUP BY ALL"""
