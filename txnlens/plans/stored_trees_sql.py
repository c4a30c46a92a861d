"""DuckDB reference SQL for the queries in ``stored_trees``."""

from txnlens.plans.shared_sql import (
    F1,
    FRAUD_COUNT,
    LABELLED,
    MONEY_COLUMNS_SQL,
    MONEY_COLUMN_NAMES,
    LATEST_MESSAGES,
    REPORT_METRICS,
    outcomes,
    build_routing_ctes,
    feature_value_expr,
)

_NODES_CTE = """
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT *, NOT EXISTS (FROM tree_nodes c WHERE c.parent_id = n.node_id) AS is_leaf
        FROM tree_nodes n),
    paths AS MATERIALIZED (
        SELECT node_id, [node_id] AS path FROM tree_nodes WHERE parent_id IS NULL
        UNION ALL
        SELECT c.node_id, list_append(path, c.node_id)
        FROM paths p JOIN tree_nodes c ON c.parent_id = p.node_id)"""

TREE_LEAVES = f"""{_NODES_CTE}
    SELECT node_id, model, (len(path) - 1)::INT AS depth, prediction, probability
    FROM nodes JOIN paths USING (node_id) WHERE is_leaf"""

TREE_LEAF_RULES = f"""{_NODES_CTE}
    SELECT leaf_id, depth::INT AS depth, s.model, s.prediction, p.split_feature AS feature,
           c.category, c.observed_min, c.observed_max
    FROM (SELECT node_id AS leaf_id, model, prediction, unnest(path) AS step_id,
                 unnest(range(len(path))) AS depth
          FROM nodes JOIN paths USING (node_id) WHERE is_leaf) s
    LEFT JOIN tree_nodes c ON c.node_id = if(depth > 0, step_id, NULL)
    LEFT JOIN tree_nodes p ON p.node_id = c.parent_id"""

TREE_EDGES = f"""{_NODES_CTE}
    SELECT c.node_id, c.parent_id, c.model, p.split_feature AS feature,
           c.category, c.observed_min, c.observed_max,
           if(is_leaf, NULL, c.split_feature) AS next_feature,
           if(is_leaf, c.prediction, NULL) AS leaf_class
    FROM nodes c JOIN tree_nodes p ON p.node_id = c.parent_id"""

TREE_STRUCTURE_CHECK = f"""{_NODES_CTE},
    ranged AS (FROM tree_nodes WHERE NOT isnan(observed_min) AND NOT isnan(observed_max)),
    clashing AS (
        SELECT a.node_id FROM ranged a JOIN ranged b USING (parent_id)
        WHERE a.node_id != b.node_id
          AND greatest(a.observed_min, b.observed_min) <= least(a.observed_max, b.observed_max))
    SELECT *, unreachable + bad_splits + overlapping = 0 AS is_valid
    FROM (
        SELECT model, count(*) AS nodes, count(*) - count(parent_id) AS roots,
               count(*) FILTER (parent_id NOT IN (SELECT node_id FROM tree_nodes)) AS orphans,
               count(*) - count(path) AS unreachable,
               count(*) FILTER (if(is_leaf, split_feature IS NOT NULL, NOT list_contains(
                   {["type", *MONEY_COLUMN_NAMES]}, coalesce(split_feature, '')))) AS bad_splits,
               count(*) FILTER (node_id IN (FROM clashing)) AS overlapping,
               (max(len(path)) - 1)::INT AS max_depth
        FROM nodes LEFT JOIN paths USING (node_id) GROUP BY model)"""

SCORE_ALL_ROWS = f"""{build_routing_ctes("txn_log", "txn_id")}
    SELECT txn_id, node_id, prediction, probability FROM stops"""

SCORE_AND_EVALUATE_TREES = f"""
    {build_routing_ctes(LABELLED, "txn_id", "'wide', 'medium', 'small', 'stub'", observed=True)}
    SELECT *, {REPORT_METRICS}
    FROM (SELECT model, count(*) FILTER (NOT is_leaf) AS unscored,
                 {outcomes("is_leaf AND stops.prediction")}
          FROM roots LEFT JOIN stops USING (model) GROUP BY model)"""

SCORE_OBSERVED_RANGES = f"""{build_routing_ctes("txn_log", "txn_id", "'medium'", observed=True)}
    SELECT txn_id, prediction::DOUBLE AS predict, isfraud AS label FROM stops WHERE is_leaf"""

SCORE_FOREST = f"""
    WITH RECURSIVE visits AS (
        SELECT txn_id, node_id AS root_id, node_id, 0 AS move_no
        FROM txn_log, tree_nodes WHERE model = 'forest' AND parent_id IS NULL
        UNION ALL
        SELECT txn_id, root_id, min(c.node_id), move_no + 1
        FROM (SELECT *, {feature_value_expr("split_feature")} AS value
              FROM visits JOIN txn_log USING (txn_id) JOIN tree_nodes USING (node_id)) v
        JOIN tree_nodes c ON c.parent_id = v.node_id
        WHERE if(v.split_feature = 'type', c.category IS NOT DISTINCT FROM type,
                 isfinite(value) AND coalesce(value >= c.lower_bound, true)
                                 AND coalesce(value < c.upper_bound, true))
        GROUP BY txn_id, root_id, move_no)
    SELECT txn_id, avg(n.probability) AS probability, sum(n.prediction)::INT AS votes,
           (round(avg(n.probability), 9) > 0.5)::INT AS prediction
    FROM (SELECT txn_id, arg_max(node_id, move_no) AS node_id FROM visits GROUP BY txn_id, root_id)
    JOIN tree_nodes n USING (node_id) GROUP BY txn_id"""

TREE_NODE_TRAFFIC = f"""{build_routing_ctes(LABELLED, "txn_id")},
    tree AS (
        SELECT node_id FROM roots
        UNION ALL SELECT c.node_id FROM tree JOIN tree_nodes c ON c.parent_id = tree.node_id)
    SELECT node_id, count(txn_id) AS n, {FRAUD_COUNT} AS frauds,
           (SELECT count(*) FROM stops WHERE stops.node_id = tree.node_id) AS stopped,
           (avg(isfraud) > 0.5)::INT AS majority
    FROM tree LEFT JOIN visits USING (node_id) GROUP BY node_id"""

TREE_DEPTH_OUTCOMES = f"""{build_routing_ctes(LABELLED, "txn_id")}
    SELECT *, {F1} AS f1
    FROM (SELECT depth_limit, {outcomes("prediction")}
          FROM (SELECT * FROM (SELECT unnest(range(7))::INT AS depth_limit FROM roots)
                LEFT JOIN visits ON move_no <= depth_limit
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY depth_limit, txn_id ORDER BY move_no DESC))
          GROUP BY depth_limit)"""

UNSCORED_ROWS_REPORT = f"""{build_routing_ctes("txn_log", "txn_id", observed=True)}
    SELECT node_id,
           CASE WHEN split_feature = 'type' THEN 'unseen_type'
                WHEN isfinite({feature_value_expr("split_feature")}) THEN 'outside_ranges'
                WHEN list_contains({MONEY_COLUMN_NAMES}, split_feature) THEN 'missing_value'
                ELSE 'bad_split' END AS reason,
           count(*) AS n, {FRAUD_COUNT} AS frauds
    FROM stops WHERE NOT is_leaf GROUP BY ALL"""

ALERT_DECISION_PATHS = f"""{build_routing_ctes("txn_log", "txn_id")}
    SELECT txn_id, move_no, node_id, feature, {feature_value_expr("feature")} AS tested_value, probability
    FROM visits WHERE move_no > 0 AND txn_id IN (SELECT txn_id FROM stops WHERE prediction = 1)"""

DAILY_REVIEW_QUEUE = f"""{build_routing_ctes("txn_log", "txn_id")}
    SELECT floor((step - 1.0) / 24)::INT AS day_no,
           row_number() OVER (
               PARTITION BY day_no
               ORDER BY probability DESC, if(isfinite(amount), amount, NULL) DESC NULLS LAST, txn_id
           )::INT AS queue_rank,
           txn_id, probability
    FROM stops WHERE step IS NOT NULL QUALIFY queue_rank <= 20"""

_LOG_AND_FEED_ROWS = f"""(
    SELECT txn_id, type, {MONEY_COLUMNS_SQL}, 'log' || txn_id AS row_key, true AS logged FROM txn_log
    UNION ALL SELECT txn_id, type, {MONEY_COLUMNS_SQL}, 'feed' || txn_id, false FROM {LATEST_MESSAGES})"""

RESCORE_UPSERT = f"""{build_routing_ctes(_LOG_AND_FEED_ROWS, "row_key")}
    SELECT txn_id, o.prediction AS old_prediction, n.prediction AS new_prediction, n.node_id
    FROM (FROM stops WHERE NOT logged) n LEFT JOIN (FROM stops WHERE logged) o USING (txn_id)"""
