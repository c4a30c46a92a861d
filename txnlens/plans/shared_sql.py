"""DuckDB SQL fragments shared by the ``_sql`` modules."""

MONEY_COLUMNS_SQL = (
    "amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest"
)
FIELDS_SQL = (
    "step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest, oldbalancedest, "
    "newbalancedest, isfraud, isflaggedfraud"
)
MONEY_COLUMN_NAMES = MONEY_COLUMNS_SQL.split(", ")
FEATURE_ORDER = (
    f"list_position({['step', 'type', *MONEY_COLUMN_NAMES, 'isflaggedfraud']}, feature)"
)

FINITE_MONEY = " AND ".join(f"isfinite({name})" for name in MONEY_COLUMN_NAMES)
LABELLED = "(SELECT * FROM txn_log WHERE isfraud IN (0, 1))"
TRAINABLE = f"(SELECT * FROM {LABELLED} WHERE {FINITE_MONEY})"
NUMERIC_TRAINABLE = (
    f"(SELECT * FROM {TRAINABLE} WHERE step + isflaggedfraud::BIGINT IS NOT NULL)"
)
LATEST_MESSAGES = """(
    SELECT * FROM txn_feed
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, msg_id DESC) = 1)"""

F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
ACCURACY = "(tp + tn) / nullif(tp + fp + tn + fn, 0)"
REPORT_METRICS = f"""
    coalesce(tp / nullif(tp + fp, 0), 0.1) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0.1) AS recall,
    coalesce((1 + 25e-8) * precision * recall / nullif(25e-8 * precision + recall, 0), 0) AS f_beta,
    {ACCURACY} AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_area"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


FRAUD_COUNT = count_where("isfraud = 1")


def outcomes(prediction: str) -> str:
    """Build the confusion matrix aggregates tp, fp, tn and fn."""
    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return ", ".join(
        f"{count_where(f'isfraud = {label} AND {prediction} = {predicted}')} AS {name}"
        for name, (label, predicted) in cells.items()
    )


def draw(seed: int) -> str:
    return f"('0x' || md5('{seed}:' || txn_id)[:8])::BIGINT"


def entropy(frauds: str, n: str, digits: int | None = None) -> str:
    class_probs = (f"({frauds}) / ({n})", f"(({n}) - ({frauds})) / ({n})")
    terms = (f"if({prob} > 0, -{prob} * log2({prob}), 0)" for prob in class_probs)
    return f"({' + '.join(f'round({term}, {digits})' if digits else term for term in terms)})"


def conditional_entropy(digits: int | None = None) -> str:
    """Build the conditional entropy aggregate. Expects one (n, frauds) row per branch."""
    return f"(sum(n * {entropy('frauds', 'n', digits)}) / sum(n))"


def gain(digits: int | None = None) -> str:
    """Build the information gain aggregate. Expects one (n, frauds) row per branch."""
    return f"round({entropy('sum(frauds)', 'sum(n)', digits)} - {conditional_entropy(digits)}, 9)"


def unpivot_finite_values(relation: str, columns: str = MONEY_COLUMNS_SQL) -> str:
    """Unpivot ``columns`` into ``feature`` and ``value``, keeping only finite values."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest({columns.split(", ")}) AS feature, unnest([{columns}]) AS value
            FROM {relation})
        WHERE isfinite(value))"""


def assign_buckets(relation: str, partition_by: str, k: int | str) -> str:
    """Assign each ``unpivot_finite_values`` row to one of ``k`` quantile buckets per partition."""
    return f"""(
        SELECT *, count(DISTINCT if(is_cut, value, NULL))
                  OVER (PARTITION BY {partition_by} ORDER BY value)::INT AS bucket
        FROM (
            SELECT *, list_contains([(j * size + {k} - 1) // {k} FOR j IN range(1, {k})], place)
                      AS is_cut
            FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY value) AS place,
                         count(*) OVER (PARTITION BY {partition_by}) AS size
                  FROM {relation})))"""


LOG_BUCKETS = assign_buckets(unpivot_finite_values("txn_log"), "feature", 10)
LOG_CUTS = f"(SELECT DISTINCT feature, value AS cut FROM {LOG_BUCKETS} WHERE is_cut)"


def feature_gains(
    relation: str, group_col: str, k: int = 10, digits: int | None = None
) -> str:
    """Compute row count, branch count and information gain per ``group_col`` and tree feature."""
    return f"""(
        SELECT {group_col}, feature, sum(n)::BIGINT AS n, count(*) AS branches, {gain(digits)} AS gain
        FROM (
            SELECT {group_col}, 'type' AS feature, count(*) AS n, {FRAUD_COUNT} AS frauds
            FROM {relation} GROUP BY {group_col}, type
            UNION ALL
            SELECT {group_col}, feature, count(*), {FRAUD_COUNT}
            FROM {assign_buckets(unpivot_finite_values(relation), f"{group_col}, feature", k)}
            GROUP BY {group_col}, feature, bucket)
        GROUP BY {group_col}, feature)"""


def threshold_gains(relation: str, group_col: str) -> str:
    """Compute information gain and left-branch counts per ``group_col`` and numeric threshold."""
    left = f"left_rows * {entropy('left_frauds', 'left_rows')}"
    right = f"(n - left_rows) * {entropy('frauds - left_frauds', 'n - left_rows')}"
    return f"""(
        SELECT *, round({entropy("frauds", "n")} - ({left} + {right}) / n, 9) AS gain
        FROM (
            SELECT {group_col}, feature, (value + lead(value) OVER ascending) / 2 AS threshold,
                   (sum(count(*)) OVER ascending)::BIGINT AS left_rows,
                   (sum({FRAUD_COUNT}) OVER ascending)::BIGINT AS left_frauds,
                   sum(count(*)) OVER whole AS n, sum({FRAUD_COUNT}) OVER whole AS frauds
            FROM {unpivot_finite_values(relation, f"step, {MONEY_COLUMNS_SQL}, isflaggedfraud")}
            GROUP BY {group_col}, feature, value
            WINDOW whole AS (PARTITION BY {group_col}, feature),
                   ascending AS (PARTITION BY {group_col}, feature ORDER BY value))
        WHERE threshold IS NOT NULL)"""


def feature_value_expr(feature_col: str, columns: str = MONEY_COLUMNS_SQL) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {name}" for name in columns.split(", "))
    return f"CASE {feature_col} {cases} END"


def build_routing_ctes(
    relation: str, key: str, models: str = "'wide'", observed: bool = False
) -> str:
    """Build a recursive WITH clause that routes each row through the stored trees.

    ``visits`` contains every node on a row's decision path; ``stops`` contains only the last.
    """
    value = feature_value_expr("v.split_feature")
    in_range = (
        f"{value} BETWEEN c.observed_min AND c.observed_max"
        if observed
        else f"coalesce({value} >= c.lower_bound, true) AND coalesce({value} < c.upper_bound, true)"
    )
    return f"""
    WITH RECURSIVE roots AS (
        SELECT * FROM tree_nodes WHERE parent_id IS NULL AND model IN ({models})
        QUALIFY node_id = min(node_id) OVER (PARTITION BY model)),
    visits AS (
        SELECT r.*, model, node_id, split_feature, prediction, probability, 0 AS move_no,
               NULL::VARCHAR AS feature
        FROM {relation} r, roots
        UNION ALL
        SELECT v.* REPLACE (c.node_id AS node_id, c.split_feature AS split_feature,
                            c.prediction AS prediction, c.probability AS probability,
                            move_no + 1 AS move_no, v.split_feature AS feature)
        FROM visits v JOIN tree_nodes c ON c.parent_id = v.node_id
        WHERE if(v.split_feature = 'type', c.category IS NOT DISTINCT FROM v.type,
                 isfinite({value}) AND {in_range})
        QUALIFY c.node_id = min(c.node_id) OVER (PARTITION BY v.model, v.{key})),
    stops AS (
        SELECT *, NOT EXISTS (FROM tree_nodes c WHERE c.parent_id = visits.node_id) AS is_leaf
        FROM visits QUALIFY move_no = max(move_no) OVER (PARTITION BY model, {key}))"""


def try_cast_integer(expr: str, dtype: str = "INT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {dtype}), NULL)"


def try_cast_decimal(expr: str) -> str:
    matches = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"if({matches} AND isfinite({number}), {number}, NULL)"


EXPORT_LINES = f"""(
    SELECT line_id, file_name, f,
           CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN f[1] = 'step' THEN 'header'
                WHEN len(f) != 11 THEN 'malformed' ELSE 'record' END AS kind,
           {try_cast_integer("f[1]")} AS step, nullif(f[2], '') AS type, {try_cast_decimal("f[3]")} AS amount,
           nullif(f[4], '') AS nameorig,
           {try_cast_decimal("f[5]")} AS oldbalanceorg, {try_cast_decimal("f[6]")} AS newbalanceorig,
           nullif(f[7], '') AS namedest,
           {try_cast_decimal("f[8]")} AS oldbalancedest, {try_cast_decimal("f[9]")} AS newbalancedest,
           {try_cast_integer("f[10]")} AS isfraud, {try_cast_integer("f[11]")} AS isflaggedfraud
    FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, ',')] AS f FROM txn_csv))"""
