"""Five small tables covering every kind of dirty data the library must handle.

All data is synthetic, including the malformed export lines and invalid trees.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnlens.schema import FIELDS, MONEY_COLUMNS
from txnlens.sources.tables import SCHEMAS

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,"
    "newbalanceDest,isFraud,isFlaggedFraud"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TYPES = ["TRANSFER", "CASH_OUT", "PAYMENT"]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "transfer",
    "DÉBIT",
    "it's",
    "a\\b",
    "${x}",
    "null",
]
_EDGE_CASE_STRINGS += [
    "__HIVE_DEFAULT_PARTITION__",
    "a/b=c",
    "X" * 3000,
    "～",
    "\U0001f4b8",
]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -5.0,
    1e-300,
    999999999999.99,
]
_EDGE_CASE_FIELDS = [
    "",
    " ",
    " 7 ",
    "\t7",
    "+1",
    "01",
    "1.0",
    "2",
    "-.5",
    "5.",
    ".",
    "1e3",
    "1e",
]
_EDGE_CASE_FIELDS += [
    "1e999",
    "NaN",
    "Infinity",
    "77d",
    "0x1p3",
    "１２",
    "true",
    '"1"',
    "1\n",
    "step",
]
_EDGE_CASE_FIELDS += [
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "1" * 400,
    "1E-400",
]
_EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",",
    HEADER,
    " step ,x",
    "connection reset",
    "," * 10,
    "," * 500,
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1, size: int = 700) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    txn_log = [
        {"txn_id": 3 * i - 30, **_generate_transaction(rng)} for i in range(size)
    ]
    txn_log += [{**row, "txn_id": 2**62 + i} for i, row in enumerate(txn_log[:20])]
    return {
        "txn_log": txn_log,
        "txn_csv": _generate_export_lines(rng, size),
        "txn_feed": _generate_messages(rng, size),
        "scored_txns": _scores(rng, size),
        "tree_nodes": _generate_tree_nodes(rng),
    }


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, rate: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else value


def _generate_transaction(rng: random.Random) -> dict:
    amounts = {
        c: rng.choice([0.0, rng.randrange(11) * 10.0, rng.random() * 100])
        for c in MONEY_COLUMNS
    }
    is_fraud = rng.random() < (0.7 if amounts["amount"] > 60 else 0.1)
    return {
        "step": _maybe_inject_edge_case(
            rng, rng.randrange(1, 600), [None, 0, -30, 2**31 - 1, -(2**31)]
        ),
        "type": _maybe_inject_edge_case(
            rng, rng.choice(_TYPES), _EDGE_CASE_STRINGS, 0.2
        ),
        "nameorig": _maybe_inject_edge_case(
            rng, f"C{rng.randrange(200)}", _EDGE_CASE_STRINGS, 0.1
        ),
        "namedest": _maybe_inject_edge_case(
            rng, f"C{rng.choice([0, rng.randrange(400)])}", _EDGE_CASE_STRINGS, 0.2
        ),
        "isfraud": _maybe_inject_edge_case(rng, int(is_fraud), [None, 2, -1], 0.08),
        "isflaggedfraud": _maybe_inject_edge_case(
            rng, int(is_fraud and rng.random() < 0.2), [None, 1, 5]
        ),
        **{
            name: _maybe_inject_edge_case(rng, value, _EDGE_CASE_AMOUNTS)
            for name, value in amounts.items()
        },
    }


def _generate_export_lines(rng: random.Random, size: int) -> list[dict]:
    lines = [("only_header.csv", HEADER), ("no_values.csv", "," * 10)]
    lines += [
        (f"one_{i}.csv", f"1,{f'{text},' * 9}0")
        for i, text in enumerate(_EDGE_CASE_FIELDS)
    ]
    for _ in range(size):
        row = _generate_transaction(rng)
        fields = [
            _maybe_inject_edge_case(
                rng, "" if row[c] is None else str(row[c]), _EDGE_CASE_FIELDS
            )
            for c in FIELDS
        ]
        line = _maybe_inject_edge_case(
            rng, ",".join(fields), [*_EDGE_CASE_LINES, ",".join(fields[:-1])], 0.1
        )
        lines.append((rng.choice(["a.csv", "A.csv", "a.csv "]), line))
    return [
        {"line_id": i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(lines)
    ]


def _generate_messages(rng: random.Random, size: int) -> list[dict]:
    messages = [
        {
            "msg_id": msg_id,
            "txn_id": rng.choice([6, rng.randrange(150), rng.randrange(150)]),
            "sent_at": datetime(2024, 4, 1) + timedelta(days=rng.randrange(5)),
            **_generate_transaction(rng),
            **rng.choice([{}, {"isfraud": None}]),
        }
        for msg_id in range(size)
    ]
    messages += rng.choices(messages, k=size // 10) + [messages[0]] * (size // 2)
    rng.shuffle(messages)
    return messages


def _scores(rng: random.Random, size: int) -> list[dict]:
    scorers = {
        "good": lambda is_fraud: rng.random() ** (0.3 if is_fraud else 3),
        "Good": lambda is_fraud: round(rng.random() ** (0.5 if is_fraud else 2), 1),
        "crowded": lambda is_fraud: 0.5
        + 1e-12 * rng.random() ** (0.3 if is_fraud else 3),
        "constant": lambda is_fraud: 0.25,
        "négatif": lambda is_fraud: -rng.random() - is_fraud,
    }
    rows = [
        (1, "unscored", None, None, None),
        (2, "no_fraud", 0, 1.0, 0.5),
        (3, "no_fraud", 0, 0.0, 0.5001),
        (4, "all_wrong", 1, 0.0, 0.1),
        (5, "all_wrong", 0, 1.0, 1.0),
    ]
    for _ in range(2 * size):
        model, is_fraud = rng.choice(list(scorers)), rng.random() < 0.2
        score = scorers[model](is_fraud)
        label = _maybe_inject_edge_case(rng, int(is_fraud), [None, 2])
        prediction = _maybe_inject_edge_case(
            rng, float(score > 0.5), [None, math.nan, 0.5, -0.0]
        )
        txn_id = rng.choice([6, rng.randrange(300), rng.randrange(300)])
        rows.append(
            (
                txn_id,
                model,
                label,
                prediction,
                _maybe_inject_edge_case(rng, score, _EDGE_CASE_AMOUNTS),
            )
        )
    columns = ("txn_id", "model", "isfraud", "predictedfraud", "score")
    return [dict(zip(columns, row)) for row in rows]


def _generate_tree_nodes(rng: random.Random) -> list[dict]:
    node_ids = iter(rng.sample(range(-500, 5000), 3000))
    nodes = []

    def add_subtree(
        model: str, parent_id: int | None, height: int, **overrides: object
    ) -> None:
        low = rng.randrange(-2, 8) * 10.0
        high = low + rng.randrange(-1, 9) * 10.0
        feature = _maybe_inject_edge_case(
            rng, rng.choice(["type", *MONEY_COLUMNS]), [None, "Amount", "step"], 0.15
        )
        node = {
            "node_id": next(node_ids),
            "model": model,
            "parent_id": parent_id,
            "split_feature": (
                feature if height else _maybe_inject_edge_case(rng, None, ["amount"])
            ),
            "category": _maybe_inject_edge_case(
                rng, rng.choice(_TYPES), _EDGE_CASE_STRINGS, 0.4
            ),
            "observed_min": _maybe_inject_edge_case(
                rng, low, [None, math.nan, -math.inf], 0.1
            ),
            "observed_max": _maybe_inject_edge_case(rng, high, [None, math.inf], 0.1),
            "lower_bound": _maybe_inject_edge_case(rng, low, [None, -math.inf], 0.25),
            "upper_bound": _maybe_inject_edge_case(rng, high, [None, math.inf], 0.25),
            "prediction": rng.randrange(2),
            "probability": rng.random(),
            **overrides,
        }
        nodes.append(node)
        for _ in range(rng.randrange(3, 6) if height else 0):
            child_model = _maybe_inject_edge_case(rng, model, ["stray"])
            add_subtree(
                child_model,
                node["node_id"],
                _maybe_inject_edge_case(rng, height - 1, [0], 0.2),
            )

    add_subtree("wide", None, 4, node_id=-1000, split_feature="amount")
    add_subtree("wide", None, 1)
    add_subtree("medium", None, 2, split_feature="type")
    add_subtree("stub", None, 0)
    add_subtree("small", 9999, 1)
    add_subtree("draft", 7001, 1, node_id=7000)
    add_subtree("draft", 7000, 1, node_id=7001)
    add_subtree("draft", 7002, 0, node_id=7002)
    for height in (0, 1, 2, 2, 3):
        add_subtree("forest", None, height)
    add_subtree("forest", None, 2, split_feature="type")
    for depth in range(40):
        add_subtree(
            "chain", 8000 + depth - 1 if depth else None, 0, node_id=8000 + depth
        )
    return nodes
