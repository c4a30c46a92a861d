"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.helpers import create_df
from txnlens.llm.corpus import SCHEMAS
from txnlens.llm.tokenizing import Vocabulary
from txnlens.operators.frames import project

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt _salts batch bucket component_id content digest doc_ids kept keep_id label lang_pred "
    "listed_id n n_tokens node piece score seed signature size spans start chosen"
).split()

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: object, n_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_word_edits(text: str, seed: object, positions: Iterable[int]) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{random.Random(repr((seed, position))).getrandbits(40)}"
    return " ".join(words)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def build_shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


LONG_TEXT = generate_text("long", 60_000)

# Expected contents of ``create_edge_case_df`` after deduplicating by ID and dropping null IDs.
EDGE_CASE_DOCUMENTS = {
    -5: None,
    0: "",
    1: " \t\n ",
    2: LONG_TEXT,
    3: LONG_TEXT,
    4: "Ünï 語 \U0001f4b8 \x00 <|endoftext|>",
    5: "one row that comes twice",
    6: "the greater of two texts",
    7: "y" * 100_000,
    2**62: "word",
}


def create_docs_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", texts.items())


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_DOCUMENTS`` plus a duplicate row, duplicate ID, null ID and conflicting columns."""
    extra_rows = [
        (5, EDGE_CASE_DOCUMENTS[5]),
        (6, "a lesser text"),
        (None, "a row without an id"),
    ]
    df = create_df(
        spark, "doc_id bigint, text string", [*extra_rows, *EDGE_CASE_DOCUMENTS.items()]
    )
    return project(
        df, "*", lang="string(NULL)", **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'")
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its value, or to a tuple for multiple columns. IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def to_document_rows(texts: Mapping[int, str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def token_ids(
    texts: Mapping[int, str | None], vocabulary: Vocabulary
) -> dict[int, list[int]]:
    """Encode each full text directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, vocabulary.end_id]
        for doc_id, encoding in zip(texts, encodings)
    }
