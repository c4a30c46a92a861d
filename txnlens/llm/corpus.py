"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import aggregate, broadcast_if_small, project
from txnlens.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Holdout split: a third of the documents are excluded from classifier training for evaluation.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

# Sanitised document text used by the operators: never null and always valid UTF-8.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting and casting the ``SCHEMAS`` columns present."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    types = dict(column.split() for column in SCHEMAS[name].split(", "))
    return project(
        df, **{c: f"CAST({c} AS {types[c]})" for c in df.columns if c in types}
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results could not reference them. Among rows that share
    an id, the one whose text sorts last is kept. The check for duplicates shuffles only the ids.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    if aggregate(valid_docs, ["doc_id"], n="count(*)").filter("n > 1").isEmpty():
        return valid_docs
    max_row_expr = "max_by(struct(*), struct(text, to_json(struct(*))))"
    return aggregate(valid_docs, ["doc_id"], chosen=max_row_expr).select("chosen.*")


def select_texts(docs: DataFrame) -> DataFrame:
    return project(docs, doc_id="bigint(doc_id)", text=TEXT_EXPR)


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in the materialised table ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in the materialised table ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup = broadcast_if_small(project(ids, listed_id="doc_id"), ids.count())
    return docs.join(lookup, docs["doc_id"] == lookup["listed_id"], how)
