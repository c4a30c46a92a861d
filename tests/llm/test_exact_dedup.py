"""Tests for exact deduplication."""

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    run_sql,
)
from txnlens.llm import queries, queries_sql
from txnlens.llm.exact_dedup import SHA256_EXPR, exact_duplicates


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_dedup(spark, sample_dir)
    assert actual.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_same_rows(actual.collect(), run_sql(queries_sql.EXACT_DEDUP, sample_dir))


def test_normalization_only_collapses_whitespace(spark):
    texts = ["a b", "a\tb", "a \r\n\x0b\x0c b", "a b ", "a b\n\n", "A b", "a b", "ab"]
    keep_ids = collect_by_doc_id(
        exact_duplicates(create_docs_df(spark, dict(enumerate(texts)))), "keep_id"
    )
    assert [keep_ids[i] for i in range(8)] == [0, 0, 0, 3, 3, 5, 6, 7]


@pytest.mark.parametrize("digest", [SHA256_EXPR, "length(content)"])
def test_handles_salted_hot_key_and_hash_collisions(spark, digest):
    texts = {i: "hot" if i % 3 == 1 else str(i % 450) for i in range(1800)}
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    actual = exact_duplicates(
        create_docs_df(spark, texts).repartition(9, "doc_id"), digest
    )
    expected = {
        doc_id: (groups[text][0], len(groups[text])) for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(actual, "keep_id", "group_size") == expected


def test_edge_case_rows(spark):
    actual = collect_by_doc_id(
        exact_duplicates(create_edge_case_df(spark)), "keep_id", "group_size"
    )
    singletons = {doc_id: (doc_id, 1) for doc_id in EDGE_CASE_DOCUMENTS}
    assert actual == singletons | {-5: (-5, 2), 0: (-5, 2), 2: (2, 2), 3: (2, 2)}


def test_empty_table(spark):
    assert exact_duplicates(create_docs_df(spark, {})).isEmpty()
