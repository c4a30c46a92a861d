"""Tests for line deduplication and levelled compaction of the line index."""

import pytest

from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_document_rows,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    run_sql,
    write_corpus,
)
from txnlens.llm import queries, queries_sql
from txnlens.llm.line_dedup import add_and_clean_batch, drop_repeated_lines
from txnlens.llm.line_index import LineIndex


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    variants = ["Sign in", " sign IN\r", "\tSIGN IN \x0b"]
    accented = ["ÉTÉ\nÄB", "éTÉ\nÄb"]
    synthetic_docs = {
        -i: f"{variants[i % 3]}\n\n own {i}\n{accented[i % 2]}" for i in range(1, 11)
    }
    synthetic_docs |= {-20 - i: "only nine\nonly nine\n" for i in range(9)} | {
        -40: None,
        -41: "sign in",
    }
    sample_docs = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    data_dir = write_corpus(
        tmp_path, documents=to_document_rows(sample_docs | synthetic_docs)
    )
    actual = queries.line_dedup(spark, data_dir).collect()
    assert_same_rows(actual, run_sql(queries_sql.LINE_DEDUP, data_dir))
    counts = {row.doc_id: (row.n_lines, row.n_dropped) for row in actual}
    assert [counts[i] for i in (-1, -20, -40, -41)] == [(5, 2), (3, 0), (1, 0), (1, 1)]


def test_edge_case_rows(spark):
    actual = collect_by_doc_id(
        drop_repeated_lines(create_edge_case_df(spark), min_docs=2, batches=1), "text"
    )
    assert actual == {i: text or "" for i, text in EDGE_CASE_DOCUMENTS.items()} | {
        2: "",
        3: "",
    }


def test_empty_table(spark):
    assert drop_repeated_lines(create_docs_df(spark, {}), batches=3).isEmpty()


def test_incremental_dedup_uses_line_counts_from_earlier_batches(spark, tmp_path):
    def clean_batch(batch_id, texts):
        index = LineIndex(spark, str(tmp_path / "it's here"), min_docs=3, buckets=2)
        return collect_by_doc_id(
            add_and_clean_batch(index, batch_id, create_docs_df(spark, texts)), "text"
        )

    assert clean_batch(0, {1: "menu\na", 2: "b\nmenu"}) == {1: "menu\na", 2: "b\nmenu"}
    assert clean_batch(1, {3: "a\nmenu\nc"}) == {3: "a\nc"}


def test_runs_are_compacted_by_level_and_merged_without_a_shuffle(spark, tmp_path):
    levels = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        index = LineIndex(
            spark, str(tmp_path), min_docs=4, runs_per_level=2, buckets=2 + batch_id
        )
        index.add(
            batch_id,
            spark.range(batch_id, 6).selectExpr("binary(string(id)) AS line_hash"),
        )
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1], [1, 0], [2], [2, 0]]
    assert collect_sorted_rows(index.boilerplate()) == [(b"3",), (b"4",), (b"5",)]
    assert "Exchange" not in get_physical_plan(index.boilerplate())
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="min_docs=4"):
        LineIndex(spark, str(tmp_path), min_docs=5)
