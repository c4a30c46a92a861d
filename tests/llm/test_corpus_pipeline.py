"""Tests for the corpus pipeline, using synthetic documents."""

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_document_rows,
    create_edge_case_df,
    generate_text,
    apply_word_edits,
    write_corpus,
)
from txnlens.sources.scratch import store


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_drops_bad_documents_and_packs_clean_ones(spark, tmp_path):
    clean_docs = {i: generate_text(i, 100 + i) for i in range(200)}
    low_quality_docs = {
        200 + i: generate_text(-i - 1, 150).upper().replace(" ", "!! ")
        for i in range(40)
    }
    benchmark_text = generate_text("item", 30)
    duplicate_or_contaminated_docs = {
        300: clean_docs[1].replace(" ", "  ", 1),
        301: apply_word_edits(clean_docs[2], 1, [50]),
        302: f"{generate_text('host', 150)} {apply_word_edits(benchmark_text, 1, [10, 20])}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=to_document_rows(
            clean_docs | low_quality_docs | duplicate_or_contaminated_docs
        ),
        labels=[{"doc_id": i, "quality": 1} for i in range(0, 200, 2)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, data_dir)) == set(clean_docs)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, benchmark=[{"item_id": 1, "text": LONG_TEXT[-200:]}]
    )
    docs = create_edge_case_df(spark)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_edge_case_df(spark).dtypes
        input_ids = collect_doc_ids(docs)
        docs = store(stage(spark, docs, data_dir), "test")
        dropped_by_stage[name] = input_ids - collect_doc_ids(docs)
    assert dropped_by_stage == {
        "quality_classifier": set(),
        "exact_dedup": {None, 0, 3},
        "near_dedup": set(),
        "decontamination": {2},
        "packing": set(),
    }
    assert docs.filter("piece = 0").count() == len(EDGE_CASE_DOCUMENTS) - 3


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
