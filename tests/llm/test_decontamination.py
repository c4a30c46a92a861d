"""Tests for benchmark decontamination against brute-force alignment, using synthetic items."""

import random

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    apply_word_edits,
)
from txnlens.llm import queries
from txnlens.llm.decontamination import (
    OverlapConfig,
    benchmark_overlaps,
    build_contamination_report,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def overlaps(text, item):
    doc_words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= pos < len(doc_words) and doc_words[pos] == w
            for pos, w in enumerate(item_words, offset)
        ]
        if max(sum(matches[pos : pos + 13]) for pos in range(len(matches))) >= max(
            min(11, len(matches)), 7
        ):
            return True
    return False


@pytest.mark.parametrize("filter_words", [1, 2**23])
def test_finds_all_overlaps_within_substitution_limit(spark, monkeypatch, filter_words):
    monkeypatch.setattr("txnlens.llm.decontamination._MAX_FILTER_WORDS", filter_words)
    rng = random.Random(3)
    items = [
        generate_text(("item", size), size)
        for size in (6, 7, 10, 11, 12, 13, 14, 16, 20, 30)
    ]
    texts = {}
    for i in range(600):
        item = items[i % 10]
        edited = apply_word_edits(
            item, i, rng.sample(range(item.count(" ") + 1), rng.randrange(6))
        )
        texts[i] = (
            f"{generate_text((i, 0), rng.randrange(9))} {edited} {generate_text((i, 1), rng.randrange(3))}"
        )
    actual = benchmark_overlaps(
        create_docs_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    expected = [
        (i, i % 10) for i, text in texts.items() if overlaps(text, items[i % 10])
    ]
    assert collect_sorted_rows(actual, "doc_id", "item_id") == expected
    assert 200 < len(expected) < 400


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    contains_item_expr = "EXISTS (FROM benchmark b WHERE contains(d.text, b.text))"
    reference_sql = f"SELECT doc_id, {contains_item_expr} FROM documents d"
    actual = collect_by_doc_id(
        queries.decontamination(spark, sample_dir), "contaminated"
    )
    assert actual == dict(run_sql(reference_sql, sample_dir))


def test_edge_case_rows(spark):
    item = ", ".join(LONG_TEXT.upper().split()[-20:])
    rows = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "word")]
    items = create_df(spark, BENCHMARK_SCHEMA, rows).selectExpr(
        "*", "1 AS doc_id", "2 AS seed"
    )
    report = build_contamination_report(create_edge_case_df(spark), items)
    matches = [(-1, 59_980, 60_000), (1, 59_980, 60_000)]
    assert collect_by_doc_id(report, "overlaps") == dict.fromkeys(
        EDGE_CASE_DOCUMENTS, []
    ) | {2: matches, 3: matches}


def test_empty_tables(spark):
    docs = create_docs_df(spark, {1: generate_text(1, 20)})
    items = create_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])
    assert collect_sorted_rows(build_contamination_report(docs, items.limit(0))) == [
        (1, False, 0, [])
    ]
    assert build_contamination_report(docs.limit(0), items).isEmpty()


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="no mask tolerates"):
        OverlapConfig(masks=("1111111", "111010111"))
