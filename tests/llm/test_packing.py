"""Tests for length bucketing and token-budget batching."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_docs_df,
    create_edge_case_df,
    run_sql,
    token_ids,
)
from txnlens.llm import queries
from txnlens.llm.packing import (
    assign_batches,
    collate,
    find_optimal_boundaries,
    pack_documents,
)
from txnlens.llm.tokenizing import Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE, queries.END_OF_TEXT_ID)


def unpack(batches_df, token_budget):
    """Reconstruct each document's token IDs from padded batches."""
    chunks = []
    for batch in batches_df.collect():
        matrix = np.frombuffer(batch.input_ids, "<u2").reshape(-1, batch.padded_length)
        assert matrix.size <= token_budget
        for row, *chunk_key, length in zip(
            matrix, batch.doc_ids, batch.pieces, batch.lengths, strict=True
        ):
            assert not row[length:].any()
            chunks.append((*chunk_key, row[:length].tolist()))
    documents = defaultdict(list)
    for doc_id, _, ids in sorted(chunks):
        documents[doc_id] += ids
    return documents


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(x for x in boundaries if x >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*inner, max_length]
        for k in range(max_buckets)
        for inner in combinations(shorter_lengths, k)
    )
    actual = find_optimal_boundaries(histogram, max_buckets)
    assert len(actual) <= max_buckets
    assert count_padded_tokens(actual) == min(map(count_padded_tokens, candidates))


def test_batch_assignment_matches_hand_computed_example(spark):
    lengths = [2, 9, 3, 3, 10, 3, 9, 3, 3, 3]
    rows = [(i, 0, n) for i, n in enumerate(lengths)]
    sequences_df = create_df(spark, "doc_id bigint, piece int, n_tokens int", rows)
    assigned_df = assign_batches(sequences_df, buckets=2, token_budget=20)
    assignments = collect_sorted_rows(
        assigned_df, "batch_id", "slot", "doc_id", "padded_length"
    )
    assert assignments == [
        *((0, slot, doc_id, 3) for slot, doc_id in enumerate([0, 2, 3, 5, 7, 8])),
        (1, 0, 9, 3),
        (2, 0, 1, 10),
        (2, 1, 4, 10),
        (3, 0, 6, 10),
    ]
    with pytest.raises(ValueError, match="token_budget"):
        assign_batches(sequences_df, 2, 9)


def test_query_preserves_all_tokens_with_low_padding_overhead(
    spark, sample_dir, vocabulary
):
    packed_df = queries.length_bucket_packing(spark, sample_dir)
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    assert unpack(collate(packed_df), 65_536) == token_ids(texts, vocabulary)
    assert packed_df.selectExpr("sum(padded_length) / sum(n_tokens)").first()[0] < 1.03


def test_handles_edge_case_documents(spark, vocabulary):
    packed_df = pack_documents(
        create_edge_case_df(spark), vocabulary, 512, buckets=3, token_budget=4096
    )
    assert unpack(collate(packed_df), 4096) == token_ids(
        EDGE_CASE_DOCUMENTS, vocabulary
    )


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(create_docs_df(spark, {}), vocabulary).isEmpty()
