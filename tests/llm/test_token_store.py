"""Tests for tokenization, the wavelet matrix, and token store round trips."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    token_ids,
)
from txnlens.llm import queries
from txnlens.llm.token_store import TokenStore
from txnlens.llm.tokenizing import Vocabulary
from txnlens.llm.wavelet import WaveletMatrix

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1s\x1c\x85  　é語",
    "  ",
    "\n\n",
    "word",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE, end_id=0)


def expected_documents(texts, vocabulary):
    rows, offset = [], 0
    for doc_id, ids in sorted(token_ids(texts, vocabulary).items()):
        rows.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return rows


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_encoding_matches_full_text_tokenization(name, end_id):
    vocabulary = Vocabulary.load(name, end_id)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        (encoded,) = vocabulary.encode([batch])
        for text, (start, stop) in zip(texts, pairwise(encoded.bounds), strict=True):
            expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert encoded.ids[start:stop].tolist() == [*expected_ids, end_id]

    assert_matches_tokenizer()


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, 1), (511, 2), (1024, 9), (70_000, 2**17 + 3)]
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    ids = (np.random.default_rng(size).random(size) ** 9 * alphabet).astype(np.uint32)
    matrix = WaveletMatrix(
        [plane.packed for plane in WaveletMatrix.build(ids).planes], size
    )
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token in (0, 1, 5, int(ids[-1]), int(ids.max()), alphabet, 2**20, -1):
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        for stop in (0, size // 2, size):
            assert matrix.count(token, stop) == np.count_nonzero(ids[:stop] == token)


def test_query_round_trips_tokenizer_output(spark, tiny_dir, vocabulary):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", tiny_dir))
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_documents(texts, vocabulary)
    ]
    assert collect_sorted_rows(queries.token_shards(spark, tiny_dir)) == expected


def test_counts_and_searches_tokens_across_shards(spark, tmp_path, vocabulary):
    texts = {i * 37 % 101: f"{generate_text(i, i)} the" for i in range(60)}
    TokenStore.write(
        create_docs_df(spark, texts), str(tmp_path), vocabulary, shard_tokens=500
    )
    store = TokenStore(spark, str(tmp_path))
    shard_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("shards/*.parquet")
    ]
    assert len(shard_metadata) > 10
    assert {
        (meta.num_rows, meta.row_group(0).column(4).compression)
        for meta in shard_metadata
    } == {(1, "ZSTD")}
    assert collect_sorted_rows(store.documents()) == expected_documents(
        texts, vocabulary
    )

    encoded = sorted(token_ids(texts, vocabulary).items())
    ordered_tokens = [
        (doc_id, *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    ]
    corpus = [
        (position, *token_row) for position, token_row in enumerate(ordered_tokens)
    ]
    target_token = encoded[0][1][-2]
    occurrences = [row[:3] for row in corpus if row[3] == target_token]
    assert collect_sorted_rows(store.tokens_between(700, 1900)) == corpus[700:1900]
    assert store.tokens_between(10**9, 10**9 + 5).isEmpty()
    assert collect_sorted_rows(store.occurrences(target_token)) == occurrences
    assert collect_sorted_rows(store.counts([0, target_token, 50_255])) == [
        (0, 60),
        (target_token, len(occurrences)),
        (50_255, 0),
    ]


def test_handles_edge_case_documents(spark, tmp_path, vocabulary):
    store = TokenStore.write(
        create_edge_case_df(spark), str(tmp_path), vocabulary, shard_tokens=1000
    )
    assert collect_sorted_rows(store.documents()) == expected_documents(
        EDGE_CASE_DOCUMENTS, vocabulary
    )


def test_handles_empty_input(spark, tmp_path, vocabulary):
    assert (
        TokenStore.write(create_docs_df(spark, {}), str(tmp_path), vocabulary)
        .documents()
        .isEmpty()
    )
