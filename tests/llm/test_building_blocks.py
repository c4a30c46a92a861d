"""Tests for word hashing, grouped map tasks, deduplication by ID and connected components."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    create_edge_case_df,
    brute_force_components,
    split_into_words,
)
from txnlens.llm.arrays import merge_spans, label_components
from txnlens.llm.components import EDGES_SCHEMA, connected_components
from txnlens.llm.corpus import deduplicate_by_doc_id
from txnlens.llm.tasks import map_groups, numbers
from txnlens.llm.words import WordBatch
from txnlens.session import session_setting
from txnlens.sources.scratch import ScratchSpace


@settings(deadline=None)
@given(st.lists(st.text("aaaaaaaaAbÉé語\x00 \n\x0b\x1c ", max_size=60), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch.split(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_into_words(text)]
    assert batch.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(batch.hashes)) == len(set(zip(words, batch.hashes)))
    )


def test_shingles_respect_word_order_and_document_boundaries():
    hashes, bounds = WordBatch.split(pa.array(["a b a b", "a", "", "b a"])).shingles(2)
    assert bounds.tolist() == [0, 3, 3, 3, 4]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    positions = [
        pos
        for span in zip(*merge_spans(starts, starts + sizes))
        for pos in range(*span)
    ]
    assert positions == sorted(
        {start + i for start, size in spans for i in range(size)}
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_local_components_match_brute_force(edges):
    labels = label_components(25, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == brute_force_components(range(25), edges)


def test_finds_components_spanning_multiple_partitions(spark):
    ids = random.Random(1).sample(range(-1000, 1000), 420)
    edges = [*pairwise(ids[:150]), *pairwise(sorted(ids[150:270]))]
    edges += [(ids[270], neighbor) for neighbor in ids[270:]]
    edges_df = create_df(spark, EDGES_SCHEMA, edges).repartition(7)
    with ScratchSpace(spark, "test") as scratch:
        actual = collect_by_doc_id(
            connected_components(edges_df, scratch, links_at_once=60), "component_id"
        )
    assert actual == brute_force_components(ids, edges)


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def compute_group_sizes(batch, bounds):
        return {"key": numbers(batch, "key")[bounds[:-1]], "n": np.diff(bounds)}

    df = spark.range(400).selectExpr("int(sqrt(id)) AS key")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = collect_sorted_rows(
            map_groups(df, "key", [], compute_group_sizes, "key int, n int")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_deduplicate_by_doc_id_preserves_all_columns(spark):
    docs = deduplicate_by_doc_id(create_edge_case_df(spark))
    assert docs.columns == create_edge_case_df(spark).columns
    assert collect_by_doc_id(docs, "text") == EDGE_CASE_DOCUMENTS
