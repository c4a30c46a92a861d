"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    build_shingle_set,
    brute_force_components,
    apply_word_edits,
    split_into_words,
)
from txnlens.llm import chosen_path, queries, queries_sql
from txnlens.llm.chosen_path import SimilarityConfig
from txnlens.llm.near_dedup import near_duplicates
from txnlens.session import session_setting

# Maximum number of shuffles for a search that finishes after one tree-descent step.
ONE_STEP = 15


def brute_force_near_duplicates(texts, config):
    shingles = {
        i: build_shingle_set(split_into_words(text), config.shingle_words)
        for i, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= config.percent * len(shingles[a] | shingles[b])
    ]
    return {
        i: (len(shingles[i]), label)
        for i, label in brute_force_components(shingles, edges).items()
    }


def compute_sketches(texts, config):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return pa.record_batch(chosen_path.sketch_texts(config, batch))


def count_shuffles_for_similar_docs(spark):
    """Verify detection on similar synthetic documents with few matches, and count keyed shuffles."""
    rng = random.Random(3)
    original = generate_text("crowd", 150)
    texts = [
        apply_word_edits(original, i, rng.sample(range(5, 145, 5), 3))
        for i in range(100)
    ]
    texts += [
        apply_word_edits(text, "partner", [rng.randrange(150)]) for text in texts[:40]
    ]
    texts = dict(enumerate(texts + texts[:1] * 70))
    config = SimilarityConfig(max_depth=8, leaf_size=16)
    num_partitions = 13
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        components_df = near_duplicates(create_docs_df(spark, texts), config)
    assert collect_by_doc_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_near_duplicates(texts, config)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks == num_partitions for stage in stages if stage)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_dedup(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(result_df.collect(), run_sql(queries_sql.NEAR_DEDUP, sample_dir))


def test_large_clusters_chains_and_below_threshold_pairs_match_brute_force(spark):
    rng = random.Random(2)
    dense_base = generate_text("tight", 150)
    sparse_base = generate_text("loose", 150)
    chain_words = generate_text("line", 400).split()
    texts = [
        apply_word_edits(dense_base, i, rng.sample(range(150), 1 if i < 70 else 5))
        for i in range(75)
    ]
    texts += [
        apply_word_edits(sparse_base, i, rng.sample(range(150), 2)) for i in range(60)
    ]
    texts += [
        " ".join(chain_words[start : start + 94]) for start in (0, 10, 20, 30, 41, 51)
    ]
    texts += [dense_base.upper()] * 100 + ["two words", "Two\nwords", "words two"]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    config = SimilarityConfig(max_depth=8, leaf_size=16)
    components_df = near_duplicates(create_docs_df(spark, texts), config)
    actual = collect_by_doc_id(components_df, "n_shingles", "component_id")
    assert actual == brute_force_near_duplicates(texts, config)


def test_small_cluster_finishes_in_one_step_with_bounded_shuffles(spark):
    assert 0 < count_shuffles_for_similar_docs(spark) <= ONE_STEP


def test_multi_step_search_returns_same_components(spark, monkeypatch):
    monkeypatch.setattr("txnlens.llm.near_dedup._LEAVES_PER_STEP", 0)
    assert ONE_STEP < count_shuffles_for_similar_docs(spark) <= 2 * ONE_STEP


def test_search_above_broadcast_limit_returns_same_components(
    spark, monkeypatch, tight_limits
):
    monkeypatch.setattr("txnlens.llm.near_dedup._LEAVES_PER_STEP", 0)
    assert count_shuffles_for_similar_docs(spark) > 2 * ONE_STEP


def test_pairs_at_threshold_reach_max_depth_with_configured_recall():
    config = SimilarityConfig(recall=0.9, max_depth=8)
    num_pairs = 600
    word_lists = [generate_text(i, 104).split() for i in range(num_pairs)]
    frontier = compute_sketches(
        [" ".join(w[s : s + 94]) for w in word_lists for s in (0, 10)], config
    )
    sketches = frontier["sketch"]
    for _ in range(2):
        assignments = chosen_path.descend(config, frontier)
        frontier = pa.record_batch(
            {**assignments, "sketch": sketches.take(assignments["doc_id"])}
        )
    doc_nodes = set(zip(assignments["doc_id"].tolist(), assignments["node"].tolist()))
    colliding_ids = {
        doc_id
        for doc_id, node in doc_nodes
        if doc_id % 2 and (doc_id - 1, node) in doc_nodes
    }
    assert len(colliding_ids) / num_pairs == pytest.approx(0.91, abs=0.04)


def test_long_near_duplicates_are_verified_in_bounded_groups():
    sketches = compute_sketches([generate_text("same", 20)] * 12, SimilarityConfig())
    columns = {"doc_id": range(12), "label": range(12), "n_shingles": [100_000] * 12}
    batch = pa.record_batch({**columns, "sketch": sketches["sketch"]})
    candidate_groups = chosen_path.screen_leaves(
        SimilarityConfig(), batch, np.array([0, 12])
    )["doc_ids"]
    assert max(map(len, candidate_groups)) <= 6
    assert {pair for ids in candidate_groups for pair in combinations(ids, 2)} == set(
        combinations(range(12), 2)
    )


def test_handles_edge_case_documents(spark):
    actual = collect_by_doc_id(
        near_duplicates(create_edge_case_df(spark)), "n_shingles", "component_id"
    )
    assert actual == brute_force_near_duplicates(
        EDGE_CASE_DOCUMENTS, SimilarityConfig()
    )


def test_handles_empty_input(spark):
    assert near_duplicates(create_docs_df(spark, {})).isEmpty()
