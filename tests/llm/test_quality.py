"""Tests for the positive-unlabelled quality classifier. Low-quality text built here is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    to_document_rows,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    write_corpus,
)
from txnlens.llm import queries
from txnlens.llm.quality import (
    drop_low_quality,
    estimate_prior,
    fit_quality_model,
    score_quality,
)
from txnlens.llm.text_statistics import text_statistics


def generate_web_text(doc_id):
    text = generate_text(doc_id, 50 + doc_id % 200)
    low_quality_variants = {
        0: text.upper(),
        1: text.replace(" ", " $$ "),
        2: "buy now " * 60,
    }
    return low_quality_variants.get(doc_id % 10, text)


@pytest.fixture(scope="module")
def web(spark):
    return create_docs_df(spark, {i: generate_web_text(i) for i in range(1500)})


@pytest.fixture(scope="module")
def trusted(spark):
    return create_df(
        spark, "doc_id bigint", [(i,) for i in range(600) if i % 10 > 2] + [(None,)]
    )


@pytest.fixture(scope="module")
def model(web, trusted):
    return fit_quality_model(web, trusted)


def test_held_out_accuracy_needs_neither_negative_nor_held_out_labels(
    spark, sample_dir, tmp_path
):
    predictions = collect_by_doc_id(
        queries.quality_classifier(spark, sample_dir), "held_out", "predicted", "score"
    )
    labels = run_sql("SELECT doc_id, quality FROM labels", sample_dir)
    for quality in (0, 1):
        is_correct = [
            predictions[i][1] == quality
            for i, label in labels
            if label == quality and predictions[i][0]
        ]
        assert sum(is_correct) / len(is_correct) >= 0.95

    corrupted_labels = [
        {"doc_id": i, "quality": 1} for i, label in labels if label != predictions[i][0]
    ]
    docs = to_document_rows(
        dict(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    )
    rerun_df = queries.quality_classifier(
        spark, write_corpus(tmp_path, documents=docs, labels=corrupted_labels)
    )
    assert collect_by_doc_id(rerun_df, "held_out", "predicted", "score") == predictions


def test_detects_low_quality_text_without_negative_labels(spark, model):
    unseen_df = create_docs_df(
        spark, {i: generate_web_text(i) for i in range(2000, 2300)}
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)
    predictions = collect_by_doc_id(score_quality(unseen_df, model), "predicted")
    assert predictions == {i: int(i % 10 > 2) for i in range(2000, 2300)}


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_from_overlapping_scores(prior):
    rng = np.random.default_rng(0)
    mixture = rng.normal(size=20_000) - 4 * (rng.random(20_000) > prior)
    assert estimate_prior(rng.normal(size=5000), mixture) == pytest.approx(
        prior, abs=0.02
    )


def test_sampling_is_independent_of_partitioning_and_duplicate_ids(web, trusted):
    baseline_model = fit_quality_model(web, trusted, max_sample=200)
    repartitioned_model = fit_quality_model(
        web.repartition(5), trusted.union(trusted), max_sample=200
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    assert baseline_model.prior == pytest.approx(0.7, abs=0.1)


def test_trusted_sample_limit_does_not_downsample_web_text(web, trusted, model):
    capped_model = fit_quality_model(web, trusted, max_sample=trusted.count())
    statistics = text_statistics(pa.array([generate_web_text(i) for i in range(1500)]))
    assert capped_model.scale == pytest.approx(np.maximum(statistics.std(axis=0), 0.02))
    assert (capped_model.prior, capped_model.bias) == (model.prior, model.bias)
    assert np.array_equal(capped_model.weights, model.weights)


def test_handles_edge_case_documents(spark, model):
    docs_df = create_edge_case_df(spark)
    scored_rows = collect_sorted_rows(score_quality(docs_df, model))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert [row[:1] for row in scored_rows] == collect_sorted_rows(docs_df, "doc_id")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert scores[-5] == scores[0]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in scored_rows if row[2]
    ]
    assert fit_quality_model(docs_df, docs_df).prior == 1


def test_handles_empty_inputs(web, trusted, model):
    for docs_df, trusted_ids_df in [(web, trusted.limit(0)), (web.limit(0), trusted)]:
        scored_df = score_quality(
            web.filter("doc_id = 0"), fit_quality_model(docs_df, trusted_ids_df)
        )
        assert collect_sorted_rows(scored_df) == [(0, 0.5, 1)]
    assert score_quality(web.limit(0), model).isEmpty()
