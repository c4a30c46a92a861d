"""Tests for language identification. The languages defined here are synthetic."""

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    write_corpus,
)
from txnlens.llm import language_id, queries
from txnlens.llm.arrays import hash_combine
from txnlens.llm.language_id import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
)
from txnlens.llm.words import hash_patterns

ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[2 * i : 2 * i + 5] for i in range(9)}
ALPHABETS |= {"greek": "αβγδε", "han": "語文字言"}
LABELLED_SCHEMA = "lang string, text string"
ALL_LETTERS = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(lang, 2000, alphabet))
        for lang, alphabet in ALPHABETS.items()
    ]
    return create_df(
        spark, LABELLED_SCHEMA, [*rows, (None, "zzz"), ("l0", None), ("l0", "αβγ δε")]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = collect_by_doc_id(
        queries.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    docs = run_sql("SELECT doc_id, text, lang FROM documents", sample_dir)
    is_correct = [
        predictions[doc_id][1] == lang
        for doc_id, _, lang in docs
        if predictions[doc_id][0]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert all(0 <= score <= 1 for _, _, score in predictions.values())

    mislabelled_docs = [
        {"doc_id": i, "text": t, "lang": "xx" if predictions[i][0] else lang}
        for i, t, lang in docs
    ]
    rerun_predictions = queries.language_id(
        spark, write_corpus(tmp_path, documents=mislabelled_docs)
    )
    assert (
        collect_by_doc_id(rerun_predictions, "held_out", "lang_pred", "score")
        == predictions
    )


def test_supports_multi_byte_language_masks(spark, labelled):
    texts = {
        i: generate_text(i, 20, alphabet).upper()
        for i, alphabet in enumerate(ALPHABETS.values())
    }
    predictions = identify_languages(
        create_docs_df(spark, texts), fit_language_filter(labelled)
    )
    assert collect_by_doc_id(predictions, "lang_pred") == dict(enumerate(ALPHABETS))


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark):
    rows = [("rich", generate_text(1, 900)), ("poor", generate_text(2, 6, "αβγδεζ"))]
    model = fit_language_filter(
        create_df(spark, LABELLED_SCHEMA, rows), max_bytes=2**13
    )
    assert model.languages == ("rich", "poor")
    assert model.false_positive_rates[0] > 0.8 > 0.01 > model.false_positive_rates[1]
    predictions = model.identify(
        pa.record_batch({"doc_id": [1], "text": [generate_text(3, 500, "αβγδεζ")]})
    )
    assert predictions["lang_pred"].to_pylist() == ["poor"]


def test_edge_case_rows(spark, labelled):
    docs = create_edge_case_df(spark).unionByName(
        create_docs_df(spark, {8: "12 € 3!"}), True
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, fit_language_filter(labelled))
    )
    assert [row[:1] for row in predictions] == collect_sorted_rows(docs, "doc_id")
    assert [(i, s) for i, lang, s in predictions if lang == "und"] == [
        (-5, 0),
        (0, 0),
        (1, 0),
        (8, 0),
    ]
    assert {lang for _, lang, _ in predictions} <= {*ALPHABETS, "und"}


def test_tie_break_prefers_language_with_more_training_text(spark):
    model = fit_language_filter(
        create_df(spark, LABELLED_SCHEMA, [("a", "xy"), ("b", "xy"), ("b", "xy")])
    )
    predictions = identify_languages(create_docs_df(spark, {1: "xy", 2: "q"}), model)
    assert collect_sorted_rows(predictions) == [(1, "b", 0.5), (2, "b", 0)]


def test_empty_tables(spark):
    model = fit_language_filter(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(create_docs_df(spark, {1: "text"}), model)
    ) == [(1, "und", 0)]
    assert identify_languages(create_docs_df(spark, {}), model).isEmpty()


def hash_all_ngrams(text, n):
    normalized = "".join(
        chr(language_id._build_letter_tables()[0][ord(char)]) for char in text
    )
    delimited = "".join(f"\0{word}" for word in normalized.split("\0") if word) + "\0"
    char_hashes = hash_combine(
        np.uint64(0), np.array([ord(char) for char in delimited])
    )
    return hash_patterns(char_hashes, np.array([0, len(char_hashes)]), range(n))[0]


def make_random_filter():
    masks = np.random.default_rng(1).integers(256, size=(2, 1024), dtype=np.uint8)
    return LanguageFilter(tuple(ALPHABETS), masks)


def make_text_batch(texts):
    return pa.record_batch(
        {"doc_id": [1] * len(texts), "text": texts, "lang": ["x"] * len(texts)}
    )


@pytest.mark.parametrize("alphabet_size", [0, 1, 20, 300, 5000, len(ALL_LETTERS)])
def test_ngram_counts_and_scores_match_brute_force(alphabet_size):
    alphabet = ALL_LETTERS[:alphabet_size]
    texts = [
        "",
        alphabet[:1],
        "",
        "1 2",
        alphabet,
        f"{alphabet[:3]}, {alphabet[:2]}!" * 70,
        "",
    ]
    batch = make_text_batch(texts)
    model = make_random_filter()
    ngram_counts = Counter()
    for columns in language_id._count_ngrams([batch]):
        ngram_counts.update(dict(zip(columns["gram"].view(np.uint64), columns["n"])))
    ngrams_by_doc = [[hash_all_ngrams(text, n) for n in (2, 3, 4)] for text in texts]
    assert ngram_counts == Counter(
        ngram
        for doc_ngrams in ngrams_by_doc
        for ngrams in doc_ngrams
        for ngram in ngrams
    )

    predictions = model.identify(batch)
    fp_rates = model.false_positive_rates
    for doc_ngrams, lang, score in zip(
        ngrams_by_doc, predictions["lang_pred"].to_pylist(), predictions["score"]
    ):
        corrected_hits = 0
        for ngrams in doc_ngrams:
            masks = np.bitwise_and.reduce(
                model.masks[:, language_id._hash_to_slots(ngrams, 1024)], axis=1
            )
            hits = np.unpackbits(
                masks, axis=0, count=len(fp_rates), bitorder="little"
            ).sum(axis=1)
            corrected_hits += (hits - len(ngrams) * fp_rates) / (1 - fp_rates)
        corrected_hits = np.maximum(corrected_hits, 0)
        assert lang == (
            model.languages[corrected_hits.argmax()] if len(doc_ngrams[0]) else "und"
        )
        assert score == pytest.approx(
            corrected_hits.max() / (corrected_hits.sum() or 1), abs=1e-14
        )


def test_repeated_ngrams_are_hashed_once(monkeypatch):
    hash_counts = []

    def spy(*args):
        ngrams, bounds = hash_patterns(*args)
        hash_counts.append(ngrams.size)
        return ngrams, bounds

    monkeypatch.setattr(language_id, "hash_patterns", spy)
    batch = make_text_batch(["the cat sat on the mat " * 50] * 20)
    list(language_id._count_ngrams([batch]))
    make_random_filter().identify(batch)
    assert 0 < max(hash_counts) < 30
