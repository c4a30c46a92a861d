"""Tests for substring deduplication, checked against recursive and brute-force implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    create_docs_df,
    create_edge_case_df,
    generate_text,
    run_sql,
    build_shingle_set,
    apply_word_edits,
    split_into_words,
)
from txnlens.llm import queries, window_holders, window_packets
from txnlens.llm.arrays import sizes_to_offsets
from txnlens.llm.compact_windows import (
    PassageConfig,
    band_windows,
    compact_windows,
    find_matching_spans,
)
from txnlens.llm.substring_dedup import drop_repeated_passages, repeated_passages


def cartesian_windows(values, left, right, width):
    if right - left < width:
        return []
    centre = min(range(left, right), key=values.__getitem__)
    root_window = (max(left, centre - width + 1), min(centre, right - width), centre)
    child_ranges = ((left, centre), (centre + 1, right))
    child_windows = [
        cartesian_windows(values, *child_range, width) for child_range in child_ranges
    ]
    return [*child_windows[0], root_window, *child_windows[1]]


def find_duplicate_word_positions(texts):
    """Return each document's word positions in passages repeated from an earlier entry of ``texts``."""
    first_doc_by_hash = {}
    duplicate_positions = defaultdict(set)
    for doc_id, text in texts:
        words = split_into_words(text)
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + 50))
    return duplicate_positions


def test_windows_match_cartesian_tree_nodes():
    values = random.Random(1).sample(range(10**6), 3000)
    actual = list(zip(*compact_windows(np.array(values), np.array([0, 3000]), 46)))
    assert actual == cartesian_windows(values, 0, 3000, 46)
    assert len(actual) < 3 * 3000 / 46


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1), st.integers(2, 8)
)
def test_each_passage_maps_to_exactly_one_window_with_same_minimum(texts, width):
    values = np.array(sum(texts, []), int)
    offsets = sizes_to_offsets(np.array([len(t) for t in texts]))
    windows = zip(*compact_windows(values, offsets, width))
    actual = [
        (start, values[centre]) for a, b, centre in windows for start in range(a, b + 1)
    ]
    starts = [
        start for a, b in zip(offsets, offsets[1:]) for start in range(a, b - width + 1)
    ]
    assert actual == [(start, values[start : start + width].min()) for start in starts]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=6, max_size=6)
)
def test_verification_uses_set_jaccard_similarity(pairs):
    left, right = np.array([(9, 9), *pairs, (8, 8)], np.uint32).T
    is_similar = 100 * len(set(left) & set(right)) >= 60 * len(set(left) | set(right))
    actual = find_matching_spans(
        left, right, PassageConfig(min_words=8, shingle_words=1, percent=60)
    )
    assert actual == [((0, 8), (0, 8))] * is_similar


def test_passages_at_threshold_share_a_band_with_high_probability():
    texts = [apply_word_edits(generate_text(i // 2, 50), i, [25]) for i in range(1000)]
    windows = band_windows(
        PassageConfig(), pa.record_batch({"doc_id": range(1000), "text": texts})
    )
    keys = set(zip(windows["doc_id"].tolist(), windows["signature"].tolist()))
    assert (
        len(
            {
                doc_id
                for doc_id, signature in keys
                if doc_id % 2 and (doc_id - 1, signature) in keys
            }
        )
        >= 0.96 * 500
    )


def test_removes_injected_passages_from_all_but_first_document(spark):
    passage = generate_text("passage", 120)
    short_passage = generate_text("short", 49)
    contexts = {
        i: (generate_text((i, "before"), 300 + i), generate_text((i, "after"), 30))
        for i in range(90)
    }
    words = passage.split()
    injected = dict.fromkeys(range(8, 90), passage) | {
        0: passage,
        1: passage.upper().replace(" ", "\n "),
        2: apply_word_edits(passage, 1, [60]),
        3: " ".join([*words[:60], "inserted", *words[60:]]),
        4: " ".join(words[30:80]),
        5: short_passage,
        6: short_passage,
        7: " ".join([generate_text("twice", 60)] * 2),
    }
    texts = {
        i: f"{prefix} {injected[i]} {suffix}"
        for i, (prefix, suffix) in contexts.items()
    }
    deduplicated_df = drop_repeated_passages(create_docs_df(spark, texts))
    actual = collect_by_doc_id(deduplicated_df, "has_repeats", "text", "source_ids")
    expected = {i: (True, " ".join(contexts[i])) for i in texts} | {0: (True, texts[0])}
    expected |= {i: (False, texts[i]) for i in (5, 6, 7)}
    assert {i: row[:2] for i, row in actual.items()} == expected
    for i, (_, text, source_ids) in actual.items():
        assert source_ids[:1] == ([] if text == texts[i] else [0])
        assert all(source_id < i and actual[source_id][0] for source_id in source_ids)


def test_spans_report_word_offsets_and_source_id(spark):
    texts = {7: f"a b {generate_text(1, 50)} c", 9: f"{generate_text(1, 50)} d"}
    actual = collect_by_doc_id(
        repeated_passages(create_docs_df(spark, texts)), "start", "stop", "source_id"
    )
    assert actual == {7: (2, 52, 7), 9: (0, 50, 7)}


def test_earlier_partial_match_does_not_mask_exact_duplicate(spark):
    passage = generate_text("passage", 50)
    truncated = passage.rpartition(" ")[0]
    texts = {
        1: f"{truncated} {generate_text(1, 80)}",
        2: f"{generate_text(2, 300)} {passage}",
        3: f"{passage} x",
    }
    actual = collect_by_doc_id(
        repeated_passages(create_docs_df(spark, texts)), "start", "stop", "source_id"
    )
    assert actual == {2: (300, 350, 2), 3: (0, 50, 2)}


def test_earlier_partial_match_does_not_mask_near_duplicate(spark):
    # The passage and its substituted word are synthetic.
    passage = generate_text("passage", 50)
    truncated = passage.rpartition(" ")[0]
    edited = apply_word_edits(passage, 3, [25])
    texts = {
        1: f"{truncated} {generate_text(1, 80)}",
        2: f"{generate_text(2, 300)} {passage}",
        3: f"{edited} x",
    }
    actual = collect_by_doc_id(
        repeated_passages(create_docs_df(spark, texts)), "start", "stop", "source_id"
    )
    assert actual == {2: (300, 350, 2), 3: (0, 50, 2)}


@pytest.mark.parametrize("holders_per_part", [3, 4096])
def test_near_duplicate_passages_match_brute_force(
    spark, monkeypatch, holders_per_part
):
    monkeypatch.setattr(
        "txnlens.llm.substring_dedup._HOLDERS_PER_PART", holders_per_part
    )
    # Synthetic groups of eight variants, each with up to two words replaced.
    rng = random.Random(4)
    edits = [rng.sample(range(50), rng.randint(0, 2)) for _ in range(800)]
    texts = [
        apply_word_edits(generate_text(i // 8, 50), i, positions)
        for i, positions in enumerate(edits)
    ]
    windows = band_windows(
        PassageConfig(), pa.record_batch({"doc_id": range(800), "text": texts})
    )
    bands = [set(windows["signature"][windows["doc_id"] == i]) for i in range(800)]
    words = [split_into_words(text) for text in texts]
    shingles = [build_shingle_set(doc_words, 5) for doc_words in words]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(800), 2)
        if (words[a][:5], words[a][-5:]) == (words[b][:5], words[b][-5:])
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    }
    colliding_pairs = {(a, b) for a, b in similar_pairs if bands[a] & bands[b]}

    spans = repeated_passages(create_docs_df(spark, dict(enumerate(texts)))).collect()
    detected_pairs = {
        (span.source_id, span.doc_id) for span in spans if span.source_id != span.doc_id
    }
    detected_ids = {b for _, b in detected_pairs}
    duplicate_ids = {b for _, b in similar_pairs}
    assert detected_pairs <= similar_pairs
    assert len(detected_ids) >= 0.98 * len(duplicate_ids)
    assert detected_ids >= {b for _, b in colliding_pairs}
    assert {span.doc_id for span in spans} >= {
        i for pair in colliding_pairs for i in pair
    }


def test_finds_full_passage_after_partial_match_in_source_document(spark):
    passage = generate_text("passage", 50)
    texts = {
        1: f"{passage.rpartition(' ')[0]} {generate_text(1, 251)} {passage}",
        2: passage,
    }
    actual = collect_by_doc_id(
        repeated_passages(create_docs_df(spark, texts)), "start", "stop", "source_id"
    )
    assert actual == {1: (300, 350, 1), 2: (0, 50, 1)}


@pytest.mark.parametrize("edits", [[], [25]])
def test_finds_passage_immediately_preceded_by_its_own_prefix(spark, edits):
    # Synthetic text pairs. The prefix alternates between the earlier and the later document.
    texts, expected = {}, {}
    for i in range(120):
        passage = generate_text(("lead", i), 52)
        prefixed = " ".join([*passage.split()[:40], passage])
        pair = [prefixed, apply_word_edits(passage, i, edits)]
        texts[2 * i], texts[2 * i + 1] = reversed(pair) if i % 2 else pair
        expected[2 * i + i % 2], expected[2 * i + 1 - i % 2] = range(40, 92), range(52)
    actual = defaultdict(set)
    for span in repeated_passages(create_docs_df(spark, texts)).collect():
        assert span.source_id == span.doc_id // 2 * 2
        actual[span.doc_id].update(range(span.start, span.stop))
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    windows = band_windows(PassageConfig(), batch)
    bands = {i: set(windows["signature"][windows["doc_id"] == i]) for i in texts}
    colliding_ids = [i for i in texts if bands[i] & bands[i ^ 1]]
    assert len(colliding_ids) >= (0.96 if edits else 1) * len(texts)
    assert sum(not actual[i].issuperset(expected[i]) for i in colliding_ids) == 0


def test_removes_all_exact_duplicates_from_boilerplate_texts(spark):
    rng = random.Random(3)
    phrases = [generate_text(("phrase", i), rng.randint(12, 24)) for i in range(25)]
    texts = {i: " ".join(rng.sample(phrases, 20)) for i in range(200)}
    duplicate_positions = find_duplicate_word_positions(texts.items())
    deduplicated_df = drop_repeated_passages(
        create_docs_df(spark, texts), PassageConfig(percent=100)
    )
    assert len(duplicate_positions) > 50
    assert collect_by_doc_id(deduplicated_df, "removed_words") == {
        i: len(duplicate_positions[i]) for i in texts
    }


def test_query_finds_all_exact_duplicates_and_ignores_dissimilar_text(
    spark, sample_dir
):
    texts = run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
    docs_by_shingle = defaultdict(set)
    duplicate_positions = find_duplicate_word_positions(texts)
    for doc_id, text in texts:
        for shingle in build_shingle_set(split_into_words(text), 5):
            docs_by_shingle[shingle].add(doc_id)
    actual = collect_by_doc_id(
        queries.substring_dedup(spark, sample_dir), "has_repeats", "removed_words"
    )
    assert len(actual) == len(texts)
    assert all(
        actual[doc_id][1] >= len(positions)
        for doc_id, positions in duplicate_positions.items()
    )
    for doc_id, text in texts:
        num_shared = sum(
            len(docs_by_shingle[shingle]) > 1
            for shingle in build_shingle_set(split_into_words(text), 5)
        )
        assert (
            num_shared >= 20 or doc_id in duplicate_positions or not actual[doc_id][0]
        )


def test_windows_are_batched_and_hot_signature_does_not_skew_partitions():
    # Synthetic texts: 2,000 copies of one passage.
    batch = pa.record_batch(
        {"doc_id": range(2000), "text": [generate_text("common", 50)] * 2000}
    )
    shuffle_packets, deferred_packets = map(
        pa.record_batch, window_packets.pack_windows(PassageConfig(), 16, iter([batch]))
    )
    assert shuffle_packets.num_rows + deferred_packets.num_rows < 20
    matched_windows, deferred_windows = (
        window_packets.shared_windows(packets, None)
        for packets in (shuffle_packets, deferred_packets)
    )
    assert sorted(matched_windows["doc_id"]) == [0] * 4 + [1999] * 4
    assert (set(matched_windows["source_id"]), set(matched_windows["n"])) == (
        {0},
        {2000},
    )
    assert sorted(deferred_windows["doc_id"]) == sorted([*range(1, 1999)] * 4)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(monkeypatch):
    # Synthetic texts: all share 49 words of boilerplate, but only the last two share the next word.
    boilerplate = generate_text("stock", 49)
    num_docs = 1000
    config = PassageConfig()
    texts = [
        f"a{i} b{i} {boilerplate} c{min(i, num_docs - 2)} d{i}" for i in range(num_docs)
    ]
    window = {"signature": 1, "n": num_docs, "first": 0, "last": 3, "centre": 20}
    docs = {"doc_id": range(num_docs), "text": texts, "windows": [[window]] * num_docs}
    batch = pa.record_batch({**docs, "spans": [None] * num_docs})
    segments = pa.record_batch(window_holders.window_stretches(config, batch))
    comparison_counts = []
    original_shared_with = window_holders._WindowGroups._shared_with

    def spy_shared_with(groups, row, candidates):
        comparison_counts.append(len(candidates))
        return original_shared_with(groups, row, candidates)

    monkeypatch.setattr(window_holders._WindowGroups, "_shared_with", spy_shared_with)
    actual = window_holders.compare_holders(config, segments, np.array([0, num_docs]))
    assert sorted(zip(*actual.values())) == [(998, 2, 52, 998), (999, 2, 52, 998)]
    assert sum(comparison_counts) < 50 * num_docs


def test_handles_edge_case_documents(spark):
    actual = collect_by_doc_id(
        drop_repeated_passages(create_edge_case_df(spark)), "removed_words", "text"
    )
    assert actual == {i: (0, text or "") for i, text in EDGE_CASE_DOCUMENTS.items()} | {
        3: (60_000, "")
    }


def test_handles_empty_input(spark):
    assert drop_repeated_passages(create_docs_df(spark, {})).isEmpty()
