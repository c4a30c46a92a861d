"""Find and remove exact and near-duplicate passages across documents.

The windows from ``compact_windows`` cover every passage of every text. Each window is aligned with
the first document that has its signature, so a passage in a million documents produces a million
candidates rather than all pairs. Only the candidate segments are fetched and compared.

That first document may contain only part of a passage that later documents share in full. Every
passage that differs from its aligned source is therefore fingerprinted, and exact duplicates are
matched by fingerprint. One band is enough for this, because identical passages match in all bands.

Fingerprints cannot match near duplicates. If a window is still not fully covered, all documents
with its signature are grouped and compared with each other in ``window_holders``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.llm import compact_windows, window_holders, window_packets
from txnlens.llm.arrays import flatten_bytes, merge_spans
from txnlens.llm.compact_windows import BLOCK_SHINGLES, PassageConfig
from txnlens.llm.corpus import semi_join_documents, select_texts, deduplicate_by_doc_id
from txnlens.llm.tasks import Columns, map_groups, map_partitions, map_texts
from txnlens.llm.words import WordBatch
from txnlens.operators.frames import aggregate, project, repartition_if_small
from txnlens.operators.skew import HotKeys, salted_join
from txnlens.session import get_shuffle_partitions
from txnlens.sources.scratch import ScratchSpace, store

_PACKED_WINDOWS_SCHEMA = "place bigint, windows binary"
_WINDOWS_SCHEMA = (
    "signature bigint, doc_id bigint, first int, last int, centre int, weight int, "
    "source_id bigint, source_centre int, n bigint"
)
_BLOCKS_SCHEMA = "doc_id bigint, block bigint, shingles binary"
_COMPARISONS_SCHEMA = "doc_id bigint, start int, stop int, source_id bigint, fingerprint bigint, verified boolean"
_SEGMENTS_SCHEMA = (
    "signature bigint, n bigint, doc_id bigint, origin int, first int, last int, minimum bigint, "
    "shingles binary, known binary"
)
_SPANS_SCHEMA = "doc_id bigint, start int, stop int, source_id bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, has_repeats boolean, n_words bigint, repeated_words bigint, "
    "removed_words bigint, source_ids array<bigint>, text string"
)

# Enough signature ranges to balance the partitions and keep each range a small part of a task.
_RANGES_PER_PARTITION = 16

# Windows with the same alignment are verified together if they start in one segment of this size.
_SEGMENT_WORDS = 2048

# Signature groups are hashed into buckets of about this size, and every bucket pair is compared.
_HOLDERS_PER_PART = 4096

_IN_FIRST_BAND = "signature % 2 = 0"
_SPAN_LIST_EXPR = "collect_list(array(start, stop, int(source_id != doc_id)))"


def repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per verified duplicate span: the words ``[start, stop)`` of ``doc_id``.

    ``source_id`` is an earlier document that also contains the passage, or ``doc_id`` itself if a
    later document duplicates it. Spans may overlap. Edge cases are handled as in
    ``drop_repeated_passages``.
    """
    return _find_duplicate_spans(select_texts(deduplicate_by_doc_id(docs)), config)


def drop_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller id.

    Words are split on ASCII whitespace, with A to Z lowercased. Returns one row per document:
    ``doc_id``, ``has_repeats``, ``n_words``, ``repeated_words`` (in passages shared with any other
    document), ``removed_words``, the ``source_ids`` in which those occurred earlier, and the
    remaining ``text``. Duplicates within a single document are kept.

    Null texts are returned empty, and texts shorter than a passage are returned unchanged. Long
    texts are searched in full. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id``
    are dropped, and empty input produces no rows.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    spans_by_doc = aggregate(
        _find_duplicate_spans(texts, config),
        ["doc_id"],
        spans=_SPAN_LIST_EXPR,
        source_ids="sort_array(collect_set(nullif(source_id, doc_id)))",
    )
    joined = texts.join(spans_by_doc, "doc_id", "left")
    filled = project(
        joined, "doc_id", "text", "spans", source_ids="coalesce(source_ids, array())"
    )
    return map_texts(filled, _remove_duplicate_spans, _CLEANED_SCHEMA)


def _find_duplicate_spans(texts: DataFrame, config: PassageConfig) -> DataFrame:
    texts = repartition_if_small(texts)
    blocks = map_texts(
        texts, partial(compact_windows.shingle_blocks, config), _BLOCKS_SCHEMA
    )
    verify = partial(compact_windows.verify_candidates, config)
    with ScratchSpace(texts.sparkSession, "substring-dedup") as scratch:
        shared_windows = _find_shared_windows(texts, config, scratch)
        candidates = scratch.store(_generate_candidates(shared_windows, config))
        candidate_blocks = salted_join(
            _get_required_blocks(candidates), blocks, ["doc_id", "block"], "candidate"
        )
        comparisons = map_groups(
            candidate_blocks,
            "candidate",
            ["copied", "block"],
            verify,
            _COMPARISONS_SCHEMA,
        )
        comparisons = scratch.store(comparisons)
        exact_spans = _find_identical_passages(
            comparisons.filter("NOT verified"), config, scratch
        )
        spans = (
            comparisons.filter("verified")
            .select(exact_spans.columns)
            .unionByName(exact_spans)
        )
        spans = scratch.store(spans.distinct())
        additional_spans = _match_within_signature_groups(
            texts, shared_windows, spans, config, scratch
        )
        return store(
            spans.unionByName(additional_spans).distinct(), "repeated-passages"
        )


def _find_shared_windows(
    texts: DataFrame, config: PassageConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return windows whose signature occurs in several documents, with the first of its ``n`` uses.

    A tied window counts twice, because a single alignment cannot resolve it.
    """
    n_partitions = max(
        texts.rdd.getNumPartitions(), get_shuffle_partitions(texts.sparkSession)
    )
    pack = partial(
        window_packets.pack_windows, config, _RANGES_PER_PARTITION * n_partitions
    )
    packed_windows = map_partitions(texts, pack, _PACKED_WINDOWS_SCHEMA)
    windows = scratch.store(
        map_groups(
            packed_windows, "place", [], window_packets.shared_windows, _WINDOWS_SCHEMA
        )
    )
    windows = project(
        windows,
        "*",
        source="named_struct('doc_id', source_id, 'centre', source_centre)",
    )
    window_cols = ("signature", "doc_id", "first", "last", "centre")
    hot_signatures = scratch.store(
        windows.filter("weight > 2").select("signature", "source", "n").distinct()
    )
    shared_windows = windows.filter("weight > 0").select(*window_cols, "source", "n")
    if hot_signatures.isEmpty():
        return shared_windows
    deferred_windows = windows.filter("weight = 0").select(*window_cols)
    joined = HotKeys(hot_signatures, ["signature"], "n").join(
        deferred_windows, hot_signatures, "doc_id, first"
    )
    return shared_windows.unionByName(scratch.store(joined))


def _generate_candidates(shared_windows: DataFrame, config: PassageConfig) -> DataFrame:
    """Return segments of ``length`` shingles from ``first``, offset by ``shift`` in their source.

    Each extends one passage beyond its windows to include neighbours whose bands did not match.
    Its first-band windows lie within the ``lead_count`` passages from ``lead_first``. Those are
    also aligned within a single document, so later occurrences of a signature get fingerprinted.
    """
    aligned = project(
        shared_windows.filter(
            f"source.doc_id < doc_id OR ({_IN_FIRST_BAND} AND source.centre < centre)"
        ),
        "doc_id",
        "first",
        "last",
        source_id="source.doc_id",
        shift="source.centre - centre",
        stretch=f"first DIV {_SEGMENT_WORDS}",
        lead_from=f"if({_IN_FIRST_BAND}, first, NULL)",
        lead_to=f"if({_IN_FIRST_BAND}, last, NULL)",
    )
    first_expr = f"greatest(min(first) - {config.width}, 0, -shift)"
    segments = aggregate(
        aligned,
        ["doc_id", "source_id", "shift", "stretch"],
        length=f"max(last) + {2 * config.width} - {first_expr}",
        lead_first=f"coalesce(min(lead_from), {first_expr})",
        lead_count="coalesce(max(lead_to) - min(lead_from) + 1, 0)",
        first=first_expr,
    )
    return project(
        segments.drop("stretch"), "*", candidate="monotonically_increasing_id()"
    )


def _get_required_blocks(candidates: DataFrame) -> DataFrame:
    sides = candidates.selectExpr(
        "candidate",
        "length",
        "lead_first",
        "lead_count",
        "stack(2, false, source_id, first + shift, true, doc_id, first) AS (copied, doc_id, first)",
    )
    start_expr = "if(copied, least(first, lead_first), first)"
    blocks_expr = f"sequence({start_expr} DIV {BLOCK_SHINGLES}, (first + length - 1) DIV {BLOCK_SHINGLES})"
    return project(sides, "*", block=f"explode({blocks_expr})")


def _find_identical_passages(
    unverified: DataFrame, config: PassageConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the spans of passages whose fingerprint occurs in more than one document."""
    fingerprints = unverified.select("fingerprint", "doc_id", "start")
    fingerprint_stats = aggregate(
        fingerprints,
        ["fingerprint"],
        source_id="min(doc_id)",
        last_id="max(doc_id)",
        n="count(*)",
    )
    duplicates = scratch.store(
        fingerprint_stats.filter("source_id < last_id").drop("last_id")
    )
    matches = HotKeys(duplicates, ["fingerprint"], "n").join(
        fingerprints, duplicates, "doc_id, start"
    )
    # Passages that start less than one passage length apart overlap, so report them as one span.
    spans = aggregate(
        project(matches, "*", run=f"start DIV {config.min_words}"),
        ["doc_id", "source_id", "run"],
        stop=f"max(start) + {config.min_words}",
        start="min(start)",
    )
    return spans.select("doc_id", "start", "stop", "source_id")


def _match_within_signature_groups(
    texts: DataFrame,
    shared_windows: DataFrame,
    spans: DataFrame,
    config: PassageConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find additional spans within signature groups. Groups of two were already compared."""
    spans_by_doc = aggregate(spans, ["doc_id"], spans=_SPAN_LIST_EXPR)
    eligible_windows = shared_windows.filter("n > 2")
    covers_expr = f"s[0] <= first AND last + {config.min_words} <= s[1]"
    resolved_expr = (
        f"exists(spans, s -> {covers_expr} AND (s[2] = 1 OR doc_id = source.doc_id))"
    )
    unresolved = eligible_windows.join(spans_by_doc, "doc_id", "left").filter(
        f"spans IS NULL OR NOT {resolved_expr}"
    )
    signatures = scratch.store(unresolved.select("signature").distinct())
    group_members = eligible_windows.join(signatures, "signature", "left_semi")
    windows_expr = "collect_list(struct(signature, n, first, last, centre))"
    windows_by_doc = aggregate(group_members, ["doc_id"], windows=windows_expr).join(
        spans_by_doc, "doc_id", "left"
    )
    windows_by_doc = scratch.store(windows_by_doc)
    member_texts = semi_join_documents(texts, windows_by_doc).join(
        windows_by_doc, "doc_id"
    )
    segments = map_texts(
        member_texts, partial(window_holders.window_stretches, config), _SEGMENTS_SCHEMA
    )
    n_buckets_expr = f"int(ceil(n / {_HOLDERS_PER_PART}))"
    bucketed = project(
        segments, "*", part=f"int(pmod(xxhash64(doc_id), {n_buckets_expr}))"
    )
    replicated = project(
        bucketed, "*", other=f"explode(sequence(0, {n_buckets_expr} - 1))"
    )
    bucket_pairs = project(
        replicated.filter(f"other != part OR {n_buckets_expr} = 1"),
        "*",
        meeting="xxhash64(signature, least(part, other), greatest(part, other))",
    ).drop("signature", "n", "part", "other")
    compare = partial(window_holders.compare_holders, config)
    return map_groups(
        bucket_pairs, "meeting", ["doc_id", "origin", "first"], compare, _SPANS_SCHEMA
    )


def _remove_duplicate_spans(batch: pa.RecordBatch) -> Columns:
    """Remove each copied span along with its trailing whitespace."""
    words = WordBatch.split(batch["text"])
    data, text_offsets = flatten_bytes(batch["text"])
    texts = batch["text"].to_pylist()
    n_repeated, n_removed = np.zeros((2, batch.num_rows), np.int64)
    for row, spans in enumerate(batch["spans"].to_pylist()):
        if spans:
            starts, stops, is_copy = np.array(spans).T
            shared_starts, shared_stops = merge_spans(starts, stops)
            drop_starts, drop_stops = merge_spans(
                starts[is_copy == 1], stops[is_copy == 1]
            )
            n_repeated[row], n_removed[row] = sum(shared_stops - shared_starts), sum(
                drop_stops - drop_starts
            )
            word_starts = words.byte_starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(word_starts, text_offsets[row + 1])
            keep_ranges = zip(
                [text_offsets[row], *offsets[drop_stops]],
                [*offsets[drop_starts], text_offsets[row + 1]],
            )
            texts[row] = b"".join(
                data[start:stop] for start, stop in keep_ranges
            ).decode()
    return {
        "doc_id": batch["doc_id"],
        "has_repeats": n_repeated > 0,
        "n_words": words.counts,
        "repeated_words": n_repeated,
        "removed_words": n_removed,
        "source_ids": batch["source_ids"],
        "text": texts,
    }
