"""Detect training documents that contain benchmark text, allowing for word substitutions.

A *seed* is the hash of the words at a mask's 1 positions; words at its 0 positions may differ.
Seeds are extracted at every position of both the benchmark and the documents, then joined. Each
seed includes its surrounding words, so hits can be verified without rereading the document. A
size-bounded Bloom filter drops nearly all non-matching seeds before the shuffle, with no false
negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from txnlens.llm.arrays import binary_to_rows, high_32_bits, rows_to_binary
from txnlens.llm.corpus import anti_join_documents, select_texts, deduplicate_by_doc_id
from txnlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    numbers,
    slice_text_batches,
)
from txnlens.llm.words import WordBatch
from txnlens.operators.frames import aggregate, project, repartition_if_small
from txnlens.operators.skew import salted_join
from txnlens.sources.scratch import ScratchSpace, store

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEEDS_SCHEMA = "seed bigint, doc_id bigint, position int, n_words int, context binary"
_HITS_SCHEMA = "doc_id bigint, item_id bigint, start int, stop int"
_SEED_BATCH_SIZE = 2**16
# The Bloom filter uses one 64-bit word per benchmark seed, up to this limit.
_MAX_FILTER_WORDS = 2**23


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document to a benchmark item.

    An overlap is a span of ``window`` words with at most ``substitutions`` mismatches. The
    ``masks`` are validated to ensure that every such span yields a matching seed. An item with
    fewer words than a match requires must appear in full, and an item shorter than every mask
    never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if not all(
            m[:1] == m[-1:] == "1" and len(m) <= self.window for m in self.masks
        ):
            raise ValueError(
                "a mask begins and ends with 1, and is no longer than the window"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask tolerates substitutions at {substituted}")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, flag in enumerate(mask) if flag == "1"] for mask in self.masks
        ]

    @property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's start, covering every window that contains it."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each overlapping (``doc_id``, ``item_id``) and its word range [``start``, ``stop``).

    ``benchmark`` must have ``item_id`` and ``text``. Case and ASCII punctuation are ignored. Null
    and empty texts never match, and items with a null id are reported together as item -1.
    """
    items = select_texts(project(benchmark, "text", doc_id="coalesce(item_id, -1)"))
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        item_seeds = project(
            map_partitions(
                items, partial(_extract_seeds, overlap, None), _SEEDS_SCHEMA
            ),
            "seed",
            item_id="doc_id",
            item_words="n_words",
            item_context="context",
        )
        item_seeds = scratch.store(item_seeds.distinct())
        extract_fn = partial(_extract_seeds, overlap, _build_bloom_filter(item_seeds))
        doc_seeds = scratch.store(
            map_partitions(
                repartition_if_small(select_texts(docs)), extract_fn, _SEEDS_SCHEMA
            )
        )
        hits = salted_join(doc_seeds, item_seeds, ["seed"], "doc_id, position")
        verified = map_batches(hits, partial(_verify_hits, overlap), _HITS_SCHEMA)
        pairs = aggregate(
            verified, ["doc_id", "item_id"], start="min(start)", stop="max(stop)"
        )
        return store(pairs, "benchmark-overlaps")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Summarise ``benchmark_overlaps`` per document: ``contaminated``, ``n_items``, ``overlaps``.

    Null and empty texts are clean, as is every document if the benchmark is empty. Long texts are
    searched in full, and duplicate items count once. Rows are deduplicated by ``doc_id``, rows with
    a null id are dropped, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs)
    spans_expr = "sort_array(collect_list(struct(item_id, start, stop)))"
    matches = aggregate(
        benchmark_overlaps(docs, benchmark, overlap), ["doc_id"], found=spans_expr
    )
    return project(
        docs.select("doc_id").join(matches, "doc_id", "left"),
        "doc_id",
        contaminated="found IS NOT NULL",
        n_items="bigint(size(coalesce(found, array())))",
        overlaps="coalesce(found, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that ``build_contamination_report`` marks clean, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    return anti_join_documents(docs, benchmark_overlaps(docs, benchmark, overlap))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    bloom = np.zeros(min(2 ** seeds.count().bit_length(), _MAX_FILTER_WORDS), np.int64)

    def compute_probes(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(("word", "bits"), _compute_bloom_probes(numbers(batch, "seed"), size))
        )

    size = len(bloom)
    probes = map_batches(seeds.select("seed"), compute_probes, "word int, bits bigint")
    word_bits = aggregate(probes, ["word"], bits="bit_or(bits)").toArrow()
    bloom[numbers(word_bits, "word")] = numbers(word_bits, "bits")
    return bloom


def _compute_bloom_probes(
    seeds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's word index in the Bloom filter and a mask of its four probe bits."""
    bits = np.zeros_like(seeds)
    for shift in (32, 38, 44, 50):
        bits |= 1 << (seeds >> shift & 63)
    return seeds & (size - 1), bits


def _extract_seeds(
    overlap: OverlapConfig, bloom: np.ndarray | None, batches: Batches
) -> Iterator[Columns]:
    """Yield seeds, filtered by ``bloom`` if given. Contexts are zero-padded outside the text."""
    for batch in slice_text_batches(batches):
        words = WordBatch.split(pc.utf8_lower(batch["text"]), _SEPARATORS)
        for offsets in overlap.offsets:
            seeds, bounds = words.patterns(offsets)
            seeds, candidates = seeds.view(np.int64), np.arange(len(seeds))
            if bloom is not None:
                bloom_idx, bits = _compute_bloom_probes(seeds, len(bloom))
                candidates = np.flatnonzero(bloom[bloom_idx] & bits == bits)
            for start in range(0, len(candidates), _SEED_BATCH_SIZE):
                seed_idx = candidates[start : start + _SEED_BATCH_SIZE]
                doc_idx = np.searchsorted(bounds, seed_idx, "right") - 1
                position = seed_idx - bounds[doc_idx]
                n_words = words.counts[doc_idx]
                context_pos = position[:, None] + overlap.context
                hashes = words.hashes.take(
                    words.bounds[doc_idx, None] + context_pos, mode="clip"
                )
                in_bounds = (context_pos >= 0) & (context_pos < n_words[:, None])
                yield {
                    "seed": seeds[seed_idx],
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "position": position,
                    "n_words": n_words,
                    "context": rows_to_binary((high_32_bits(hashes) | 1) * in_bounds),
                }


def _verify_hits(overlap: OverlapConfig, hits: pa.RecordBatch) -> Columns:
    """Keep the hits whose context contains a window with enough matching words."""
    doc_context = binary_to_rows(hits["context"], np.uint32, len(overlap.context))
    item_context = binary_to_rows(hits["item_context"], np.uint32, len(overlap.context))
    matches = (doc_context == item_context) & (doc_context > 0)
    max_matches = (
        sliding_window_view(matches, overlap.window, axis=1).sum(axis=2).max(axis=1)
    )
    is_overlap = max_matches >= np.minimum(
        overlap.window - overlap.substitutions, numbers(hits, "item_words")
    )
    position = numbers(hits, "position")[is_overlap]
    return {
        "doc_id": hits["doc_id"].filter(is_overlap),
        "item_id": hits["item_id"].filter(is_overlap),
        "start": position + overlap.context[matches[is_overlap].argmax(axis=1)],
        "stop": position + overlap.window - matches[is_overlap, ::-1].argmax(axis=1),
    }
