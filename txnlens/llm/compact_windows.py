"""The per-task steps of passage search with compact windows (Peng, Wang and Deng, 2023).

For a given hash function, the Cartesian tree of a text has the minimum shingle hash at its root,
with subtrees built from the text to its left and right. All passages that lie within a node's
subtree and contain the node have the same min-hash, so one *compact window* represents them all.
Subtrees shorter than a passage are pruned, which leaves about two windows per passage length.

An interval join of the windows of several hash functions gives the ranges over which a whole
band of min-hashes is constant. Two passages are candidates if any of their bands match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from txnlens.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    flatten_bytes,
    high_32_bits,
    mix64,
    generate_odd_multipliers,
    find_run_starts,
    sorted_unique,
    take_ranges,
    to_binary,
)
from txnlens.llm.tasks import Columns, numbers
from txnlens.llm.words import WordBatch

BLOCK_SHINGLES = 256

# Verify candidates in batches of about this many shingles so that they fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class PassageConfig:
    """Similarity threshold and LSH parameters for near-duplicate passages.

    Two passages of ``min_words`` words are duplicates if their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent``. Identical passages match in every
    band. With the defaults, a pair at the threshold matches in some band with 98% probability.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words < self.min_words and 0 < self.percent <= 100):
            raise ValueError(
                "need 1 <= shingle_words < min_words and 0 < percent <= 100"
            )
        if self.bands < 1 or self.hashes_per_band < 1:
            raise ValueError("need at least one band of at least one hash")

    @property
    def width(self) -> int:
        """The number of shingles in one passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the compact windows of the texts delimited by ``bounds``.

    Each window is a Cartesian tree node that spans a passage. Such a node is the minimum of some
    passage, so sliding-window minima find the nodes of all levels at once. Returns, in text order,
    each window's first and last passage start and the position of its minimum. Tied minima share a
    window if one passage contains both.
    """
    has_passage = np.diff(bounds) >= width
    doc_starts = bounds[:-1][has_passage]
    last_starts = bounds[1:][has_passage] - width
    if not len(doc_starts):
        return tuple(np.empty((3, 0), np.int64))
    minima, current_width = hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    is_run_start = np.append(True, minima[1:] != minima[:-1])
    is_run_start[doc_starts] = True
    min_evicted = np.append(False, hashes[: len(minima) - 1] == minima[:-1])
    starts = np.flatnonzero(is_run_start | min_evicted)
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    min_offsets = sliding_window_view(hashes, width)[starts].argmin(axis=1)
    is_node = (
        (doc_idx >= 0)
        & (starts <= last_starts[doc_idx])
        & (is_run_start[starts] | (min_offsets == width - 1))
    )
    starts = starts[is_node]
    doc_idx = doc_idx[is_node]
    min_offsets = min_offsets[is_node]
    return (
        starts,
        np.minimum(np.append(starts[1:] - 1, last_starts[-1]), last_starts[doc_idx]),
        starts + min_offsets,
    )


def band_windows(passages: PassageConfig, batch: pa.RecordBatch) -> Columns:
    """Compute the ranges of passage starts, ``first`` to ``last``, that share a band ``signature``.

    ``centre`` is the position of the band's first min-hash. Positions are word offsets within a
    text. Signatures are even for the first band and odd for all others. A window is ``tied`` if
    that min-hash recurs within a passage, which makes its alignment ambiguous.
    """
    shingles, bounds = WordBatch.split(batch["text"]).shingles(passages.shingle_words)
    multipliers = generate_odd_multipliers(
        passages.bands * passages.hashes_per_band, seed=4
    )
    windows = []
    for band_idx, band in enumerate(np.split(multipliers, passages.bands)):
        trees = [
            compact_windows(high_32_bits(shingles * m), bounds, passages.width)
            for m in band
        ]
        first = sorted_unique(np.concatenate([firsts for firsts, _, _ in trees]))
        last = sorted_unique(np.concatenate([lasts for _, lasts, _ in trees]))
        centres = [
            positions[np.searchsorted(firsts, first, "right") - 1]
            for firsts, _, positions in trees
        ]
        signature = mix64(
            sum(shingles[positions] * m for positions, m in zip(centres, band))
        ).view(np.int64)
        is_tied = _has_tied_minimum(shingles, *trees[0][1:], passages.width)
        is_tied = is_tied[np.searchsorted(trees[0][0], first, "right") - 1]
        windows.append(
            np.stack(
                (signature << 1 | (band_idx > 0), first, last, centres[0], is_tied)
            )
        )
    signature, first, last, centre, is_tied = np.concatenate(windows, axis=1)
    doc_idx = np.searchsorted(bounds, first, "right") - 1
    return {
        "signature": signature,
        "doc_id": numbers(batch, "doc_id")[doc_idx],
        "first": first - bounds[doc_idx],
        "last": last - bounds[doc_idx],
        "centre": centre - bounds[doc_idx],
        "tied": is_tied > 0,
    }


def _has_tied_minimum(
    shingles: np.ndarray, last_starts: np.ndarray, centres: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each window's centre shingle occurs again within the window."""
    sizes = last_starts + width - centres
    equals_centre = take_ranges(shingles, centres, sizes) == np.repeat(
        shingles[centres], sizes
    )
    return (
        np.diff(np.searchsorted(np.flatnonzero(equals_centre), sizes_to_offsets(sizes)))
        > 1
    )


def shingle_blocks(passages: PassageConfig, batch: pa.RecordBatch) -> Columns:
    """Split each text's 32-bit shingle hashes into numbered blocks for individual lookup."""
    shingles, bounds = WordBatch.split(batch["text"]).shingles(passages.shingle_words)
    doc_idx, block_idx = expand_group_indices(-(-np.diff(bounds) // BLOCK_SHINGLES))
    block_offsets = np.append(
        bounds[doc_idx] + block_idx * BLOCK_SHINGLES, len(shingles)
    )
    return {
        "doc_id": numbers(batch, "doc_id")[doc_idx],
        "block": block_idx,
        "shingles": to_binary(high_32_bits(shingles), block_offsets),
    }


def verify_candidates(
    passages: PassageConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Compare both sides of each candidate pair and return word spans [``start``, ``stop``).

    ``verified`` rows are confirmed duplicates. Every other row is a first-band passage that differs
    from its aligned source, with a ``fingerprint`` for finding its exact duplicates elsewhere.
    """
    blocks = _CandidateBlocks(passages, batch, bounds)
    duplicates = blocks.repeats()
    unmatched = blocks.unequal_passages()
    doc_id, start, stop, source_id, fingerprint = np.hstack((duplicates, unmatched))
    return {
        "doc_id": doc_id,
        "start": start,
        "stop": stop,
        "source_id": source_id,
        "fingerprint": fingerprint,
        "verified": np.arange(len(doc_id)) < duplicates.shape[1],
    }


class _CandidateBlocks:
    """Shingle blocks grouped by candidate pair, with source rows before ``copied`` rows."""

    def __init__(
        self, passages: PassageConfig, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> None:
        self.passages, self.batch = passages, batch
        data, byte_offsets = flatten_bytes(batch["shingles"])
        self.shingles = data.view(np.uint32)
        self.block_starts = byte_offsets // 4
        self.ids = numbers(batch, "doc_id")
        self.firsts = numbers(batch, "first")
        # Offset in ``shingles`` where each row's text would start if all its blocks were fetched.
        self.origins = self.block_starts[:-1] - numbers(batch, "block") * BLOCK_SHINGLES
        self.sources, self.ends = bounds[:-1], bounds[1:]
        self.copies = self.ends - np.add.reduceat(
            numbers(batch, "copied"), self.sources, dtype=int
        )

    def repeats(self) -> np.ndarray:
        """Return the duplicate spans on both sides of each cross-document candidate pair."""
        is_cross_doc = self.ids[self.sources] != self.ids[self.copies]
        rows = np.stack((self.sources, self.copies, self.ends))[:, is_cross_doc]
        starts = (self.origins + self.firsts)[rows[:2]]
        fetched_sizes = (self.block_starts[rows[1:]] - starts).min(axis=0)
        sizes = fetched_sizes.clip(0, numbers(self.batch, "length")[rows[0]])
        chunk_starts = find_run_starts(
            sizes_to_offsets(sizes)[:-1] // _SHINGLE_BATCH_SIZE
        )
        spans = []
        for chunk in np.split(np.arange(len(sizes)), chunk_starts[1:]):
            pair_idx, matches = find_matching_spans_batch(
                self.shingles, starts[:, chunk], sizes[chunk], self.passages
            )
            source_rows, copy_rows = rows[:2, chunk[pair_idx]]
            for side, side_rows in enumerate((source_rows, copy_rows)):
                word_spans = self.firsts[side_rows] + matches[:, side].T
                spans.append(
                    (
                        self.ids[side_rows],
                        *word_spans,
                        self.ids[source_rows],
                        np.zeros_like(side_rows),
                    )
                )
        return np.hstack(spans)

    def unequal_passages(self) -> np.ndarray:
        """Return the passages that do not exactly match their aligned source.

        Checks the ``lead_count`` passages starting at ``lead_first`` for each candidate pair.
        """
        pair_idx, offsets = expand_group_indices(
            numbers(self.batch, "lead_count")[self.copies]
        )
        source_rows = self.sources[pair_idx]
        copy_rows = self.copies[pair_idx]
        starts = numbers(self.batch, "lead_first")[copy_rows] + offsets
        fingerprints = self._fingerprints(self.origins[copy_rows] + starts)
        source_starts = (
            self.origins[source_rows]
            + starts
            + self.firsts[source_rows]
            - self.firsts[copy_rows]
        )
        is_match = self._fingerprints(source_starts) == fingerprints
        is_match &= source_starts >= self.block_starts[source_rows]
        is_match &= source_starts + self.passages.width <= self.block_starts[copy_rows]
        stops = starts + self.passages.min_words
        return np.stack(
            [
                c[~is_match]
                for c in (
                    self.ids[copy_rows],
                    starts,
                    stops,
                    self.ids[source_rows],
                    fingerprints,
                )
            ]
        )

    def _fingerprints(self, starts: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each passage from the fewest shingles covering all its words."""
        last_offset = self.passages.width - 1
        offsets = [*range(0, last_offset, self.passages.shingle_words), last_offset]
        hashes = np.zeros(len(starts), np.uint64)
        for offset, multiplier in zip(
            offsets, generate_odd_multipliers(len(offsets), seed=5)
        ):
            hashes += (
                self.shingles.take(starts + offset, mode="clip").astype(np.uint64)
                * multiplier
            )
        return hashes.view(np.int64)


def find_matching_spans(
    left: np.ndarray, right: np.ndarray, passages: PassageConfig
) -> list[tuple[tuple[int, int], ...]]:
    """Compare two aligned shingle sequences passage by passage and return the matching word spans.

    Overlapping similar passages are merged. On each side, the span is trimmed to start and end
    with a shared shingle and must still contain at least ``min_words`` words.
    """
    starts = np.array([[0], [len(left)]])
    sizes = np.array([min(len(left), len(right))])
    _, spans = find_matching_spans_batch(
        np.append(left, right), starts, sizes, passages
    )
    return [tuple(map(tuple, span_pair)) for span_pair in spans.tolist()]


def find_matching_spans_batch(
    shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching spans for many pairs of sequences, as in ``find_matching_spans``.

    The two rows of ``starts`` hold the left and right start offsets. Returns the pair index of each
    match and the word spans as an array with axes (match, side, start/stop).
    """
    pairs = np.flatnonzero(sizes >= passages.width)
    sizes = sizes[pairs]
    left, right = (
        take_ranges(shingles, side_starts[pairs], sizes) for side_starts in starts
    )
    has_mismatch = np.logical_or.reduceat(left != right, sizes_to_offsets(sizes)[:-1])
    matched_pairs = pairs[~has_mismatch]
    spans = np.zeros((len(matched_pairs), 2, 2), np.int64)
    spans[:, :, 1] = sizes[~has_mismatch, None] + passages.shingle_words - 1
    if has_mismatch.any():
        compare_mask = np.repeat(has_mismatch, sizes)
        pair_idx, similar_spans = _find_similar_spans(
            left[compare_mask], right[compare_mask], sizes[has_mismatch], passages
        )
        matched_pairs = np.append(matched_pairs, pairs[has_mismatch][pair_idx])
        spans = np.concatenate((spans, similar_spans))
    return matched_pairs, spans


def _find_similar_spans(
    left: np.ndarray, right: np.ndarray, sizes: np.ndarray, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find near-duplicate spans in sequence pairs concatenated in ``left`` and ``right``.

    ``sizes`` gives the length of each pair. The result has the same format as that of
    ``find_matching_spans_batch``.
    """
    width = passages.width
    n_positions = len(left)
    bounds = sizes_to_offsets(sizes)
    # A slot encodes a position and a side. Sorting the packed keys orders by shingle, then slot.
    keys = np.stack((left, right), axis=1).ravel().astype(np.int64) << 31 | np.arange(
        2 * n_positions
    )
    keys.sort()
    shingles, slots = keys >> 31, keys & (2**31 - 1)
    positions = slots >> 1
    union_sizes = _count_distinct_per_passage(shingles, positions, n_positions, width)
    side_indices = (np.flatnonzero(slots & 1 == side) for side in (0, 1))
    intersection_sizes = (
        sum(
            _count_distinct_per_passage(
                shingles[idx], positions[idx], n_positions, width
            )
            for idx in side_indices
        )
        - union_sizes
    )
    match_starts = np.flatnonzero(
        100 * intersection_sizes >= passages.percent * union_sizes
    )
    pair_idx = bounds.searchsorted(match_starts, "right") - 1
    in_bounds = match_starts + width <= bounds[pair_idx + 1]
    match_starts = match_starts[in_bounds]
    pair_idx = pair_idx[in_bounds]
    if not len(match_starts):
        return pair_idx, np.empty((0, 2, 2), np.int64)

    is_boundary = (match_starts[1:] > match_starts[:-1] + width) | (
        pair_idx[1:] > pair_idx[:-1]
    )
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    pair_idx = pair_idx[is_span_start]
    starts = match_starts[is_span_start]
    stops = match_starts[is_span_end] + width
    segment_ids = np.bincount(np.append(starts, stops), minlength=n_positions).cumsum()[
        positions
    ]
    same_group = (shingles[1:] == shingles[:-1]) & (segment_ids[1:] == segment_ids[:-1])
    group_ids = sizes_to_offsets(~same_group)
    on_both_sides, is_shared = np.zeros((2, 2 * n_positions), bool)
    on_both_sides[group_ids[1:][same_group & ((slots[1:] ^ slots[:-1]) & 1 == 1)]] = (
        True
    )
    is_shared[slots] = on_both_sides[group_ids]
    spans = np.empty((len(pair_idx), 2, 2), np.int64)
    for side in (0, 1):
        shared_positions = np.flatnonzero(is_shared[side::2])
        spans[:, side, 0] = shared_positions[shared_positions.searchsorted(starts)]
        spans[:, side, 1] = (
            shared_positions[shared_positions.searchsorted(stops) - 1]
            + passages.shingle_words
        )
    has_min_words = (spans[:, :, 1] - spans[:, :, 0]).min(axis=1) >= passages.min_words
    return (
        pair_idx[has_min_words],
        (spans - bounds[pair_idx, None, None])[has_min_words],
    )


def _count_distinct_per_passage(
    shingles: np.ndarray, positions: np.ndarray, n_positions: int, width: int
) -> np.ndarray:
    """Count the distinct shingles in each passage, given input sorted by shingle and position.

    An occurrence counts only in passages that do not contain that shingle's previous occurrence.
    """
    first_passage = np.maximum(positions - width + 1, 0)
    np.maximum(
        first_passage[1:],
        (positions[:-1] + 1) * (shingles[1:] == shingles[:-1]),
        out=first_passage[1:],
    )
    n_passages = n_positions - width + 1
    shingles_per_position = len(positions) // n_positions
    cumulative_counts = np.bincount(first_passage, minlength=n_passages)[
        :n_passages
    ].cumsum()
    return cumulative_counts - shingles_per_position * np.arange(n_passages)
