"""Compare all windows that share a signature with each other, within a task.

Each window is compared with its candidates in document id order, until none of them can mark any
more of its words as duplicates. Candidates are pruned only when the shingle overlap proves that
they cannot, so a boilerplate phrase in many different passages needs no comparisons. In a large
group, all candidates that have the window's shingles at the same positions produce the same
matches, so one comparison covers them all.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from txnlens.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    flatten_bytes,
    high_32_bits,
    mix64,
    hash_combine,
    find_run_starts,
    sorted_unique,
    take_ranges,
    to_binary,
)
from txnlens.llm.compact_windows import PassageConfig, find_matching_spans_batch
from txnlens.llm.tasks import Columns, numbers
from txnlens.llm.words import WordBatch

# Duplication level of a word: repeated in another document, or copied from an earlier one.
_REPEATED, _COPIED = 1, 2

_CANDIDATE_BATCH_SIZE = 64
_SHIFTED_SHINGLE_BATCH_SIZE = 2**13

# Minimum number of candidates at which grouping them by fingerprint is worth the cost.
_LARGE_GROUP_THRESHOLD = 192
_SIMILAR_ROWS_THRESHOLD = 24


def window_stretches(passages: PassageConfig, batch: pa.RecordBatch) -> Columns:
    """Extract the context of each of a text's ``windows``: its shingles plus one passage per side.

    Positions are relative to ``origin``. ``known`` holds each word's duplication level according to
    the text's ``spans``, and ``minimum`` is the shingle at the window's centre.
    """
    words = WordBatch.split(batch["text"])
    width = passages.width
    shingles, bounds = words.shingles(passages.shingle_words)
    word_levels = np.zeros(len(words.hashes), np.uint8)
    for offset, spans in zip(words.bounds, batch["spans"].to_pylist()):
        for start, stop, copied in sorted(spans or (), key=lambda span: span[2]):
            word_levels[offset + start : offset + stop] = (
                _COPIED if copied else _REPEATED
            )
    doc_idx, _ = expand_group_indices(batch["windows"].value_lengths().to_numpy())
    windows = pa.RecordBatch.from_struct_array(batch["windows"].flatten())
    origin = np.maximum(numbers(windows, "first") - width, 0)
    sizes = (
        np.minimum(numbers(windows, "last") + 2 * width, np.diff(bounds)[doc_idx])
        - origin
    )
    n_words = sizes + passages.shingle_words - 1
    min_hashes = high_32_bits(shingles[bounds[doc_idx] + numbers(windows, "centre")])
    shingles = take_ranges(high_32_bits(shingles), bounds[doc_idx] + origin, sizes)
    word_levels = take_ranges(word_levels, words.bounds[doc_idx] + origin, n_words)
    return {
        "signature": windows["signature"],
        "n": windows["n"],
        "doc_id": numbers(batch, "doc_id")[doc_idx],
        "origin": origin,
        **{name: numbers(windows, name) - origin for name in ("first", "last")},
        "minimum": min_hashes,
        "shingles": to_binary(shingles, sizes_to_offsets(sizes)),
        "known": to_binary(word_levels, sizes_to_offsets(n_words)),
    }


def compare_holders(
    passages: PassageConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Find additional duplicate spans within groups of ``window_stretches``, each sorted by id."""
    groups = _WindowGroups(passages, batch, bounds)
    spans = np.array([*groups.repeats(_COPIED), *groups.repeats(_REPEATED)], np.int64)
    return dict(zip(("doc_id", "start", "stop", "source_id"), spans.reshape(-1, 4).T))


class _WindowGroups:
    """Groups of windows, with an inverted index from each window's own shingles to its row."""

    def __init__(
        self, passages: PassageConfig, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> None:
        self.passages, width = passages, passages.width
        self.ids, self.origins, self.firsts, lasts, min_hashes = (
            numbers(batch, name)
            for name in ("doc_id", "origin", "first", "last", "minimum")
        )
        data, byte_offsets = flatten_bytes(batch["shingles"])
        self.shingles = data.view(np.uint32)
        self.edges = byte_offsets // 4
        word_levels, self.word_edges = flatten_bytes(batch["known"])
        self.known = word_levels.copy()
        self.bounds, self.crowd = bounds, None

        self.sizes = lasts - self.firsts + width
        self.own_edges = sizes_to_offsets(self.sizes)
        self.rows, positions = expand_group_indices(self.sizes)
        group = expand_group_indices(np.diff(bounds))[0][self.rows]
        hashes = take_ranges(
            self.shingles, self.edges[:-1] + self.firsts, self.sizes
        ).astype(np.int64)
        keys = group << 32 | hashes
        idx = np.arange(len(hashes))
        order = np.sort(hashes << 31 | idx) & (2**31 - 1)
        self.lists = np.append(find_run_starts(keys[order]), len(keys))
        self.listed = self.rows[order]
        self.kinds, prev_idx = np.empty((2, len(keys)), np.int64)
        self.kinds[order], occurrence = expand_group_indices(np.diff(self.lists))
        prev_idx[order] = np.where(occurrence > 0, np.roll(order, 1), -width)

        centres = np.flatnonzero(hashes == min_hashes[self.rows])
        self.tied = np.bincount(self.rows[centres], minlength=len(min_hashes)) != 1
        self.centres = self.firsts.astype(np.int64)
        self.centres[self.rows[centres]] += positions[centres]

        self.fresh = idx - prev_idx >= width
        first_passage = np.maximum(np.maximum(idx - width, prev_idx) + 1, 0)
        n_distinct = np.cumsum(np.bincount(first_passage, minlength=len(keys))) - idx
        is_start = positions <= (self.sizes - width)[self.rows]
        min_distinct = np.minimum.reduceat(
            np.where(is_start, n_distinct, width), self.own_edges[bounds[:-1]]
        )
        percent = passages.percent
        min_overlap = np.maximum(
            -(-percent * n_distinct // 100),
            -(-percent * (n_distinct + min_distinct[group]) // (100 + percent)),
        )
        # How many shingles of the passage starting here may be missing from a similar passage.
        self.slack = np.where(is_start, n_distinct - min_overlap, -1)

    def repeats(self, level: int) -> Iterator[tuple[int, ...]]:
        """Yield spans raising words to ``level``, from earlier documents if copied, else later."""
        if level == _COPIED:
            shared = (
                self.ids[self.listed[self.lists[:-1]]][self.kinds] < self.ids[self.rows]
            )
        else:
            shared = (
                self.ids[self.listed[self.lists[1:] - 1]][self.kinds]
                > self.ids[self.rows]
            )
        start, low, high = self._extents(shared, self.fresh, self.slack)
        rows = self.rows[start]
        cum_unmarked = sizes_to_offsets(self.known < level)
        offset = self.word_edges[rows] + self.firsts[rows] - self.own_edges[rows]
        for row in sorted_unique(
            rows[cum_unmarked[offset + high] > cum_unmarked[offset + low]]
        ):
            yield from self._settle(row, shared[None, self._own(row)], level)

    def _settle(
        self, row: int, any_shared: np.ndarray, level: int
    ) -> Iterator[tuple[int, ...]]:
        """Compare ``row`` with candidates until their combined overlap cannot mark another word."""
        candidates = self._partners(row, any_shared, level)
        seen = set()
        viable = np.flatnonzero(self._may_add(row, candidates, level))
        for chunk in np.split(
            candidates[viable], find_run_starts(viable // _CANDIDATE_BATCH_SIZE)
        )[1:]:
            shared = self._shared_with(row, chunk)
            indices = []
            for idx in sorted_unique(self._pending(row, shared, level)[0]):
                other = chunk[idx]
                dedup_key = (
                    self.firsts[other],
                    self.sizes[other],
                    self._stretch(other).tobytes(),
                )
                if dedup_key not in seen:
                    seen.add(dedup_key)
                    indices.append(idx)
            aligned = self._aligned_matches(row, chunk[indices])
            for idx, other in zip(indices, chunk[indices].tolist()):
                if other in aligned:
                    span_iter = self._note(row, other, *aligned[other])
                else:
                    span_iter = self._compare_tied(row, other, shared[None, idx], level)
                if new_spans := list(span_iter):
                    yield from new_spans
                    if not len(self._pending(row, any_shared, level)[0]):
                        return

    def _partners(self, row: int, any_shared: np.ndarray, level: int) -> np.ndarray:
        """Look up the candidates for ``row`` in the inverted index.

        A span has a shared shingle on both sides of each word, so probing the rarer side is enough.
        """
        _, _, low, high = self._pending(row, any_shared, level)
        if not len(low):
            return low
        unmarked = low[0] + np.flatnonzero(
            self._own_words(row)[low[0] : high[-1]] < level
        )
        shingle_ids = self.kinds[self._own(row)]
        suffix_start = max(unmarked[0] - self.passages.shingle_words + 1, 0)
        sides = (
            sorted_unique(side)
            for side in (shingle_ids[: unmarked[-1] + 1], shingle_ids[suffix_start:])
        )
        ranges = [
            (self.lists[side], self.lists[side + 1] - self.lists[side])
            for side in sides
        ]
        rows = sorted_unique(
            take_ranges(self.listed, *min(ranges, key=lambda side: side[1].sum()))
        )
        candidate_ids = self.ids[rows]
        doc_id = self.ids[row]
        return rows[
            candidate_ids < doc_id if level == _COPIED else candidate_ids > doc_id
        ]

    def _may_add(self, row: int, candidates: np.ndarray, level: int) -> np.ndarray:
        """Return a mask that is False for large-group candidates that cannot mark any new word."""
        if len(candidates) < _LARGE_GROUP_THRESHOLD or self.tied[row]:
            return np.ones(len(candidates), bool)
        if self.crowd is None or row not in self.crowd.rows:
            group = np.searchsorted(self.bounds, row, "right")
            self.crowd = _LargeGroupIndex(
                self, range(*self.bounds[group - 1 : group + 1])
            )
        set_hashes, fingerprints = self.crowd.looks(self._stretch(row))[
            :, candidates - self.crowd.rows.start
        ]
        _, first_idx, cluster_ids = np.unique(
            set_hashes, return_index=True, return_inverse=True
        )
        viable_clusters = self._pending(
            row, self._shared_with(row, candidates[first_idx]), level
        )[0]
        is_viable = (
            np.bincount(viable_clusters, minlength=len(first_idx))[cluster_ids] > 0
        )
        untied = np.flatnonzero(is_viable & ~self.tied[candidates])
        if len(untied) > _CANDIDATE_BATCH_SIZE:
            _, cluster_ids, sizes = np.unique(
                fingerprints[untied], return_inverse=True, return_counts=True
            )
            for cluster_id in np.flatnonzero(sizes >= _SIMILAR_ROWS_THRESHOLD):
                members = untied[cluster_ids == cluster_id]
                is_viable[members] = self._add_words(row, candidates[members], level)
        return is_viable

    def _add_words(self, row: int, cluster: np.ndarray, level: int) -> np.ndarray:
        """Check which candidates with the same fingerprint would mark new words on either side."""
        ((shift, matches),) = self._aligned_matches(row, cluster[:1]).values()
        skip = max(-shift, 0)
        adds_words = np.zeros(len(cluster), bool)
        offsets = (
            self.word_edges[cluster] + self.centres[cluster] - self.centres[row] + skip
        )
        for (own_start, own_stop), (start, stop) in matches:
            adds_words |= (
                self.known[self.word_edges[row] + skip :][own_start:own_stop].min()
                < level
            )
            candidate_levels = sliding_window_view(self.known, stop - start)[
                offsets + start
            ]
            adds_words |= candidate_levels.min(axis=1) < (
                _REPEATED if level == _COPIED else _COPIED
            )
        return adds_words

    def _shared_with(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the window's own shingles that each candidate contains.

        A candidate's mask is all False if the shared shingles span less than one passage.
        """
        values, shingle_ids = np.unique(self._stretch(row), return_inverse=True)
        sizes = self.edges[candidates + 1] - self.edges[candidates]
        candidate_shingles = take_ranges(self.shingles, self.edges[candidates], sizes)
        idx = np.minimum(np.searchsorted(values, candidate_shingles), len(values) - 1)
        is_match = values[idx] == candidate_shingles
        membership = np.zeros((len(candidates), len(values)), bool)
        membership[
            np.repeat(np.arange(len(candidates)), sizes)[is_match], idx[is_match]
        ] = True
        shared = membership[:, shingle_ids]
        extent = (
            len(shingle_ids) - shared.argmax(axis=1) - shared[:, ::-1].argmax(axis=1)
        )
        shared[extent < self.passages.width] = False
        return shared[:, self.firsts[row] :][:, : self.sizes[row]]

    def _pending(
        self, row: int, shared: np.ndarray, level: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row of ``shared``, start and word bounds of passages that may mark words."""
        own_slice, size = self._own(row), self.sizes[row]
        is_first, max_missing = (
            np.tile(values[own_slice], len(shared))
            for values in (self.fresh, self.slack)
        )
        extents = np.stack(self._extents(shared.ravel(), is_first, max_missing))
        mask_idx = extents[0] // size
        start, low, high = extents - mask_idx * size
        cum_unmarked = sizes_to_offsets(self._own_words(row) < level)
        adds_words = cum_unmarked[high] > cum_unmarked[low]
        return (
            mask_idx[adds_words],
            start[adds_words],
            low[adds_words],
            high[adds_words],
        )

    def _extents(
        self, shared: np.ndarray, is_first: np.ndarray, max_missing: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts of passages with enough shingle overlap, and its word bounds."""
        width = self.passages.width
        cum_missing = sizes_to_offsets(is_first & ~shared)
        shared_idx = np.flatnonzero(shared)
        n_missing = cum_missing[width:] - cum_missing[:-width]
        start = np.flatnonzero(n_missing <= max_missing[: len(n_missing)])
        low = np.searchsorted(shared_idx, start)
        high = np.searchsorted(shared_idx, start + width)
        nonempty = low < high
        return (
            start[nonempty],
            shared_idx[low[nonempty]],
            shared_idx[high[nonempty] - 1] + self.passages.shingle_words,
        )

    def _aligned_matches(
        self, row: int, candidates: np.ndarray
    ) -> dict[int, tuple[int, list]]:
        """Compute the shift and matches of all candidates alignable by min-hash, in one batch."""
        candidates = candidates[~(self.tied[candidates] | self.tied[row])]
        if not len(candidates):
            return {}
        shifts = self.centres[candidates] - self.centres[row]
        matches = self._matches(row, candidates, shifts)
        return dict(zip(candidates.tolist(), zip(shifts.tolist(), matches)))

    def _matches(
        self, row: int, candidates: np.ndarray, shifts: np.ndarray
    ) -> list[list]:
        sides = np.stack((np.full_like(candidates, row), candidates))
        starts = self.edges[sides] + np.maximum((-shifts, shifts), 0)
        sizes = (self.edges[sides + 1] - starts).min(axis=0)
        pairs, pair_spans = find_matching_spans_batch(
            self.shingles, starts, sizes, self.passages
        )
        matches = [[] for _ in candidates]
        for pair, spans in zip(pairs.tolist(), pair_spans.tolist()):
            matches[pair].append(spans)
        return matches

    def _compare_tied(
        self, row: int, candidate: int, shared: np.ndarray, level: int
    ) -> Iterator[tuple[int, ...]]:
        """Compare two windows with a tied min-hash by aligning each pair of similar passages."""
        own_sets, candidate_sets, similar = self._similar_sets(row, candidate)
        pending = np.stack(self._pending(row, shared, level)[1:], axis=1).tolist()
        word_slices = {start: slice(low, high) for start, low, high in pending}
        word_levels = self._own_words(row)
        seen_shifts = set()
        match_cache = {}
        for start in np.flatnonzero(similar.any(axis=1)[own_sets]).tolist():
            if (
                start not in word_slices
                or word_levels[word_slices[start]].min() >= level
            ):
                continue
            starts = self.firsts[candidate] + np.flatnonzero(
                similar[own_sets[start], candidate_sets]
            )
            for shift in sorted(
                set((starts - self.firsts[row] - start).tolist()) - seen_shifts
            ):
                if shift not in match_cache:
                    match_cache = self._matches_around(
                        row, candidate, shift, 4 * len(seen_shifts)
                    )
                seen_shifts.add(shift)
                yield from self._note(row, candidate, shift, match_cache[shift])
                if word_levels[word_slices[start]].min() >= level:
                    break

    def _matches_around(
        self, row: int, candidate: int, shift: int, radius: int
    ) -> dict[int, list]:
        """Compute the matches at ``shift`` and prefetch nearby shifts, often needed next."""
        size = min(len(self._stretch(side)) for side in (row, candidate))
        radius = min(radius, _SHIFTED_SHINGLE_BATCH_SIZE // (2 * size))
        shifts = np.arange(shift - radius, shift + radius + 1)
        return dict(
            zip(
                shifts.tolist(),
                self._matches(row, np.full_like(shifts, candidate), shifts),
            )
        )

    def _similar_sets(
        self, row: int, candidate: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both windows' shingle set ids per passage, and a mask of Jaccard-similar pairs."""
        sides = [self._own_shingles(row), self._own_shingles(candidate)]
        width = self.passages.width
        values = sorted_unique(np.concatenate(sides))
        set_ids = []
        sets = []
        for side in sides:
            counts = np.zeros((len(side) + 1, len(values)), np.int32)
            np.cumsum(side[:, None] == values, axis=0, out=counts[1:])
            membership = counts[width:] > counts[:-width]
            is_new_set = np.append(
                True, (membership[1:] != membership[:-1]).any(axis=1)
            )
            set_ids.append(np.cumsum(is_new_set) - 1)
            sets.append(membership[is_new_set].astype(float))
        intersection = sets[0] @ sets[1].T
        union = sets[0].sum(axis=1)[:, None] + sets[1].sum(axis=1) - intersection
        return *set_ids, 100 * intersection >= self.passages.percent * union

    def _note(
        self, row: int, candidate: int, shift: int, matches: Sequence
    ) -> Iterator[tuple[int, ...]]:
        """Record and yield the spans of one alignment that raise a word's level on either side."""
        sides = (row, max(-shift, 0)), (candidate, max(shift, 0))
        source_id = min(self.ids[row], self.ids[candidate])
        for spans in matches:
            for (side, skip), (start, stop) in zip(sides, spans):
                level = _REPEATED if self.ids[side] == source_id else _COPIED
                word_levels = self.known[self.word_edges[side] + skip :][start:stop]
                if word_levels.min() < level:
                    np.maximum(word_levels, level, out=word_levels)
                    offset = self.origins[side] + skip
                    yield self.ids[side], offset + start, offset + stop, source_id

    def _own(self, row: int) -> slice:
        return slice(self.own_edges[row], self.own_edges[row + 1])

    def _own_shingles(self, row: int) -> np.ndarray:
        return self._stretch(row)[self.firsts[row] :][: self.sizes[row]]

    def _own_words(self, row: int) -> np.ndarray:
        return self.known[
            self.word_edges[row] + self.firsts[row] : self.word_edges[row + 1]
        ]

    def _stretch(self, row: int) -> np.ndarray:
        return self.shingles[self.edges[row] : self.edges[row + 1]]


class _LargeGroupIndex:
    """An inverted index over the full contexts of one group's ``rows``.

    A comparison depends only on where a candidate has the other side's shingles, where its context
    ends within one passage of those, and where its own shingles repeat. The hash of all three is
    the candidate's *fingerprint*.
    """

    def __init__(self, groups: _WindowGroups, rows: range) -> None:
        self.rows, width = rows, groups.passages.width
        bounds = groups.edges[rows.start : rows.stop + 1]
        shingles = groups.shingles[bounds[0] : bounds[-1]].astype(np.int64)
        keys = np.sort(shingles << 31 | np.arange(len(shingles)))
        self.shingles = keys >> 31
        order = keys & (2**31 - 1)
        row_idx, pos = expand_group_indices(np.diff(bounds))
        offset = (pos - groups.centres[rows.start + row_idx]).view(np.uint64)
        before = np.minimum(pos, width)
        after = np.minimum(np.diff(bounds)[row_idx] - pos, width)
        position_hashes = hash_combine(
            hash_combine(offset, shingles), before * (width + 1) + after
        )
        self.owners = row_idx[order]
        self.marks = position_hashes[order]
        repeat_idx = np.flatnonzero(
            (np.diff(self.shingles) == 0) & (np.diff(self.owners) == 0)
        )
        self.repeats = np.zeros(len(rows), np.uint64)
        repeat_hashes = hash_combine(
            mix64(offset[order[repeat_idx]]), np.diff(order)[repeat_idx]
        )
        np.add.at(self.repeats, self.owners[repeat_idx], repeat_hashes)

    def looks(self, context: np.ndarray) -> np.ndarray:
        """Return each row's hash of the shingles shared with ``context``, and its fingerprint."""
        query = sorted_unique(context).astype(np.int64)
        starts, stops = (
            self.shingles.searchsorted(query, side) for side in ("left", "right")
        )
        set_hashes, fingerprints = hashes = np.stack(
            (np.zeros_like(self.repeats), self.repeats)
        )
        for start, stop, shingle_hash in zip(
            starts, stops, hash_combine(np.uint64(0), query)
        ):
            if stop - start > 1:
                set_hashes[self.owners[start:stop]] += shingle_hash
                np.add.at(fingerprints, self.owners[start:stop], self.marks[start:stop])
        return hashes
