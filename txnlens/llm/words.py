"""Vectorized tokenization of a text column into hashed words and word patterns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from txnlens.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    flatten_bytes,
    mix64,
    hash_combine,
    generate_odd_multipliers,
    take_ranges,
)
from txnlens.llm.corpus import WHITESPACE

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts in flat arrays. Text ``i`` starts at word ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_stops: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str = WHITESPACE) -> Self:
        """Tokenize ``texts`` on ASCII ``separators``, lowercasing only A to Z."""
        data, byte_offsets = flatten_bytes(texts)
        lowercased = data.tobytes().lower()
        word_byte_table = bytes(chr(code) not in separators for code in range(256))
        in_word = np.frombuffer(
            b"\0" + lowercased.translate(word_byte_table) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        stops = np.flatnonzero(is_boundary & prev_in_word)
        hashes = _hash_spans(lowercased, starts, stops)
        return cls(hashes, np.searchsorted(starts, byte_offsets), starts, stops)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def patterns(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the words at these ``offsets`` from every position; see ``hash_patterns``."""
        return hash_patterns(self.hashes, self.bounds, offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        return self.patterns(range(width))


def hash_patterns(
    items: np.ndarray, bounds: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Slide a pattern of ascending ``offsets`` over each text and hash the items it selects.

    Returns the hashes for all positions where the pattern fits, and their bounds per text.
    If ``items`` has several columns, each is hashed independently.
    """
    max_offset = offsets[-1]
    weights = generate_odd_multipliers(max_offset + 1, seed=1)
    sums = np.zeros(items[max_offset:].shape, np.uint64)
    for offset in offsets:
        sums += items[offset : offset + len(sums)] * weights[offset]
    sizes = np.maximum(np.diff(bounds) - max_offset, 0)
    return mix64(take_ranges(sums, bounds[:-1], sizes)), sizes_to_offsets(sizes)


def _hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_chunks = (stops - starts + 7) >> 3
    span_idx, chunk_idx = expand_group_indices(n_chunks)
    positions = starts[span_idx] + 8 * chunk_idx
    remaining = stops[span_idx] - positions
    chunk_hashes = hash_combine(
        uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining
    )
    return np.add.reduceat(chunk_hashes, sizes_to_offsets(n_chunks)[:-1])
