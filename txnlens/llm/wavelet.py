"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard's token ids.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned, zeros
first, and the next plane holds their next bit. The planes use as many bits as the ids themselves,
but support access, rank and select queries, each in one step per plane.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np

from txnlens.llm.arrays import sizes_to_offsets

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_QUERY_BATCH_SIZE = 2**16


class BitPlane:
    """A packed bit vector with rank and select, using one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed = packed
        self.size = size

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = bit_offset[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS)
        excess_bits = np.clip(_WORD_BITS - prefix_bits, 0, _WORD_BITS - 1).astype(
            np.uint64
        )
        popcounts = np.bitwise_count(self._blocks[block] << excess_bits) * (
            prefix_bits > 0
        )
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word_index, rank_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        word_bytes = np.take_along_axis(words, word_index[:, None], axis=1).view(
            np.uint8
        )
        bit_offset, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), rank_in_word
        )
        return block * _BLOCK_BITS + word_index * _WORD_BITS + bit_offset


class WaveletMatrix:
    def __init__(self, planes: Sequence[bytes], size: int) -> None:
        self.planes = [BitPlane(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ids = np.concatenate(
                (ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits)))
            )
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the stable partitions from the last plane to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            restored = np.empty_like(ids)
            restored[np.flatnonzero(~bits)] = ids[: plane.zeros]
            restored[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        return np.concatenate(
            [self._access(batch) for batch in _split_into_batches(positions)]
        )

    def count(self, token: int, stop: int | None = None) -> int:
        """Count occurrences of ``token`` before position ``stop`` (default: the whole shard)."""
        range_start, range_stop = self._final_range(
            token, self.size if stop is None else stop
        )
        return range_stop - range_start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        final_positions = np.arange(*self._final_range(token, self.size))
        return np.concatenate(
            [
                self._trace_back(token, batch)
                for batch in _split_into_batches(final_positions)
            ]
        )

    def _access(self, positions: np.ndarray) -> np.ndarray:
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ranks = plane.rank(positions)
            ids = 2 * ids + bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return ids

    def _final_range(self, token: int, stop: int) -> tuple[int, int]:
        """Return the contiguous range of the occurrences before ``stop`` in the final ordering."""
        if token >> len(self.planes):
            return 0, 0
        bounds = np.array([0, stop])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ranks = plane.rank(bounds)
            bounds = plane.zeros + ranks if token >> shift & 1 else bounds - ranks
        return int(bounds[0]), int(bounds[1])

    def _trace_back(self, token: int, positions: np.ndarray) -> np.ndarray:
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column containing the given rank and the rank within that column."""
    precedes_rank = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return precedes_rank.sum(axis=1), ranks - (counts * precedes_rank).sum(
        axis=1, dtype=np.int64
    )


def _split_into_batches(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, len(positions) // _QUERY_BATCH_SIZE + 1)
