"""Small vectorised building blocks for the work inside a task."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_combine(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Hash each value together with a small number."""
    return mix64(values + (numbers.astype(np.uint64) + np.uint64(1)) * _INCREMENT)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random odd numbers. Multiplying hashes by one reorders them at random."""
    return hash_combine(
        mix64(np.full(count, seed, np.uint64)), np.arange(count)
    ) | np.uint64(1)


def high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive groups of these sizes: its group, and its place in it."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def take_ranges(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """The ranges of ``values`` with these starts and sizes, one after another."""
    bounds = sizes_to_offsets(sizes)
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as spans in order that do not touch."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    apart = np.flatnonzero(starts[1:] > reach[:-1])
    return np.append(starts[:1], starts[apart + 1]), np.append(reach[apart], reach[-1:])


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items, the smallest that the links (``left``, ``right``) lead to."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the bounds of its values in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of ``values`` between each two ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_rows(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return flatten_bytes(column)[0].view(dtype).reshape(-1, width)
