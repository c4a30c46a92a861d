"""Language-agnostic text statistics used as quality signals."""

import numpy as np
import pyarrow as pa

from txnlens.llm.arrays import flatten_bytes, high_32_bits, find_run_starts
from txnlens.llm.words import WordBatch

# Bytes outside these classes are lowercase or non-ASCII, and therefore mostly letters.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_feeds": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "quotes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values(), 1) if code in members), 0
    )
    for code in range(256)
)

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTIC_NAMES`` per full text. All but the two logs are fractions."""
    data, text_offsets = flatten_bytes(texts)
    n_bytes = np.diff(text_offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    bin_indices = np.repeat(n_classes * np.arange(len(texts)), n_bytes) + byte_classes
    class_counts = np.bincount(bin_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )

    words = WordBatch.split(texts)
    n_words = np.maximum(words.counts, 1)
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    word_bytes = np.bincount(
        word_rows, words.byte_stops - words.byte_starts, len(texts)
    )
    adjacent_repeat_rows = word_rows[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    return np.column_stack(
        (
            class_counts[:, 1:] / np.maximum(n_bytes, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(word_bytes / n_words),
            np.bincount(adjacent_repeat_rows, minlength=len(texts)) / n_words,
            _duplicate_fraction(words.hashes, words.bounds),
            _duplicate_fraction(*words.shingles(3)),
        )
    )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in that text."""
    sizes = np.diff(offsets)
    keys = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | high_32_bits(hashes))
    n_distinct = np.bincount(keys[find_run_starts(keys)] >> 32, minlength=len(sizes))
    return (sizes - n_distinct) / np.maximum(sizes, 1)
