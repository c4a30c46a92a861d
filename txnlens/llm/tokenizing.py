"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnlens.llm.arrays import sizes_to_offsets, flatten_bytes, take_ranges, to_binary
from txnlens.llm.tasks import Batches, numbers, slice_text_batches

_SLICE_BYTES = 2**21
_MAX_CACHE_BYTES = 64 * 2**20
_BYTES_PER_CACHE_ENTRY = 120
_WORDS_PER_CALL = 256

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids of several documents. Document ``i`` starts at ``bounds[i]``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, filename: str, end_id: int, directory: str | None = None) -> Self:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        """Encode batches of (``doc_id``, ``text``), adding no special tokens except ``end_id``."""
        encoder = _get_encoder(self)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield EncodedBatch(
                numbers(batch, "doc_id"),
                terminated_ids,
                offsets + np.arange(len(offsets)),
            )


class _CachingEncoder:
    """Tokenizes each distinct word once, when that gives the same ids as tokenizing full texts.

    A byte-level tokenizer never merges across the splits from ``_find_word_boundaries``. Other
    tokenizers receive full texts. Ids are 16-bit if the vocabulary fits, and 32-bit otherwise.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        max_id = max(vocabulary.end_id, *token_to_id.values())
        self._dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        definition = json.loads(vocabulary.definition)
        self._by_word = _is_plain_byte_level(definition)
        # Added tokens are extracted first, so whitespace before one is treated as ending the text.
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        non_word_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens.values()),
        ]
        self._begins_word = ~np.isin(np.arange(256), non_word_bytes)
        self._word_heads = {
            bytes([ord(" "), code]) for code in np.flatnonzero(self._begins_word)
        }
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[[*token_to_id.values()]] = [*map(len, token_to_id)]
        self._token_bytes[[*added_tokens]] = [*map(len, added_tokens.values())]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets, self._begins_word)
            if self._by_word
            else text_offsets
        )
        segments = to_binary(data, boundaries).dictionary_encode()
        encoded, offsets = flatten_bytes(
            self._look_up(segments.dictionary.to_numpy(False).tolist())
        )
        offsets //= self._dtype.itemsize
        indices = segments.indices.to_numpy()
        sizes = np.diff(offsets)[indices]
        ids = take_ranges(encoded.view(self._dtype), offsets[indices], sizes)
        return ids, sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, segments: list[bytes]) -> pa.Array:
        """Return each segment's token ids as bytes, tokenizing any cache misses."""
        cache = self._known
        misses = [segment for segment in segments if segment not in cache]
        if self._by_word:
            words = [segment for segment in misses if segment[:2] in self._word_heads]
            cache.update(zip(words, self._ask_together(words)))
        cache.update(
            (segment, self._ask(segment).tobytes())
            for segment in misses
            if segment not in cache
        )
        self._known_bytes += _estimate_cache_bytes(sum(map(len, misses)), len(misses))
        encoded = pa.array([cache[segment] for segment in segments], pa.large_binary())
        if self._known_bytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since the earliest entries tend to be the most frequent.
            while self._known_bytes > _MAX_CACHE_BYTES // 2:
                self._known_bytes -= _estimate_cache_bytes(len(cache.popitem()[0]))
        return encoded

    def _ask(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self._dtype)

    def _ask_together(self, words: list[bytes]) -> Iterator[bytes]:
        """Tokenize space-prefixed words in batches, then split the ids by word byte length."""
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._ask(b"".join(batch))
            offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                sizes_to_offsets([*map(len, batch)]),
            )
            packed = ids.tobytes()
            yield from (
                packed[start:stop]
                for start, stop in pairwise((offsets * ids.itemsize).tolist())
            )


def _estimate_cache_bytes(text_bytes: int, n_entries: int = 1) -> int:
    """Estimate the bytes needed to cache segments and their token ids."""
    return 3 * text_bytes + _BYTES_PER_CACHE_ENTRY * n_entries


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    """Return the encoder shared by all tasks in this worker process."""
    return _CachingEncoder(vocabulary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(map(_crosses_word_boundaries, definition["added_tokens"]))
    )


def _crosses_word_boundaries(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return is_context_sensitive or any(
        character in token["content"] for character in " \n.,"
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return the offsets where the byte-level regex always splits, regardless of context.

    These are before a space or line feed that ends a run of whitespace, after such a line feed,
    and between a letter and a period or comma.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    ends_run = begins_word[next_bytes]
    ends_run[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = False
    is_line_feed = ends_run & (current_bytes == ord("\n"))
    precedes_punctuation = _IS_LETTER[current_bytes] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_bytes)] = is_line_feed | (
        ends_run & (current_bytes == ord(" "))
    )
    is_boundary[1 : len(current_bytes) + 1] |= is_line_feed | precedes_punctuation
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
