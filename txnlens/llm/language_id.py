"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved, so each slot is a bitmask of languages. ANDing an n-gram's slots gives all
languages that contain it. Hits are counted per text and language, each count is corrected for the
false positive rate of that language's filter, and the language with the highest count is predicted.

Letter sequences are highly repetitive, so identical four-letter windows are deduplicated within
each slice of texts, and their prefix n-grams are hashed once per distinct window.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from txnlens.llm.arrays import (
    sizes_to_offsets,
    hash_combine,
    generate_odd_multipliers,
    find_run_starts,
    sorted_unique,
)
from txnlens.llm.corpus import TEXT_EXPR, select_texts
from txnlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    map_texts,
    numbers,
    slice_text_batches,
)
from txnlens.llm.words import hash_patterns
from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    create_local_df,
    project,
    repartition_if_small,
)
from txnlens.sources.scratch import ScratchSpace

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_WINDOW_SIZE = max(_NGRAM_ORDERS)
_SEPARATOR_HASH = hash_combine(np.uint64(0), np.array([0]))[0]
_HASH_MULTIPLIERS = generate_odd_multipliers(2, seed=5)
_SLOTS_PER_NGRAM = 16
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# Alphabetic scripts have four to five bits of entropy per letter. In higher-entropy scripts, such
# as Chinese, windows repeat too rarely for deduplication to pay off.
_MAX_BITS_PER_LETTER = 6

# Bytes of text per inference batch. This bounds the size of the window dictionary.
_INFERENCE_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter over ``languages``, ordered by descending training data size.

    ``masks`` has one row of one-byte bitmasks for every eight languages.
    """

    languages: tuple[str, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's Bloom filter."""
        fill_ratios = [
            np.bincount(row, minlength=256) @ _BYTE_BITS / len(row)
            for row in self.masks
        ]
        return np.concatenate(fill_ratios)[: len(self.languages)] ** len(
            _HASH_MULTIPLIERS
        )

    def identify(self, batch: pa.RecordBatch) -> Columns:
        letters, alphabet, bounds, has_letter = _encode_letters(batch["text"])
        windows, window_indices = _index_windows(letters, alphabet)
        counts = sum(
            self._matches(windows[:n], window_indices, bounds) for n in _NGRAM_ORDERS
        )
        # Append a zero-count column for the "undetermined" label.
        counts = np.pad(np.maximum(counts, 0), ((0, 0), (0, 1)))
        best_idx = np.where(has_letter, counts.argmax(axis=1), len(self.languages))
        scores = counts[np.arange(len(best_idx)), best_idx] / np.maximum(
            counts.sum(axis=1), 1e-12
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(best_idx),
            "score": scores,
        }

    def _matches(
        self, letter_hashes: np.ndarray, found: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return an unbiased estimate of the number of matching n-grams per text and language.

        ``found`` maps each text position to the n-gram in ``letter_hashes`` that starts there.
        """
        grams, is_valid = _hash_ngrams(letter_hashes)
        slots = _hash_to_slots(grams, self.masks.shape[1])
        fp_rates = self.false_positive_rates
        hits = np.empty((len(bounds) - 1, len(fp_rates)), np.uint32)
        for row_idx, row in enumerate(self.masks):
            masks = (np.bitwise_and.reduce(row.take(slots)) * is_valid).take(found)
            for bit, column in enumerate(hits.T[8 * row_idx : 8 * row_idx + 8]):
                column[:] = np.add.reduceat(
                    masks >> bit & 1, bounds[:-1], dtype=hits.dtype
                )
        ngram_counts = np.maximum(np.diff(bounds) - len(letter_hashes) + 1, 0)
        return (hits - ngram_counts[:, None] * fp_rates) / np.maximum(
            1 - fp_rates, 1e-12
        )


def fit_language_filter(
    labelled: DataFrame,
    min_rate: float = 1e-6,
    min_ratio: float = 0.25,
    max_bytes: int = 2**24,
) -> LanguageFilter:
    """Fit a filter on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    An n-gram is typical of a language if its relative frequency there is at least ``min_rate`` and
    at least ``min_ratio`` times its maximum across languages. This stops quotations and mislabelled
    rows from adding every n-gram to every filter. The filter never exceeds ``max_bytes``.
    """
    spark = labelled.sparkSession
    texts = repartition_if_small(
        project(
            labelled.filter("lang IS NOT NULL"), lang="string(lang)", text=TEXT_EXPR
        )
    )
    partial_counts = map_partitions(
        texts, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    with ScratchSpace(spark, "language-filter") as scratch:
        counts = scratch.store(aggregate(partial_counts, ["lang", "gram"], n="sum(n)"))
        totals = aggregate(counts, ["lang"], total="sum(n)", grams="count(*)").collect()
        totals.sort(key=lambda row: (-row.total, row.lang))
        lang_rows = [
            {**row.asDict(), "number": lang_idx} for lang_idx, row in enumerate(totals)
        ]
        languages = create_local_df(
            spark, lang_rows, "lang string, total bigint, number int"
        )
        rates = project(
            counts.join(broadcast_if_small(languages, len(lang_rows)), "lang"),
            "gram",
            "number",
            rate="n / total",
        ).filter(f"rate >= {min_rate}")
        candidates = project(rates, "*", best="max(rate) OVER (PARTITION BY gram)")
        max_ngrams = min(max((row.grams for row in totals), default=1), 1 / min_rate)
        masks = _allocate_masks(len(totals), max_ngrams, max_bytes)
        _set_bits(masks, candidates.filter(f"rate >= {min_ratio} * best"))
    return LanguageFilter(tuple(row.lang for row in totals), masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, without a shuffle.

    The score is the language's share of all corrected counts. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to the language
    with more training text. Long texts are read in full, rows with a null or duplicate ``doc_id``
    are classified like any other, and empty input returns no rows.
    """
    schema = "doc_id bigint, lang_pred string, score double"
    return map_texts(
        repartition_if_small(select_texts(docs)),
        model.identify,
        schema,
        _INFERENCE_BATCH_BYTES,
    )


def _allocate_masks(n_languages: int, grams: float, max_bytes: int) -> np.ndarray:
    n_rows = max(-(-n_languages // 8), 1)
    target_log2_slots = int(_SLOTS_PER_NGRAM * grams).bit_length()
    max_log2_slots = (max_bytes // n_rows).bit_length() - 1
    return np.zeros(
        (n_rows, 2 ** max(min(target_log2_slots, max_log2_slots), 1)), np.uint8
    )


def _set_bits(masks: np.ndarray, typical_ngrams: DataFrame) -> None:
    """Populate ``masks`` in place. Spark ORs the bits, so at most one row per byte is collected."""
    bits = map_batches(
        typical_ngrams,
        partial(_compute_bit_masks, masks.shape[1]),
        "cell int, mask smallint",
    )
    cells = aggregate(bits, ["cell"], mask="bit_or(mask)").toArrow()
    masks.flat[numbers(cells, "cell")] = numbers(cells, "mask")


def _compute_bit_masks(n_slots: int, batch: pa.RecordBatch) -> Columns:
    row, bit = np.divmod(numbers(batch, "number"), 8)
    cells = row * n_slots + _hash_to_slots(
        numbers(batch, "gram").view(np.uint64), n_slots
    )
    return {"cell": cells.ravel(), "mask": np.tile(1 << bit, len(cells))}


def _hash_to_slots(grams: np.ndarray, n_slots: int) -> np.ndarray:
    """Map n-gram hashes to slot indices, with one row per hash function."""
    return (
        _HASH_MULTIPLIERS[:, None] * grams >> np.uint64(65 - n_slots.bit_length())
    ).view(np.int64)


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                letters, alphabet, _, _ = _encode_letters(chunk["text"])
                for grams, counts in _count_distinct_ngrams(letters, alphabet):
                    yield {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams.view(np.int64),
                        "n": counts,
                    }


def _count_distinct_ngrams(
    letters: np.ndarray, alphabet: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and counts of the distinct n-grams for each n-gram order.

    One sort covers all orders because it makes windows with the same prefix adjacent.
    """
    keys, counts = np.unique(
        _encode_window_keys(letters, len(alphabet)), return_counts=True
    )
    for n in _NGRAM_ORDERS:
        prefixes = keys // len(alphabet) ** (_WINDOW_SIZE - n)
        starts = find_run_starts(prefixes)
        grams, is_valid = _hash_ngrams(
            _decode_window_keys(prefixes[starts], alphabet, n)
        )
        yield grams[is_valid], np.add.reduceat(counts, starts)[is_valid]


def _index_windows(
    letters: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows as columns of letter hashes, and the window index for each position."""
    probs = np.bincount(letters) / len(letters)
    if (
        -probs @ np.log2(probs) > _MAX_BITS_PER_LETTER
        or len(alphabet) ** _WINDOW_SIZE >= 2**64
    ):
        return _sliding_windows(alphabet.take(letters), _SEPARATOR_HASH), np.arange(
            len(letters)
        )
    encoded = pa.array(_encode_window_keys(letters, len(alphabet))).dictionary_encode()
    windows = _decode_window_keys(encoded.dictionary.to_numpy(), alphabet, _WINDOW_SIZE)
    return windows, encoded.indices.to_numpy().astype(np.intp)


def _sliding_windows(letters: np.ndarray, pad_value: int | np.uint64) -> np.ndarray:
    """Return the window starting at each position as a column, right-padded with ``pad_value``."""
    padded = np.append(letters, np.full(_WINDOW_SIZE - 1, pad_value, letters.dtype))
    return sliding_window_view(padded, len(letters))


def _encode_window_keys(letters: np.ndarray, base: int) -> np.ndarray:
    """Encode each window as an integer, one digit per letter, in a dtype that cannot overflow."""
    keys = np.zeros(len(letters), np.min_scalar_type(base**_WINDOW_SIZE))
    for digits in _sliding_windows(letters, 0):
        keys *= base
        keys += digits
    return keys


def _decode_window_keys(keys: np.ndarray, alphabet: np.ndarray, n: int) -> np.ndarray:
    """Decode each ``n``-digit key into a column of letter hashes."""
    letter_hashes = np.empty((n, len(keys)), np.uint64)
    for row in letter_hashes[::-1]:
        quotient = keys // len(alphabet)
        row[:] = alphabet.take((keys - quotient * len(alphabet)).astype(np.intp))
        keys = quotient
    return letter_hashes


def _hash_ngrams(letter_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's n-gram hash and a mask of the n-grams that lie within a single text.

    Consecutive separators occur only at text boundaries.
    """
    n = len(letter_hashes)
    is_separator = letter_hashes == _SEPARATOR_HASH
    (grams,), _ = hash_patterns(letter_hashes, np.array([0, n]), range(n))
    return grams, ~(is_separator[:-1] & is_separator[1:]).any(axis=0)


def _encode_letters(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as lowercase letters, with a single separator around each word.

    Returns the letters as alphabet indices, the hashed alphabet (separator at index 0), the text
    boundaries in the letter array, and a mask of the texts that contain a letter.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lowercase_table, is_letter = _build_letter_tables()
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    alphabet = sorted_unique(lowercase_table[distinct_codes])
    code_to_letter = np.zeros(distinct_codes[-1] + 1, np.min_scalar_type(len(alphabet)))
    code_to_letter[distinct_codes] = np.searchsorted(
        alphabet, lowercase_table[distinct_codes]
    )
    letters = code_to_letter.take(code_points)
    keep_mask = np.append(True, (letters[1:] | letters[:-1]) > 0)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    bounds = np.searchsorted(keep_indices, offsets)
    return (
        letters.take(keep_indices),
        hash_combine(np.uint64(0), alphabet),
        bounds,
        has_letter,
    )


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first maps letters and combining marks to lowercase and everything else to 0. The second
    flags letters.
    """
    categories = bytes(
        ord(unicodedata.category(chr(code))[0]) for code in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories, "S1")
    word_char_codes = np.flatnonzero((categories == b"L") | (categories == b"M"))
    lowercase_table = np.zeros(len(categories), np.uint32)
    lowercase_table[word_char_codes] = [
        ord(chr(code).lower()[0]) for code in word_char_codes
    ]
    return lowercase_table, categories == b"L"
