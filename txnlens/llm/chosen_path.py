"""The per-task steps of a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples an average of ``1 / threshold`` positions of the MinHash sketch. For each
position, a document is routed to the child keyed by its MinHash value there. Two documents at the
threshold therefore share one node per level in expectation, while less similar pairs share fewer
with each level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from txnlens.llm.arrays import (
    binary_to_rows,
    expand_group_indices,
    high_32_bits,
    mix64,
    hash_combine,
    generate_odd_multipliers,
    find_run_starts,
    label_components,
    sorted_unique,
)
from txnlens.llm.tasks import Columns, numbers
from txnlens.llm.words import WordBatch

LEVELS_PER_STEP = 4

_SKETCH_SIZE = 128
_PERMUTATIONS = (high_32_bits(generate_odd_multipliers(_SKETCH_SIZE, seed=2)) | 1)[
    :, None
]
_SHINGLE_BATCH_SIZE = 2048
# Probability that sketch screening rejects a pair exactly at the threshold.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-6
# Full shingle sets are compared in candidate groups of at most about twice this many shingles.
_SHINGLES_PER_GROUP = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate documents.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. A pair exactly at the threshold still shares a node at ``max_depth``
    with probability ``recall``. Recall is much higher for pairs that are more similar or that reach
    a leaf earlier, as nearly all do. ``leaf_size`` is the number of documents compared exhaustively
    at once.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99
    max_depth: int = 16
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 50 to 100, and recall between 0 and 1"
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "shingle_words must be at least 1, and leaf_size at least 2"
            )
        if self.max_depth < 1 or self.max_depth % LEVELS_PER_STEP:
            raise ValueError(
                f"max_depth must be a positive multiple of {LEVELS_PER_STEP}"
            )

    @cached_property
    def trees(self) -> int:
        """The minimum number of independent trees needed to achieve ``recall``."""
        agreement_rates = np.arange(_SKETCH_SIZE + 1) / _SKETCH_SIZE
        second_child_prob = 100 / self.percent - 1
        miss_prob = np.zeros(_SKETCH_SIZE + 1)
        for _ in range(self.max_depth):
            child_miss_prob = 1 - agreement_rates * (1 - miss_prob)
            miss_prob = child_miss_prob * (
                1 - second_child_prob + second_child_prob * child_miss_prob
            )
        return next(
            n
            for n in count(1)
            if self._agreement_odds @ miss_prob**n <= 1 - self.recall
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch positions required for a full set comparison."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds), _SCREENING_FALSE_NEGATIVE_RATE
            )
        )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """The binomial PMF of the number of matching positions for a pair at the threshold."""
        p, n = self.percent / 100, _SKETCH_SIZE
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def sketch_texts(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Compute the size, 128-bit fingerprint and MinHash sketch of each text's shingle set."""
    shingle_sets = list(compute_shingle_sets(batch["text"], similarity.shingle_words))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "sketch": [_minhash(shingles).tobytes() for shingles in shingle_sets],
    }


def descend(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Route documents ``LEVELS_PER_STEP`` levels down from their ``node``, or from all roots."""
    sketches = binary_to_rows(batch["sketch"], np.uint16, _SKETCH_SIZE)
    if "node" in batch.schema.names:
        rows = np.arange(batch.num_rows)
        nodes = numbers(batch, "node").view(np.uint64)
    else:
        rows, tree_idx = expand_group_indices(np.full(batch.num_rows, similarity.trees))
        nodes = generate_odd_multipliers(similarity.trees, seed=3)[tree_idx]
    for _ in range(LEVELS_PER_STEP):
        parent_idx, child_idx = expand_group_indices(
            (100 / similarity.percent + high_32_bits(nodes) / 2**32).astype(int)
        )
        rows = rows[parent_idx]
        branch_hashes = hash_combine(nodes[parent_idx], child_idx)
        nodes = hash_combine(
            branch_hashes, sketches[rows, branch_hashes % np.uint64(_SKETCH_SIZE)]
        )
    return {"node": nodes.view(np.int64), "doc_id": numbers(batch, "doc_id")[rows]}


def screen_leaves(
    similarity: SimilarityConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Compare sketches pairwise within each leaf and group the candidate near-duplicates.

    Pairs with the same ``label`` are skipped because they are already in the same component.
    """
    doc_ids, labels, sizes = (
        numbers(batch, name) for name in ("doc_id", "label", "n_shingles")
    )
    sketches = binary_to_rows(batch["sketch"], np.uint16, _SKETCH_SIZE)
    candidate_groups = []
    for leaf in map(slice, bounds[:-1], bounds[1:]):
        agreement = (sketches[leaf, None] == sketches[leaf]).sum(axis=2, dtype=np.uint8)
        size_mask = 100 * sizes[leaf, None] >= similarity.percent * sizes[leaf]
        label_mask = labels[leaf, None] < labels[leaf]
        left, right = np.nonzero(
            (agreement >= similarity.min_agreement)
            & size_mask
            & size_mask.T
            & label_mask
        )
        if len(left):
            candidate_groups += [
                doc_ids[leaf][members]
                for members in _group_candidate_pairs(sizes[leaf], left, right)
            ]
    return {"doc_ids": candidate_groups}


def confirm_bundles(
    similarity: SimilarityConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Verify each candidate group by exact Jaccard similarity of the full shingle sets.

    Emits only the edges needed to span each connected component.
    """
    doc_ids = numbers(batch, "doc_id")
    root_idx = np.arange(len(doc_ids))
    for start, stop in pairwise(bounds):
        shingle_sets = list(
            compute_shingle_sets(batch["text"][start:stop], similarity.shingle_words)
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets)
        is_similar = 100 * intersections >= similarity.percent * (
            sizes[:, None] + sizes - intersections
        )
        root_idx[start:stop] = start + label_components(
            len(shingle_sets), *np.nonzero(is_similar)
        )
    is_non_root = doc_ids != doc_ids[root_idx]
    return {"doc_id": doc_ids[is_non_root], "other_id": doc_ids[root_idx][is_non_root]}


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = WordBatch.split(texts)
    shingles, bounds = words.shingles(shingle_words)
    for doc_idx, n_words in enumerate(words.counts):
        if 0 < n_words < shingle_words:
            word_hashes = words.hashes[
                words.bounds[doc_idx] : words.bounds[doc_idx + 1]
            ]
            yield hash_combine(word_hashes, np.arange(n_words)).sum(keepdims=True)
        else:
            yield sorted_unique(shingles[bounds[doc_idx] : bounds[doc_idx + 1]])


def _minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash sketch with a 16-bit hash of the minimum under each permutation."""
    tokens = high_32_bits(shingles) | 1
    minima = np.full(_SKETCH_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(tokens), _SHINGLE_BATCH_SIZE):
        permuted = _PERMUTATIONS * tokens[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(minima, permuted.min(axis=1), out=minima)
    return mix64(minima.astype(np.uint64)).astype(np.uint16)


def _group_candidate_pairs(
    sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Return groups of documents that together cover every candidate pair.

    Each connected component forms one group, or one per pair of chunks if it spans several chunks.
    """
    n = len(sizes)
    components = label_components(n, left, right)
    order = np.argsort(components, kind="stable")
    chunk_ids = np.empty(n, np.int64)
    chunk_ids[order] = np.unique(
        np.cumsum(sizes[order]) // _SHINGLES_PER_GROUP, return_inverse=True
    )[1]
    low = np.minimum(chunk_ids[left], chunk_ids[right])
    high = np.maximum(chunk_ids[left], chunk_ids[right])
    group_keys = ((components[left] * n + low) * n + high) * n
    group_keys, members = np.divmod(
        sorted_unique(np.concatenate((group_keys + left, group_keys + right))), n
    )
    return np.split(members, find_run_starts(group_keys)[1:])


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices.

    Only the off-diagonal entries are valid.
    """
    set_idx, _ = expand_group_indices(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    set_idx = set_idx[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column_idx, _ = expand_group_indices(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start, stop in pairwise(
        [*find_run_starts(column_idx // _SHINGLE_BATCH_SIZE), len(column_idx)]
    ):
        batch_columns = column_idx[start:stop] - column_idx[start]
        membership = np.zeros((len(shingle_sets), batch_columns[-1] + 1), np.float32)
        membership[set_idx[start:stop], batch_columns] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
