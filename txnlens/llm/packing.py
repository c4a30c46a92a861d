"""Batch tokenized documents by length, with bucket boundaries that minimise padding."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from txnlens.functions.values import bucket_number
from txnlens.llm.arrays import sizes_to_offsets, expand_group_indices, to_binary
from txnlens.llm.corpus import select_texts, deduplicate_by_doc_id
from txnlens.llm.tasks import Batches, Columns, map_partitions
from txnlens.llm.tokenizing import Vocabulary
from txnlens.operators.frames import (
    aggregate,
    create_local_df,
    project,
    repartition_if_small,
)
from txnlens.operators.skew import with_exclusive_prefix_sum
from txnlens.sources.scratch import ScratchSpace, store

_SEQUENCES_SCHEMA = "doc_id bigint, piece int, n_tokens int, token_ids binary"
_BUCKETS_SCHEMA = "bucket int, padded_length int, batch_rows int, first_row bigint, first_batch bigint"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    buckets: int = 32,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenize ``docs`` and assign the sequences to batches of at most ``token_budget`` tokens.

    Returns one row per sequence: ``doc_id``, ``piece``, ``n_tokens``, the columns added by
    ``assign_batches``, and ``token_ids``. Token ids are little-endian, 16-bit if the vocabulary
    fits and 32-bit otherwise. Use ``collate`` to turn the rows into padded batches.

    Documents over ``max_length`` tokens are split into pieces, not truncated. A null or empty text
    yields just the end-of-text token. Rows are deduplicated by ``doc_id``, rows with a null id are
    dropped, and empty input returns no rows.
    """
    if not 1 <= max_length <= token_budget:
        raise ValueError("max_length must be between 1 and token_budget")
    texts = repartition_if_small(select_texts(deduplicate_by_doc_id(docs)))
    split_fn = partial(_split_into_sequences, vocabulary, max_length)
    sequences = store(map_partitions(texts, split_fn, _SEQUENCES_SCHEMA), "sequences")
    assignments = assign_batches(sequences, buckets, token_budget)
    return assignments.join(sequences.drop("n_tokens"), ["doc_id", "piece"])


def assign_batches(sequences: DataFrame, buckets: int, token_budget: int) -> DataFrame:
    """Assign materialized (``doc_id``, ``piece``, ``n_tokens``) rows to length buckets and batches.

    Adds ``bucket``, its ``padded_length``, ``batch_id`` and the ``slot`` in that batch. Within a
    bucket, sequences are ordered by document and piece, and every batch but the last is full. Only
    the length histogram, at most ``token_budget`` rows, is collected to the driver.
    """
    spark = sequences.sparkSession
    lengths = project(
        sequences, length=f"if(n_tokens BETWEEN 1 AND {token_budget}, n_tokens, 0)"
    )
    histogram = dict(aggregate(lengths, ["length"], n="count(*)").collect())
    if 0 in histogram:
        raise ValueError("every sequence needs between 1 and token_budget tokens")
    boundaries = find_optimal_boundaries(histogram, buckets)
    layout = create_local_df(
        spark,
        list(_compute_bucket_layout(histogram, boundaries, token_budget)),
        _BUCKETS_SCHEMA,
    )
    bucket = bucket_number("n_tokens", [boundary + 1 for boundary in boundaries])
    bucketed = project(sequences, "doc_id", "piece", "n_tokens", bucket=bucket)
    with ScratchSpace(spark, "packing") as scratch:
        ranked = with_exclusive_prefix_sum(
            bucketed, ["bucket", "doc_id", "piece"], "1", scratch.store
        )
        assignments = project(
            ranked.join(layout.hint("broadcast"), "bucket"),
            *bucketed.columns,
            "padded_length",
            batch_id="first_batch + (total_before - first_row) DIV batch_rows",
            slot="int((total_before - first_row) % batch_rows)",
        )
        return store(assignments, "batch-places")


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise the total padded token count.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths,
    and each pass allows one more bucket. The optimal start of the last bucket is non-decreasing in
    ``j``, so a pass uses divide and conquer instead of trying all pairs. Ties go to the earlier start.
    """
    if buckets < 1:
        raise ValueError(f"need at least one bucket, got {buckets}")
    lengths = np.array([0, *sorted(histogram)])
    row_offsets = sizes_to_offsets(
        np.array([histogram[length] for length in lengths[1:]], np.int64)
    )
    last = len(histogram)
    cost = row_offsets * lengths
    backpointers = [np.zeros(last + 1, int)]
    for _ in range(1, min(buckets, last)):
        prev_cost = cost
        cost = cost.copy()
        best_start = np.zeros(last + 1, int)
        ranges = [(1, last, 0, last)]
        while ranges:
            low, high, min_start, max_start = ranges.pop()
            if low <= high:
                j = (low + high) // 2
                candidates = slice(min_start, min(max_start, j - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (row_offsets[j] - row_offsets[candidates]) * lengths[j]
                )
                cost[j], best_start[j] = totals.min(), min_start + totals.argmin()
                ranges += [
                    (low, j - 1, min_start, best_start[j]),
                    (j + 1, high, best_start[j], max_start),
                ]
        backpointers.append(best_start)
    boundaries = []
    while last:
        boundaries.append(int(lengths[last]))
        last = backpointers.pop()[last]
    return boundaries[::-1]


def collate(sequences: DataFrame) -> DataFrame:
    """Return one row per ``pack_documents`` batch, with ``doc_ids``, ``pieces`` and ``lengths``.

    ``input_ids`` is the batch matrix in row-major order, each row zero-padded to ``padded_length``.
    """
    sorted_members = (
        "sort_array(collect_list(struct(slot, doc_id, piece, n_tokens, token_ids)))"
    )
    batches = aggregate(
        sequences, ["batch_id", "padded_length"], members=sorted_members
    )
    row_bytes = "int(padded_length * (length(member.token_ids) DIV member.n_tokens))"
    padded_rows = f"transform(members, member -> string(rpad(member.token_ids, {row_bytes}, X'00')))"
    return project(
        batches,
        "batch_id",
        "padded_length",
        doc_ids="members.doc_id",
        pieces="members.piece",
        lengths="members.n_tokens",
        input_ids=f"binary(array_join({padded_rows}, ''))",
    )


def _split_into_sequences(
    vocabulary: Vocabulary, max_length: int, batches: Batches
) -> Iterator[Columns]:
    for encoded in vocabulary.encode(batches):
        doc_index, piece_index = expand_group_indices(
            -(-np.diff(encoded.bounds) // max_length)
        )
        offsets = np.append(
            encoded.bounds[doc_index] + piece_index * max_length, len(encoded.ids)
        )
        yield {
            "doc_id": encoded.doc_ids[doc_index],
            "piece": piece_index,
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary(encoded.ids, offsets),
        }


def _compute_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> Iterator[Columns]:
    """Yield each bucket's batch size and its starting row and batch offsets."""
    first_row = first_batch = 0
    for bucket, boundary in enumerate(boundaries):
        batch_rows = token_budget // boundary
        yield {
            "bucket": bucket,
            "padded_length": boundary,
            "batch_rows": batch_rows,
            "first_row": first_row,
            "first_batch": first_batch,
        }
        bucket_rows = (
            sum(n for length, n in histogram.items() if length <= boundary) - first_row
        )
        first_row += bucket_rows
        first_batch += -(-bucket_rows // batch_rows)
