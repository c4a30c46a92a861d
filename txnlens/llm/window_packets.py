"""Per-task steps that group windows by signature.

There is about one window for every three words, and most have a unique signature. Windows are
therefore shuffled once, in packets per signature range, and only shared ones become rows.

To avoid skew, a task with many windows for one signature sends only those of its first and last
document to that range, carrying the total ``weight``. The rest are deferred with a weight of 0 and
spread over all tasks, to be joined with the result later. This way no signature overloads a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from txnlens.llm.arrays import flatten_bytes, hash_combine, find_run_starts, to_binary
from txnlens.llm.compact_windows import PassageConfig, band_windows
from txnlens.llm.tasks import Batches, Columns, slice_text_batches

_WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("signature", "doc_id")]
    + [(name, np.int32) for name in ("first", "last", "centre", "weight")]
)

_WINDOW_BATCH_SIZE = 2**19
_LARGE_GROUP_THRESHOLD = 64
_DEFERRED_WINDOWS_PER_PACKET = 1024


def pack_windows(
    passages: PassageConfig, ranges: int, batches: Batches
) -> Iterator[Columns]:
    """Yield the texts' windows as packets, partitioned into about ``ranges`` signature ranges.

    A window with a tied min-hash has weight 2, because one alignment is not enough to resolve it.
    """
    buffer, n_buffered = [], 0
    for texts in slice_text_batches(batches):
        columns = band_windows(passages, texts)
        buffer.append(np.empty(len(columns["tied"]), _WINDOW_DTYPE))
        for name in _WINDOW_DTYPE.names:
            buffer[-1][name] = (
                1 + columns["tied"] if name == "weight" else columns[name]
            )
        n_buffered += len(buffer[-1])
        if n_buffered >= _WINDOW_BATCH_SIZE:
            yield from _build_packets(np.concatenate(buffer), ranges)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _build_packets(np.concatenate(buffer), ranges)


def shared_windows(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
    """Return the windows that are deferred or whose signature occurs in multiple documents.

    The latter include the signature's first document and the total weight ``n`` of its windows.
    ``batch`` must contain complete signature ranges.
    """
    unpacked = flatten_bytes(batch["windows"])[0].view(_WINDOW_DTYPE)
    weighted = np.flatnonzero(unpacked["weight"])
    deferred = np.flatnonzero(unpacked["weight"] == 0)
    weighted = weighted[np.argsort(unpacked["signature"][weighted])]
    windows = unpacked.take(weighted)
    starts, run, first_id, last_id = _find_signature_runs(windows)
    source_centres = np.where(
        windows["doc_id"] == first_id[run], windows["centre"], 2**31 - 1
    )
    stats = {
        "source_id": first_id,
        "source_centre": np.minimum.reduceat(source_centres, starts),
        "n": np.add.reduceat(windows["weight"], starts, dtype=np.int64),
    }
    shared = np.flatnonzero((first_id < last_id)[run])
    selected = unpacked.take(np.append(weighted[shared], deferred))
    return {
        **{name: np.ascontiguousarray(selected[name]) for name in _WINDOW_DTYPE.names},
        **{
            name: np.pad(values[run[shared]], (0, len(deferred)))
            for name, values in stats.items()
        },
    }


def _build_packets(windows: np.ndarray, ranges: int) -> Iterator[Columns]:
    windows = windows.take(np.argsort(windows["signature"]))
    starts, run, first_id, last_id = _find_signature_runs(windows)
    is_interior = (first_id[run] < windows["doc_id"]) & (
        windows["doc_id"] < last_id[run]
    )
    deferred_weights = np.add.reduceat(windows["weight"] * is_interior, starts)
    deferred_weights[deferred_weights < _LARGE_GROUP_THRESHOLD] = 0
    is_deferred = is_interior & (deferred_weights > 0)[run]

    weighted = windows.compress(~is_deferred)
    weighted["weight"][find_run_starts(weighted["signature"])] += deferred_weights
    partition_keys = (weighted["signature"] >> 32) * ranges >> 32
    starts = find_run_starts(partition_keys)
    yield {
        "place": partition_keys[starts],
        "windows": to_binary(weighted, np.append(starts, len(weighted))),
    }

    if len(deferred := windows.compress(is_deferred)):
        deferred["weight"] = 0
        starts = np.arange(0, len(deferred), _DEFERRED_WINDOWS_PER_PACKET)
        partition_keys = hash_combine(
            deferred["doc_id"][starts].view(np.uint64), starts
        ).view(np.int64)
        yield {
            "place": partition_keys,
            "windows": to_binary(deferred, np.append(starts, len(deferred))),
        }


def _find_signature_runs(windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return signature run starts, each window's run index, and each run's min and max doc id."""
    starts = find_run_starts(windows["signature"])
    ids = windows["doc_id"]
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(windows)))
    return (
        starts,
        run,
        np.minimum.reduceat(ids, starts),
        np.maximum.reduceat(ids, starts),
    )
