"""Sharded storage for reading, counting and searching a corpus's tokens without the source text.

``<path>/shards`` has one Zstandard-compressed Parquet file per shard. Its single row holds the bit
planes of a wavelet matrix over the shard's token ids, and the ids and sizes of its documents.
``<path>/manifest`` records each shard's position in the corpus; it is written last, so its presence
marks the store as complete. Spark writes and commits all files, on any file system it supports.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from txnlens.llm.arrays import sizes_to_offsets, to_binary
from txnlens.llm.corpus import select_texts, deduplicate_by_doc_id
from txnlens.llm.tasks import Batches, Columns, map_partitions
from txnlens.llm.tokenizing import EncodedBatch, Vocabulary
from txnlens.llm.wavelet import WaveletMatrix
from txnlens.operators.frames import broadcast_if_small, project
from txnlens.operators.skew import with_exclusive_prefix_sum
from txnlens.sources.scratch import ScratchSpace

_SHARD_SCHEMA = (
    "first_doc_id bigint, n_tokens bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
    "planes array<binary>"
)
_MANIFEST_SCHEMA = "first_doc_id bigint, start bigint, stop bigint"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    tokens: WaveletMatrix

    def locate(self, positions: np.ndarray) -> Columns:
        doc_indices = np.searchsorted(self.doc_bounds, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "doc_offset": positions - self.doc_bounds[doc_indices],
        }


class TokenStore:
    """The token ids of all documents in ascending ``doc_id`` order. Positions are zero-based."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        shard_tokens: int = 2**22,
    ) -> Self:
        """Tokenize ``docs`` into a new store. Texts are shuffled once, to range-partition by id.

        A shard ends after the document that brings it to ``shard_tokens``, so documents are never
        split across shards. A null or empty text is encoded as just the end-of-document token.
        Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and empty
        input produces an empty store.
        """
        spark = docs.sparkSession
        texts = select_texts(deduplicate_by_doc_id(docs))
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        shards = map_partitions(
            sorted_texts,
            partial(_build_shards, vocabulary, shard_tokens),
            _SHARD_SCHEMA,
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )
        shard_sizes = spark.read.schema("first_doc_id bigint, n_tokens bigint").parquet(
            f"{path}/shards"
        )
        with ScratchSpace(spark, "token-store") as scratch:
            shard_offsets = with_exclusive_prefix_sum(
                shard_sizes, ["first_doc_id"], "n_tokens", scratch.store
            )
            manifest = project(
                shard_offsets,
                "first_doc_id",
                start="total_before",
                stop="total_before + n_tokens",
            )
            manifest.write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32) per document."""

        def decode_shard(shard: _Shard) -> Columns:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "token_ids": to_binary(
                    shard.tokens.decode().astype("<u4"), shard.doc_bounds
                ),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        return self._map_shards(self._shards, decode_shard, schema)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given token, using two rank queries per plane and shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Columns:
            return {
                "token": unique_tokens,
                "n": [shard.tokens.count(token) for token in unique_tokens],
            }

        shard_counts = self._map_shards(
            self._shards, count_tokens, "token bigint, n bigint"
        )
        return shard_counts.groupBy("token").sum("n").toDF("token", "n")

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``doc_offset`` for every occurrence of ``token``."""

        def find_occurrences(shard: _Shard) -> Columns:
            return shard.locate(shard.tokens.occurrences(token))

        schema = "position bigint, doc_id bigint, doc_offset bigint"
        return self._map_shards(self._shards, find_occurrences, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, reading only the overlapping shards."""

        def read_range(shard: _Shard) -> Columns:
            local_range = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.tokens.size
            )
            positions = np.arange(*local_range)
            return {**shard.locate(positions), "token": shard.tokens.access(positions)}

        overlapping = self._manifest.filter(f"stop > {start:d} AND start < {stop:d}")
        min_id, max_id = overlapping.selectExpr(
            "min(first_doc_id)", "max(first_doc_id)"
        ).first()
        shards = self._shards.filter(
            self._shards["first_doc_id"].between(min_id, max_id)
        )
        schema = "position bigint, doc_id bigint, doc_offset bigint, token bigint"
        return self._map_shards(shards, read_range, schema)

    def _map_shards(
        self, shards: DataFrame, func: Callable[[_Shard], Columns], schema: str
    ) -> DataFrame:
        manifest = broadcast_if_small(self._manifest, self._manifest.count())
        shards_with_offsets = shards.join(manifest, "first_doc_id")
        return map_partitions(
            shards_with_offsets,
            lambda batches: map(func, _deserialize_shards(batches)),
            schema,
        )


def _build_shards(
    vocabulary: Vocabulary, shard_tokens: int, batches: Batches
) -> Iterator[Columns]:
    buffer: list[EncodedBatch] = []
    remaining_capacity = shard_tokens
    for encoded in vocabulary.encode(batches):
        start = 0
        while start < len(encoded.doc_ids):
            stop = np.searchsorted(
                encoded.bounds, encoded.bounds[start] + max(remaining_capacity, 1)
            )
            offsets = encoded.bounds[start : stop + 1]
            ids = encoded.ids[offsets[0] : offsets[-1]]
            buffer.append(
                EncodedBatch(encoded.doc_ids[start:stop], ids, offsets - offsets[0])
            )
            start = stop
            remaining_capacity = remaining_capacity - len(ids)
            if remaining_capacity <= 0:
                yield _build_shard_row(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield _build_shard_row(buffer)


def _build_shard_row(batches: list[EncodedBatch]) -> Columns:
    matrix = WaveletMatrix.build(np.concatenate([batch.ids for batch in batches]))
    doc_ids = np.concatenate([batch.doc_ids for batch in batches])
    return {
        "first_doc_id": doc_ids[:1],
        "n_tokens": [matrix.size],
        "doc_ids": [doc_ids],
        "doc_sizes": [np.concatenate([np.diff(batch.bounds) for batch in batches])],
        "planes": [[plane.packed for plane in matrix.planes]],
    }


def _deserialize_shards(batches: Batches) -> Iterator[_Shard]:
    for batch in batches:
        for index in range(batch.num_rows):
            (row,) = batch.slice(index, 1).to_pylist()
            matrix = WaveletMatrix(row["planes"], row["n_tokens"])
            doc_bounds = sizes_to_offsets(row["doc_sizes"])
            yield _Shard(row["start"], np.array(row["doc_ids"]), doc_bounds, matrix)
