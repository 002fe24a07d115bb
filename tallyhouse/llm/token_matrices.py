"""Pack token ids into binary sequences for a training loop.

Uses best-fit-decreasing packing (Ding et al., "Fewer truncations improve language modeling", 2024).
Each task packs its own documents in bounded shards, so token ids are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    binary_column,
    iter_chunks,
    flatten_bytes,
    list_column,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
)
from tallyhouse.llm.bins import best_fit_decreasing, items_in_bin_order
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.tokens import Pieces, Tokenization

_SEQUENCES_SCHEMA = (
    "n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, "
    "dtype string, input_ids binary, position_ids binary"
)
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class _Shard:
    """Tokenized documents that are packed together."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def joined(cls, shards: list["_Shard"]) -> "_Shard":
        return cls(
            pa.concat_arrays([shard.doc_ids for shard in shards]),
            np.concatenate([shard.lengths for shard in shards]),
            np.concatenate([shard.ids for shard in shards]),
        )

    def sequences(self, capacity: int, pad_id: int) -> Iterator[pa.RecordBatch]:
        segments = Pieces.cut(self.lengths, capacity)
        bins = best_fit_decreasing(segments.length.tolist(), capacity)
        order = items_in_bin_order(segments.length, bins)
        bin_offsets = lengths_to_offsets(np.array([len(bin_) for bin_ in bins]))
        batch_size = max(_CELLS_PER_BATCH // capacity, 1)
        for start in range(0, len(bins), batch_size):
            offsets = bin_offsets[start : start + batch_size + 1]
            yield self._matrix(
                segments,
                order[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                capacity,
                pad_id,
            )

    def _matrix(
        self,
        segments: Pieces,
        indices: np.ndarray,
        offsets: np.ndarray,
        capacity: int,
        pad_id: int,
    ) -> pa.RecordBatch:
        """Build a batch from the segments at `indices`, split into sequences at `offsets`."""
        lengths = segments.length[indices]
        segment_counts = np.diff(offsets)
        token_offsets = lengths_to_offsets(lengths)
        row_offsets = np.arange(len(offsets)) * capacity
        n_tokens = np.diff(token_offsets[offsets])
        segment_ends = token_offsets[1:] - np.repeat(
            token_offsets[offsets[:-1]], segment_counts
        )
        cu_seqlens = np.insert(segment_ends, offsets[:-1], 0).astype(np.int32)

        token_mask = np.arange(capacity) < n_tokens[:, None]
        input_ids = np.full(token_mask.shape, pad_id, self.ids.dtype)
        input_ids[token_mask] = self.ids[
            expand_ranges(segments.bounds[indices], lengths)
        ]
        position_ids = np.zeros_like(input_ids)
        position_ids[token_mask] = expand_ranges(np.zeros_like(lengths), lengths)
        columns = {
            "n_tokens": n_tokens.astype(np.int32),
            "doc_ids": list_column(self.doc_ids.take(segments.text[indices]), offsets),
            "doc_starts": list_column(segments.start[indices], offsets),
            "cu_seqlens": list_column(
                cu_seqlens, lengths_to_offsets(segment_counts + 1)
            ),
            "dtype": pa.repeat(self.ids.dtype.str, len(segment_counts)),
            "input_ids": binary_column(input_ids.ravel(), row_offsets),
            "position_ids": binary_column(position_ids.ravel(), row_offsets),
        }
        return pa.record_batch(columns)


def _iter_shards(
    batches: Batches, tokenization: Tokenization, capacity: int, shard_tokens: int
) -> Iterator[_Shard]:
    buffer = []
    for chunk in iter_chunks(batches):
        ids, offsets = tokenization.encode(chunk["text"])
        downcast_ids = (
            ids.astype(tokenization.id_type()) if capacity <= 1 << 16 else ids
        )
        # Copy the ids, since a slice would keep the whole batch's texts in memory.
        doc_ids = chunk["doc_id"].take(np.arange(len(chunk)))
        buffer.append(_Shard(doc_ids, np.diff(offsets), downcast_ids))
        if sum(len(part.ids) for part in buffer) >= shard_tokens:
            shard, buffer = _Shard.joined(buffer), []
            yield shard
    if buffer:
        yield _Shard.joined(buffer)


def pack_token_ids(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents into rows of `capacity` token ids, so any file or batch forms a matrix.

    - `input_ids`: the concatenated segments, padded with the EOS id after `n_tokens`.
    - `position_ids`: positions, reset to 0 for each segment. Both columns use the NumPy `dtype`.
    - `cu_seqlens`: cumulative segment lengths starting at 0, for variable-length attention.
    - `doc_ids`, `doc_starts`: each segment's document id and token offset in that document.

    Only documents longer than `capacity` are split, and no tokens are dropped. Null or empty text
    yields just the EOS id. All rows are packed, including duplicates and rows with a null id.
    Segments of equal length are placed in input order. Empty input produces empty output.
    """

    def pack_partition(batches: Batches) -> Batches:
        for shard in _iter_shards(batches, tokenization, capacity, shard_tokens):
            yield from shard.sequences(capacity, tokenization.end_id)

    sequences = map_batches(select_texts(docs), pack_partition, _SEQUENCES_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_token_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of `pack_token_ids` to a new Parquet directory and read it back."""
    # Small row groups let the writer and data loaders buffer only a few thousand sequences.
    sequences.write.option("parquet.block.size", 16 << 20).parquet(
        path, mode="errorifexists"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.RecordBatch, column: str = "input_ids") -> np.ndarray:
    """Return a zero-copy matrix view of a batch's `input_ids` or `position_ids`."""
    data, _ = flatten_bytes(sequences[column])
    return data.view(sequences["dtype"][0].as_py()).reshape(len(sequences), -1)
