"""Bin-pack documents into training sequences, aiming to minimise the sequence count."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_chunks, lengths_to_offsets
from tallyhouse.llm.bins import bin_completion, items_in_bin_order
from tallyhouse.llm.corpus import get_shuffle_partitions, select_texts
from tallyhouse.llm.tokens import Pieces, Tokenization
from tallyhouse.storage.scratch import materialise

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def compute_piece_metadata(
    docs: DataFrame, tokenization: Tokenization, capacity: int
) -> DataFrame:
    """Return each document piece's start, length and the CRC-32 of its 32-bit token ids."""

    def compute_chunk_metadata(chunk: pa.RecordBatch) -> dict:
        token_ids, text_offsets = tokenization.encode(chunk["text"])
        pieces = Pieces.cut(np.diff(text_offsets), capacity)
        return {
            "doc_id": chunk["doc_id"].take(pieces.text),
            "piece": pieces.number.astype(np.int32),
            "start": pieces.start,
            "length": pieces.length,
            "ids_crc32": [
                zlib.crc32(ids) for ids in np.split(token_ids, pieces.bounds[1:-1])
            ],
        }

    return map_chunks(select_texts(docs), compute_chunk_metadata, _PIECES_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    pieces_per_group: int = 20_000,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Assign each document piece a `sequence_id` and an `offset` using bin completion.

    A document is encoded as its token ids plus the end token. It is split only if it exceeds
    `capacity`, into full pieces and a remainder. Piece lengths, not token ids, are distributed
    evenly across groups regardless of source or content, and each group has a search budget of
    `steps_per_piece` steps per piece. The budget only limits the improvement over best fit: every
    piece is always placed.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`. Null or
    empty text encodes to just the end token. Every row is packed, including duplicates and null
    ids; pieces of equal length are placed in id order. Empty input yields empty output.
    """
    metadata_df = compute_piece_metadata(docs, tokenization, capacity)
    pieces_df = materialise(
        metadata_df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    n_groups = max(math.ceil(pieces_df.count() / pieces_per_group), 1)
    columns = metadata_df.columns

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.select(columns).sort_by([(name, "ascending") for name in columns])
        lengths = group["length"].to_numpy()
        bins = bin_completion(lengths.tolist(), capacity, steps_per_piece * len(group))
        order = items_in_bin_order(lengths, bins)
        counts = np.array([len(bin_) for bin_ in bins])
        group_offsets = lengths_to_offsets(lengths[order])[:-1]
        sequence_id = (key[0].as_py() << 32) + np.repeat(np.arange(len(bins)), counts)
        offset = group_offsets - np.repeat(
            group_offsets[lengths_to_offsets(counts)[:-1]], counts
        )
        packed = group.take(order).append_column("sequence_id", pa.array(sequence_id))
        return packed.append_column("offset", pa.array(offset))

    # Rows are small but the search is expensive, so partitions must not be coalesced by size.
    n_partitions = min(n_groups, get_shuffle_partitions(docs.sparkSession))
    return (
        pieces_df.select(*columns, F.pmod("lot", F.lit(n_groups)).alias("group"))
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
    )
