"""Test bin packing against exhaustive search, and packed token IDs against the tokenizer."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bins import (
    best_fit_decreasing,
    bin_completion,
    bin_count_lower_bound,
)
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import TOKENIZER_FILE, packed_sequences
from tallyhouse.llm.token_matrices import (
    as_matrix,
    pack_token_ids,
    write_token_matrices,
)
from tallyhouse.llm.tokens import Tokenization
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    read_sample_rows,
    sort_null_safe,
)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count using a bitmask DP with state (bins used, last bin's load)."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (*dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for n, load, s in transitions
            )
        )
    return dp[-1][0]


def assert_valid_packing(bins, sizes: list[int], capacity: int) -> None:
    assert sorted(size for bin_ in bins for size in bin_) == sorted(sizes)
    assert all(0 < sum(bin_) <= capacity for bin_ in bins)


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
@settings(deadline=None, database=None)
def test_segment_tree_best_fit_matches_linear_scan(case):
    (capacity, sizes), loads = case, []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert_valid_packing(bins, sizes, capacity)
    assert sorted(map(sum, bins)) == sorted(loads)


def test_bin_completion_is_optimal_and_no_worse_than_best_fit_on_early_stop():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        min_size, max_size = rng.choice([(15, 45), (5, 60), (24, 36), (1, 100)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randrange(12))]
        bins = bin_completion(sizes, 100, 10**6)
        best_fit = best_fit_decreasing(sizes, 100)
        assert_valid_packing(bins, sizes, 100)
        assert (
            bin_count_lower_bound(sizes, 100)
            <= len(bins)
            == optimal_bin_count(sizes, 100)
        )
        improved_count += len(bins) < len(best_fit)
        early_stop_bins = bin_completion(sizes, 100, rng.randrange(8))
        assert_valid_packing(early_stop_bins, sizes, 100)
        assert len(early_stop_bins) <= len(best_fit)
    assert improved_count


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(tokenization, file_name):
    rng = random.Random(1)
    encoder = Tokenization.named(file_name, end_id=7)
    fragments = [*"aeΣİß1.'s \t\n\x0b\x1c\x85\xa0\u0301 🙂\x00", "<|endoftext|>", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(encoder.path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        [*enc.ids, 7] for enc in expected
    ]


def assert_valid_packing_plan(
    placements: list, rows: list[tuple], plain_ids, capacity: int
) -> int:
    """Assert that all pieces are packed contiguously within capacity; return the sequence count."""
    expected = [
        (
            row[0],
            start // capacity,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4")),
        )
        for row, ids in ((row, plain_ids(row[1])) for row in rows)
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    ]
    assert sort_null_safe(tuple(piece)[:5] for piece in placements) == sort_null_safe(
        expected
    )
    sequences = defaultdict(list)
    for piece in placements:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        starts, lengths = zip(*sorted(spans))
        assert (
            list(starts) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_sample_packing_is_within_one_bin_of_lower_bound(spark, small_dir, plain_ids):
    placements = packed_sequences(spark, small_dir).collect()
    sequence_count = assert_valid_packing_plan(
        placements, read_sample_rows(small_dir), plain_ids, 2048
    )
    assert (
        sequence_count
        <= bin_count_lower_bound([piece.length for piece in placements], 2048) + 1
    )


def test_packs_edge_case_rows_across_multiple_groups(spark, tokenization, plain_ids):
    rows = [*edge_case_rows(), (7, "a " * 63), (8, "a " * 64), *[(9, "one copy")] * 300]
    placements = pack_documents(
        make_documents_df(spark, rows), tokenization, 64, pieces_per_group=500
    ).collect()
    assert_valid_packing_plan(placements, rows, plain_ids, 64)
    assert (
        len({piece.sequence_id >> 32 for piece in placements if piece.doc_id == 9}) > 2
    )


def test_token_matrices_round_trip_all_documents(
    spark, tmp_path, tokenization, plain_ids
):
    rows = [
        *edge_case_rows(),
        *((n, " ".join(random_words(n, n % 45))) for n in range(10, 400)),
    ]
    sequences_df = pack_token_ids(
        make_documents_df(spark, rows), tokenization, capacity=128
    )
    write_token_matrices(sequences_df, str(tmp_path / "ids"))
    (batch,) = pq.read_table(tmp_path / "ids").combine_chunks().to_batches()
    ids = as_matrix(batch)
    positions = as_matrix(batch, "position_ids")
    segments = []
    assert (
        ids.shape
        == positions.shape
        == (len(set(batch["sequence_id"].to_pylist())), 128)
    )
    for row, seq_tokens, seq_positions in zip(
        batch.to_pylist(), ids.tolist(), positions.tolist()
    ):
        spans = pairwise(row["cu_seqlens"])
        for doc_id, start, (a, b) in zip(
            row["doc_ids"], row["doc_starts"], spans, strict=True
        ):
            assert seq_positions[a:b] == list(range(b - a))
            segments.append((doc_id, start, seq_tokens[a:b]))
        assert row["cu_seqlens"][-1] == row["n_tokens"] and not any(
            seq_tokens[row["n_tokens"] :]
        )
    assert sort_null_safe(segments) == sort_null_safe(
        (doc_id, start, doc_tokens[start : start + 128])
        for doc_id, doc_tokens in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(doc_tokens), 128)
    )
    assert sum(batch["n_tokens"].to_pylist()) > 0.99 * ids.size


def test_empty_input_returns_no_rows(spark, tokenization):
    assert pack_documents(make_documents_df(spark, []), tokenization).collect() == []
    assert pack_token_ids(make_documents_df(spark, []), tokenization).collect() == []
