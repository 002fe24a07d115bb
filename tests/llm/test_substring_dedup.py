"""Test substring deduplication against a brute-force reference that stores every window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.recompression import find_anchors
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.words import mix64
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    sort_null_safe,
)
from tests.results import assert_results_equal, query_reference

WORDS = st.lists(st.integers(1, 4) | st.integers(1, 99), max_size=60)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_text.decode(),
        )
    return [results[row] for row in rows]


@given(WORDS, WORDS.filter(len), WORDS)
@settings(deadline=None, database=None, max_examples=300)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    def get_anchor(words: list[int], start: int) -> tuple:
        anchor_ids, positions = find_anchors(
            mix64(np.array(words, np.uint64)), np.array([start]), len(window)
        )
        return anchor_ids[0], positions[0] - start

    assert get_anchor([*prefix, *window, *suffix], len(prefix)) == get_anchor(window, 0)


def test_most_adjacent_windows_share_an_anchor():
    _, positions = find_anchors(
        mix64(np.arange(10_019, dtype=np.uint64)), np.arange(10_000), 20
    )
    assert len(set(positions)) < 10_000 / 6


def test_sample_matches_reference_sql(spark, small_dir):
    assert_results_equal(
        repeated_passages(spark, small_dir),
        query_reference("repeated_passages", small_dir),
    )


@pytest.mark.parametrize("width", [3, 20, 50])
def test_edge_case_periodic_and_spliced_texts_match_reference(as_if_large, width):
    rng = random.Random(width)
    shared_words = random_words(0, 600)

    def make_passage() -> list[str]:
        start = rng.randrange(500)
        length = rng.choice([1, width - 1, width, width + 1, 70])
        periodic_words = random_words(
            rng.randrange(4), rng.randrange(1, 4), 3
        ) * rng.randrange(30)
        return [
            *random_words(rng.randrange(10**6), rng.randrange(9)),
            *shared_words[start : start + length],
            *periodic_words,
        ]

    rows = [
        *edge_case_rows(),
        *((n, "\n ".join(make_passage() + make_passage())) for n in range(90, 10, -1)),
    ]
    rows.append((91, rows[3][1][500:-500]))
    deduped_df = remove_repeated_substrings(make_documents_df(as_if_large, rows), width)
    assert sort_null_safe(deduped_df) == sort_null_safe(
        reference_substring_dedup(rows, width)
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
    assert sort_null_safe(
        remove_repeated_substrings(make_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0, "")]
