"""Tests for the FM-index and benchmark decontamination against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.fm_index import FMIndex, suffix_array
from tallyhouse.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    sort_null_safe,
)
from tests.results import assert_results_equal, query_reference


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(doc_id, text, items, window_size: int) -> tuple:
    def split_words(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@given(st.lists(st.integers(1, 3), min_size=2, max_size=300), st.integers(1, 20))
@settings(deadline=None, database=None)
def test_fm_index_matches_linear_scan(symbols, sample_rate):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    patterns = [symbols[:2], symbols[:-3:-1], [max(symbols)] * 2]
    matches = FMIndex(np.array(text), sample_rate).find(np.array(patterns))
    assert sorted(zip(*matches)) == [
        (n, pos)
        for n, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text[pos : pos + 2] == pattern
    ]


def test_benchmark_overlap_matches_reference(spark, small_dir):
    assert_results_equal(
        benchmark_overlap(spark, small_dir),
        query_reference("benchmark_overlap", small_dir),
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}], ids=["one", "many"]
)
def test_edge_cases_match_reference_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(2)
    edge_cases = edge_case_rows()
    rows = [
        *edge_cases,
        *(
            (n, ", ".join(random_words(n, rng.randrange(40), 4)).title())
            for n in range(10, 70)
        ),
    ]
    items = [(n, " ".join(random_words(-n - 99, n, 4))) for n in (3, 4, 10, 11)]
    items += [
        (3, "ÜNï!"),
        (7, None),
        (8, "?!"),
        (None, edge_cases[4][1][:50]),
        (9, edge_cases[3][1][-50:]),
    ]
    matches = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 5, **sizes
    )
    assert sort_null_safe(
        matches.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_null_safe(reference_contamination(*row, items, 5) for row in set(rows))


def test_removes_contaminated_passages_or_documents(spark):
    docs = make_documents_df(
        spark, [(1, "Ça va: A b, c D! é 🙂 b c d"), (2, "a b x c d"), (None, None)]
    )
    matches = find_contamination(
        docs, make_benchmark_df(spark, [(1, "a b c"), (2, "b c d")])
    )
    redacted_df, filtered_df = cut_contamination(docs, matches, "#"), drop_contaminated(
        docs, matches
    )
    clean_rows = [(2, "a b x c d"), (None, None)]
    assert sort_null_safe(redacted_df.select("doc_id", "text")) == [
        (1, "Ça va: #! é 🙂 #"),
        *clean_rows,
    ]
    assert sort_null_safe(filtered_df.select("doc_id", "text")) == clean_rows
    assert redacted_df.columns == filtered_df.columns == docs.columns


def test_handles_empty_inputs(spark):
    rows = [(1, "a b")]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_contamination(make_documents_df(spark, rows), make_benchmark_df(spark, []))
        .first()
        .n_hit
        == 0
    )
