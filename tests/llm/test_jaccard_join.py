"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    similarity_classes,
)
from tallyhouse.llm.lsh_forest import LSHForest
from tallyhouse.llm.queries import near_duplicate_classes
from tallyhouse.llm.shingles import Shingles
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    read_sample_rows,
    sort_null_safe,
)


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    def extract_shingles(doc_id, text, *_) -> set:
        words = (text or "").encode().lower().split() if doc_id is not None else []
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    def is_similar(left: set, right: set) -> bool:
        return bool(left) and 9 * len(left & right) >= 4 * (len(left) + len(right))

    shingle_sets, classes, prev_classes = (
        [extract_shingles(*row) for row in rows],
        [row[0] for row in rows],
        None,
    )
    adjacency = [
        [i for i, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    while classes != prev_classes:
        prev_classes = classes
        classes = [
            min((prev_classes[i] for i in neighbours), default=c)
            for neighbours, c in zip(adjacency, prev_classes)
        ]
    return [
        (row[0], c, max(len(neighbours) - 1, 0))
        for row, c, neighbours in zip(rows, classes, adjacency)
    ]


def make_near_duplicates(words: list[str], edit_counts: list[int]) -> list[tuple]:
    """Return one row per edit count, with that many words replaced by a row-specific token."""
    rng = random.Random(len(edit_counts))
    return [
        (
            n,
            " ".join(
                f"x{n}" if i in positions else word for i, word in enumerate(words)
            ),
        )
        for n, positions in enumerate(
            rng.sample(range(len(words)), count) for count in edit_counts
        )
    ]


def make_instrumented_join(spark) -> tuple:
    """Return a join with small cells and an accumulator counting the texts passed to `verify`."""
    verified_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def verify(self, tile: pa.Table) -> pa.Table:
            verified_count.add(len(tile))
            return super().verify(tile)

    return CountingJoin(cell_shingles=4000), verified_count


def test_prefix_collision_rate_matches_estimated_recall():
    forest = LSHForest(trees=4)
    pairs = [random_words(n, 94, 10**6) for n in range(1000)]
    texts = [" ".join(part) for words in pairs for part in (words[:-9], words[9:])]
    signatures = Shingles.of(pa.array(texts), 5).min_hashes(32).reshape(1000, 2, 4, 8)
    for prefix in (2, 5, 8):
        collisions = (
            (signatures[:, 0] == signatures[:, 1])[..., :prefix].all(axis=2).any(axis=1)
        )
        assert collisions.mean() == pytest.approx(forest.recall(0.8, prefix), abs=0.04)


def test_lower_similarity_requires_shorter_prefix():
    prefix_lengths = [
        LSHForest().longest_prefix(np.array([s]), np.ones(1), 0.9999)
        for s in (0.95, 0.8, 0.1)
    ]
    assert prefix_lengths == [8, 6, 1]


def test_sample_classes_match_brute_force(spark, small_dir):
    assert sort_null_safe(near_duplicate_classes(spark, small_dir)) == sort_null_safe(
        brute_force_jaccard_join(read_sample_rows(small_dir))
    )


def test_edge_cases_chains_and_multi_cell_cluster_match_brute_force(as_if_large):
    rng = random.Random(4)
    base = random_words(1, 90)
    chain = random_words(2, 200)
    edge_cases = edge_case_rows()
    edited = [
        [*base[:i], f"x{n}", *base[i + 1 :]]
        for n in range(60)
        for i in [rng.randrange(90)]
    ]
    texts = [*edited, *[base] * 30, *(chain[i : i + 100] for i in range(0, 100, 9))]
    texts += [
        random_words(3, 14),
        random_words(3, 12),
        random_words(3, 11),
        ["Hi"],
        ["hi"],
        ["ho"] * 9,
        ["ho"] * 8,
    ]
    rows = [
        *edge_cases,
        (7, edge_cases[3][1][:-900]),
        *((n, " ".join(t)) for n, t in enumerate(texts, 10)),
    ]
    classes = similarity_classes(
        make_documents_df(as_if_large, rows), JaccardJoin(cell_shingles=4000)
    )
    assert sort_null_safe(classes.drop("text_hash")) == sort_null_safe(
        brute_force_jaccard_join(rows)
    )


def test_counts_all_links_between_core_and_less_similar_duplicates(spark):
    rows = make_near_duplicates(random_words(5, 300), [0, 1, 1, 1, 2, 3, 5, 7] * 20)
    classes = similarity_classes(
        make_documents_df(spark, rows), JaccardJoin(cell_shingles=4000)
    )
    assert sort_null_safe(classes.drop("text_hash")) == sort_null_safe(
        brute_force_jaccard_join(rows)
    )


def test_counts_high_similarity_links_without_pairwise_verification(spark):
    join, verified_count = make_instrumented_join(spark)
    classes = similarity_classes(
        make_documents_df(spark, make_near_duplicates(random_words(6, 400), [1] * 500)),
        join,
    )
    assert sort_null_safe(classes.drop("text_hash")) == sort_null_safe(
        (n, 0, 499) for n in range(500)
    )
    assert verified_count.value == 0


def test_deduplication_skips_verification_of_pairs_linked_via_leader(spark):
    join, verified_count = make_instrumented_join(spark)
    rows = [
        *make_near_duplicates(random_words(7, 100), [1] * 500),
        (900, " ".join(random_words(8, 100))),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), join)
    assert sort_null_safe(deduplicated_df.select("doc_id")) == [(0,), (900,)]
    assert verified_count.value == 0


def test_pairs_at_threshold_shorten_prefix_and_are_verified_once(spark):
    # Full-length prefixes would miss about eight of these pairs, which each share 40 of 50 shingles.
    texts = [
        " ".join(f"w{pair}_{i}" for i in range(start, start + 49))
        for pair in range(3000)
        for start in (0, 5)
    ]
    join, verified_count = make_instrumented_join(spark)
    classes = similarity_classes(make_documents_df(spark, list(enumerate(texts))), join)
    linked_count = classes.filter(
        "n_links = 1 AND class_id = doc_id - doc_id % 2"
    ).count()
    assert linked_count >= len(texts) - 2
    assert verified_count.value == linked_count


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents_df(spark, [])).collect() == []
