"""Tests for the hidden Markov model against path enumeration and count-based reference scores."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hidden_markov import HiddenMarkov
from tallyhouse.llm.language_model import TrainingConfig, score_documents
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_sample_rows,
    sort_null_safe,
)


def reference_unigram_scores(rows, is_held_out) -> list[tuple]:
    doc_tokens = [
        [*(text or "").encode().lower().split(), None] for _, text, *_ in rows
    ]
    held_out_mask = [is_held_out(row[0]) for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, held_out_mask)
        if not held_out
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    return [
        (
            *(
                row[0],
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / total) for token in tokens),
                rel=1e-10,
            ),
        )
        for row, tokens, held_out in zip(rows, doc_tokens, held_out_mask)
    ]


def test_likelihoods_and_expected_counts_match_path_enumeration():
    model = HiddenMarkov.from_counts(np.random.default_rng(1).random((1 + 3 + 4, 3)), 0)
    symbols = np.array([2, 0, 3, 3, 1, 0, 2, 1, 1])
    bounds = np.array([0, 1, 6, 9])
    likelihoods, counts = [], np.zeros((8, 3))
    for sequence in np.split(symbols, bounds[1:-1]):
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
            * math.prod(
                model.emission[symbol_state] for symbol_state in zip(sequence, path)
            )
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            transitions = [
                (1 + from_state, to_state) for from_state, to_state in pairwise(path)
            ]
            for cell in [(0, path[0]), *transitions, *zip(sequence + 4, path)]:
                counts[cell] += prob / likelihoods[-1]
    assert model.log10_likelihoods(symbols, bounds) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(symbols, bounds) == pytest.approx(counts)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored = language_model_scores(spark, medium_dir).orderBy("doc_id").collect()
    expected = reference_unigram_scores(
        read_sample_rows(medium_dir), lambda n: zlib.crc32(b"%d" % n) % 7 == 2
    )
    assert [tuple(row)[:6] for row in scored] == expected
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1, text) for text in ["a", "a", "b", *[""] * 400]]
    texts = [
        " ".join(words)
        for n in range(6)
        for words in product(["a", "b", "unseen"], repeat=n)
    ]
    docs = make_documents_df(spark, [*train_rows, *enumerate(texts)])
    scored = score_documents(
        docs, F.col("doc_id") >= 0, TrainingConfig(2, iterations=1, min_count=2)
    )
    assert sum(
        10**row.score for row in scored.collect() if row.held_out
    ) == pytest.approx(1)


@pytest.mark.parametrize(("stem", "common_words"), [("", 2), ("x" * 70, 50)])
def test_non_broadcast_words_have_per_state_emissions(as_if_large, stem, common_words):
    def make_text(letters: str) -> str:
        return " ".join(stem + letter for letter in letters)

    train_rows = [(-1, make_text(letters * 5)) for letters in ["aabc", "ddef"] * 20]
    docs = make_documents_df(
        as_if_large, [*train_rows, (0, make_text("bcbcbc")), (1, make_text("bfbfbf"))]
    )
    scored = score_documents(
        docs, F.col("doc_id") >= 0, TrainingConfig(common_words=common_words)
    )
    single_topic, mixed_topic = scored.filter("held_out").orderBy("doc_id").collect()
    assert single_topic.base_score == pytest.approx(mixed_topic.base_score)
    assert single_topic.score > mixed_topic.score + 1


def test_single_state_model_learns_unigram_counts_across_pages_and_blocks(as_if_large):
    texts = [
        " ".join(f"w{n}" for n in range(0, 40_000, step)) for step in (1, 1, 1, 2, 3, 7)
    ]
    docs = make_documents_df(as_if_large, list(enumerate(texts))).repartition(3)
    config = TrainingConfig(states=1, iterations=1, common_words=10)
    doc_tokens = [[*text.split(), None] for text in texts]
    counts = Counter(token for tokens in doc_tokens for token in tokens)
    total = counts.total() + (len(counts) + 1) * config.smoothing
    log_probs = {
        token: math.log10((n + config.smoothing) / total) for token, n in counts.items()
    }
    scored = score_documents(docs, F.lit(False), config).orderBy("doc_id").collect()
    expected = [sum(map(log_probs.get, tokens)) for tokens in doc_tokens]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("least_held_out", [6, -9])
def test_scores_every_edge_case_row(as_if_large, least_held_out):
    rows = [row for row in edge_case_rows() if row[0] or least_held_out > 0]
    config = TrainingConfig(iterations=1, common_words=50)
    held_out = F.col("doc_id") >= least_held_out
    scored = score_documents(
        make_documents_df(as_if_large, rows), held_out, config
    ).collect()
    expected = reference_unigram_scores(
        rows, lambda n: n is not None and n >= least_held_out
    )
    assert sort_null_safe(tuple(row)[:6] for row in scored) == sort_null_safe(expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(
        make_documents_df(spark, []), F.lit(False), TrainingConfig(iterations=1)
    ).isEmpty()
