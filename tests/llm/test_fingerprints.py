"""Tests for Order MinHash: equal texts match; edits, reordering and repetition lower similarity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    fingerprint_documents,
    signature_similarity,
    order_minhash,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, random_words


def compute_similarities(
    spark, words: list[str], variants: list[list[str]], **settings
) -> list[float]:
    docs = make_documents_df(spark, enumerate(map(" ".join, variants)))
    docs = docs.withColumn("own", F.lit(" ".join(words)))
    similarity = signature_similarity(
        order_minhash("own", **settings), order_minhash("text", **settings)
    )
    return [row[1] for row in sorted(docs.select("doc_id", similarity).collect())]


def test_similarity_decreases_with_edit_fraction(spark):
    words = random_words(1, 3000, 10**6)
    replacements = random_words(2, 3000, 10**6)
    edit_fractions = [0, 0.05, 1 / 3, 1]
    edited = [
        words[int(frac * 3000) :] + replacements[: int(frac * 3000)]
        for frac in edit_fractions
    ]
    expected = [((1 - frac) / (1 + frac)) ** 2 for frac in edit_fractions]
    assert compute_similarities(spark, words, edited, slots=256) == pytest.approx(
        expected, abs=0.08
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    words = random_words(1, 2000, 10**6)
    swapped = words[1000:] + words[:1000]
    assert compute_similarities(spark, words, [swapped], slots=256) == [
        pytest.approx(0.5, abs=0.1)
    ]
    unordered = compute_similarities(
        spark, words, [swapped, words * 2], kept=1, slots=256
    )
    assert unordered == [pytest.approx(1, abs=0.01), pytest.approx(0.5, abs=0.1)]


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark, capsys):
    rows = [*edge_case_rows(), (7, "一二三四"), (8, "a" * 50_000)]
    fingerprinted = fingerprint_documents(make_documents_df(spark, rows))
    counts = Counter(row.fingerprint for row in fingerprinted.collect())
    assert sorted(counts.values()) == [1, 1, 1, 1, 1, 1, 2, 4] and set(
        map(len, counts)
    ) == {512}
    fingerprinted.explain()
    assert not {"Python", "Arrow", "Exchange"} & set(capsys.readouterr().out.split())
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
