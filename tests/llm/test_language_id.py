"""Tests for language identification on held-out documents and texts with no usable features."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.language_id import (
    NgramHasher,
    identify_languages,
    filter_by_language_score,
    train_classifier,
)
from tallyhouse.llm.queries import document_languages
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_sample_rows,
    sort_null_safe,
)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = document_languages(spark, medium_dir).orderBy("doc_id").collect()
    pairs = zip(predictions, read_sample_rows(medium_dir), strict=True)
    is_correct = [row.lang_pred == lang for row, (_, _, lang) in pairs if row.held_out]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)


def test_score_matches_posterior_from_unhashed_ngrams(spark):
    def ngrams(text: str) -> list[str]:
        return [*text, *map("".join, zip(f" {text}", f"{text} "))]

    def unnormalised_posterior(texts: list[str]) -> float:
        counts = Counter(ngram for text in texts for ngram in ngrams(text))
        probs = (
            0.99 * counts[ngram] / counts.total() + 0.01 / 131_071
            for ngram in ngrams("ab")
        )
        return len(texts) * math.prod(probs)

    texts_by_lang = {"x": ["abab", "b"], "y": ["aab"]}
    docs = make_documents_df(
        spark,
        [(1, text, lang) for lang, texts in texts_by_lang.items() for text in texts],
    )
    classifier = train_classifier(docs, NgramHasher(longest=2))
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "12 AB!")]), classifier
    ).collect()
    x, y = map(unnormalised_posterior, texts_by_lang.values())
    assert (row.lang_pred, row.score) == ("x", pytest.approx(x / (x + y)))


def test_handles_edge_cases_and_ties(spark):
    classifier = train_classifier(
        make_documents_df(spark, [(1, "wa", "b"), (None, "wa", "a"), (3, "wb", None)])
    )
    docs = make_documents_df(spark, [*edge_case_rows(), (7, "12 + 🙂 ½")])
    assert sort_null_safe(identify_languages(docs, classifier)) == sort_null_safe(
        [(n, "und", 0.0) for n in (1, 2, 3, 7, None)]
        + [(n, "a", 0.5) for n in (-4, 5, 5, 6, 6, None)]
    )
    assert (
        filter_by_language_score(docs, classifier).count() == 6
        and filter_by_language_score(docs, classifier, 0.6).isEmpty()
    )
    assert identify_languages(make_documents_df(spark, []), classifier).collect() == []


def test_untrained_classifier_predicts_und_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(spark, [(1, "some text"), (2, "42")])
    untrained = train_classifier(docs)
    assert sort_null_safe(identify_languages(docs, untrained)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert sort_null_safe(
        filter_by_language_score(docs, untrained).select("doc_id")
    ) == [(1,)]


def test_training_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_classifier(
            make_documents_df(spark, [(1, "a", lang) for lang in "xyz"]),
            max_languages=2,
        )
