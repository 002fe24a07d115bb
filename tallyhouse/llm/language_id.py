"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, iter_chunks, map_batches, lengths_to_offsets
from tallyhouse.llm.corpus import select_texts, sanitize_text
from tallyhouse.session import set_worker_pythonpath

UNDETERMINED = "und"

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lower-cased n-grams of 1 to `longest` characters into `2 ** bits` buckets.

    Non-letters are treated as whitespace. Whitespace-only n-grams map to bucket 0.
    """

    longest: int = 4
    bits: int = 17

    def letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points (0 for non-letters) and each text's start offset.

        Texts are padded with spaces so that no n-gram spans two texts.
        """
        padded = [text.lower() + " " * self.longest for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return (
            _letter_lookup_table().take(code_points),
            lengths_to_offsets(np.array([len(text) for text in padded]))[:-1],
        )

    def buckets(self, letters: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the buckets of the n-grams ending at each character."""
        hashes = np.zeros_like(letters)
        for length in range(1, self.longest + 1):
            hashes = (np.roll(hashes, 1) + letters) * np.uint32(
                0x9E3779B1 + (length << 20)
            )
            yield (hashes >> (32 - self.bits)).astype(np.intp)

    def count(self, batches: Batches) -> Batches:
        """Yield (`lang`, `bucket`, `n`) totals for a task. Bucket 0 counts texts, not n-grams."""
        counts = defaultdict(lambda: np.zeros(1 << self.bits, np.int64))
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["lang"], language))
                counts[language][0] += len(language_batch)
                for chunk in iter_chunks([language_batch], _CHUNK_BYTES):
                    for buckets in self.buckets(self.letters(chunk["text"])[0]):
                        counts[language][1:] += np.bincount(
                            buckets, minlength=1 << self.bits
                        )[1:]
        for language, bucket_counts in counts.items():
            bucket_ids = np.flatnonzero(bucket_counts)
            labels = pa.repeat(language, len(bucket_ids))
            yield pa.record_batch(
                {"lang": labels, "bucket": bucket_ids, "n": bucket_counts[bucket_ids]}
            )


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language."""

    features: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability.

        The hashed n-grams form a sparse feature matrix with one row per text. It is multiplied by
        the log probabilities using gather and sum operations, so it is never converted to dense.
        """
        letters, starts = self.features.letters(texts)
        logits = np.tile(self.log_priors, (len(texts), 1))
        for buckets in self.features.buckets(letters):
            for language_index, weights in enumerate(self.log_probabilities):
                logits[:, language_index] += np.add.reduceat(
                    weights.take(buckets), starts
                )
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.maximum.reduceat(letters, starts) > 0
            logits = logits[has_letters]
            label_indices[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def prediction(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Broadcast the classifier and return a (`lang_pred`, `score`) struct column for `text`."""
        set_worker_pythonpath(spark)
        classifier_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            return pa.concat_arrays(
                [classifier_bc.value.classify(chunk["text"]) for chunk in chunks]
            )

        return predict(sanitize_text(text))


def train_classifier(
    docs: DataFrame,
    features: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageClassifier:
    """Train on the full `text` of every row with a non-null `lang`, including duplicate rows.

    `smoothing` is the fraction of each language's probability mass spread uniformly over the
    buckets, so an unseen n-gram favours no language. The matrix takes 8 bytes per language and
    bucket. To bound what is collected and broadcast, more than `max_languages` distinct labels
    raises a `ValueError`.
    """
    labelled = select_texts(docs, lang=F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    labels = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    languages = sorted(row.lang for row in labels)
    if len(languages) > max_languages:
        raise ValueError(f"The lang column has more than {max_languages} values")
    totals = (
        map_batches(labelled, features.count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << features.bits))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    doc_counts = counts[:, 0]
    ngram_counts = counts[:, 1:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log(
        (1 - smoothing) * frequencies + smoothing / ngram_counts.shape[1]
    )
    padded_log_probs = np.pad(log_probs, ((0, 0), (1, 0)))
    return LanguageClassifier(
        features, languages, np.log(doc_counts / doc_counts.sum()), padded_log_probs
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return (`doc_id`, `lang_pred`, `score`) per row from its full text alone, without a shuffle.

    Text that is null, empty or has no letters is labelled `und` with score 0, as is all text if the
    classifier has no languages. Ties go to the language that sorts first. Null ids and duplicate
    rows are preserved, and empty input produces empty output.
    """
    predicted = classifier.prediction(docs.sparkSession).alias("predicted")
    return (
        select_texts(docs).select("doc_id", predicted).select("doc_id", "predicted.*")
    )


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score` for a known language, with all their columns.

    If the classifier has no languages it cannot score, so only texts without letters are dropped.
    """
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = classifier.prediction(docs.sparkSession)["score"]
    return docs.filter(score >= max(min_score, sys.float_info.min))
