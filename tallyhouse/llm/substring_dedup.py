"""Deduplicate long passages within and across documents, keeping the first occurrence.

1. Recompression assigns each window of words an anchor symbol, shared with adjacent windows.
   Spark counts the anchors; a window whose anchor is unique in the corpus is a first occurrence.
2. Windows with repeated anchors are verified: among identical windows, the earliest is kept.
3. The words in all other windows are removed.

Steps 1 and 2 are plain aggregations that return first occurrences rather than duplicates. Even a
passage in a third of all documents emits one row per task and is never joined to its occurrences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    range_mask,
    list_column,
    map_chunks,
    find_segment_indices,
)
from tallyhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, short_lived_shuffles
from tallyhouse.llm.recompression import find_anchors
from tallyhouse.llm.words import PRESERVE_CASE, Words, hash_windows
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.storage.scratch import materialise, materialise_with_cleanup

# A span of consecutive windows is packed into a long: count in the high bits, start in the low.
_START_BITS = 32


def _build_span_columns(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, counts: np.ndarray
) -> dict:
    doc_indices = find_segment_indices(words.bounds, starts)
    spans = counts << _START_BITS | starts - words.bounds[doc_indices]
    return {
        **{name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY},
        "stretch": spans,
    }


def _find_candidate_windows(
    chunk: pa.RecordBatch, words: Words, width: int
) -> np.ndarray:
    """Return the chunk's windows outside their document's first-occurrence (`new`) spans."""
    spans = chunk["new"].flatten().to_numpy()
    doc_offsets = np.repeat(
        words.bounds[:-1], chunk["new"].value_lengths().fill_null(0).to_numpy()
    )
    starts = doc_offsets + (spans & (1 << _START_BITS) - 1)
    is_new = range_mask(starts, starts + (spans >> _START_BITS), len(words.codes))
    windows = words.windows(width)
    return windows[~is_new[windows]]


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    # A document's spans are spread across all tasks, so map-side aggregation would not help.
    grouped = spans_df.repartition(*DOCUMENT_KEY).groupBy(DOCUMENT_KEY)
    return grouped.agg(F.collect_list("stretch").alias("new"))


def _find_unique_anchor_spans(texts_df: DataFrame, width: int) -> DataFrame:
    def extract_anchors(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"], PRESERVE_CASE)
        windows = words.windows(width)
        anchors, positions = find_anchors(words.hashes(), windows, width)
        is_span_start = (np.diff(positions, prepend=-1) != 0) | (
            anchors != np.roll(anchors, 1)
        )
        starts = np.flatnonzero(is_span_start)
        span_columns = _build_span_columns(
            chunk, words, windows[starts], np.diff(starts, append=len(windows))
        )
        return {**span_columns, "anchor": anchors[starts].view(np.int64)}

    columns = [*DOCUMENT_KEY, "stretch"]
    return (
        map_chunks(
            texts_df,
            extract_anchors,
            "doc_id long, text_hash int, stretch long, anchor long",
        )
        .groupBy("anchor")
        .agg(F.count("*").alias("uses"), *(F.min(name).alias(name) for name in columns))
        .filter("uses = 1")
        .select(columns)
    )


def _hash_candidate_windows(texts_df: DataFrame, width: int) -> DataFrame:
    def compute_digests(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"], PRESERVE_CASE)
        windows = _find_candidate_windows(chunk, words, width)
        word_indices = np.flatnonzero(
            range_mask(windows, windows + width, len(words.codes))
        )
        hashes = words.hashes()[word_indices]
        positions = np.searchsorted(word_indices, windows)
        high, low = (
            hash_windows(hashes, width, seed)[positions].view(np.int64)
            for seed in (3, 4)
        )
        return {
            **_build_span_columns(chunk, words, windows, np.ones_like(windows)),
            "high": high,
            "low": low,
        }

    schema = "doc_id long, text_hash int, stretch long, high long, low long"
    return map_chunks(texts_df, compute_digests, schema)


def _get_first_occurrences(digests_df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOCUMENT_KEY, "stretch")).alias("earliest")
    return digests_df.groupBy("high", "low").agg(earliest).select("earliest.*")


def remove_repeated_substrings(
    docs: DataFrame, width: int = 20, n_passes: int = 2
) -> DataFrame:
    """Remove every word covered by a `width`-word window that has an earlier occurrence.

    Earlier means a smaller `doc_id`, or an earlier start in the same document. Windows are taken
    from the original input and compared by 128-bit digest. Words are split on ASCII whitespace.
    Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by one space.

    The digests are the largest shuffle. They are processed sequentially in `n_passes` equal hash
    buckets, which reduces peak disk usage without affecting the result.

    Null or empty text has no words, text shorter than `width` words loses none, and long text is
    not truncated. Null ids sort first. Rows with the same id and text count as one document, and
    each gets its result; other rows sharing an id are ordered by text hash. Empty input yields
    empty output.
    """
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)

    def find_first_occurrence_spans() -> DataFrame:
        unique_spans_df = materialise(
            _group_spans_by_document(_find_unique_anchor_spans(texts_df, width))
        )
        candidates_df = join_null_safe(texts_df, unique_spans_df, DOCUMENT_KEY, "left")
        digests_df = materialise(_hash_candidate_windows(candidates_df, width))
        buckets = (
            digests_df.filter(F.pmod("high", F.lit(n_passes)) == i)
            for i in range(n_passes)
        )
        earliest_dfs = (
            materialise(_group_spans_by_document(_get_first_occurrences(df)))
            for df in buckets
        )
        grouped = union_all([unique_spans_df, *earliest_dfs]).groupBy(DOCUMENT_KEY)
        return grouped.agg(F.flatten(F.collect_list("new")).alias("new"))

    def deduplicate_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"], PRESERVE_CASE)
        duplicates = _find_candidate_windows(chunk, words, width)
        kept_indices = np.flatnonzero(
            ~range_mask(duplicates, duplicates + width, len(words.codes))
        )
        offsets = np.searchsorted(kept_indices, words.bounds)
        kept_words = list_column(
            words.vocabulary.take(words.codes[kept_indices]), offsets
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "text": pc.binary_join(kept_words, b" ").cast(pa.string()),
        }

    with short_lived_shuffles(spark):
        spans_df = materialise_with_cleanup(spark, find_first_occurrence_spans)
    joined_df = join_null_safe(texts_df, spans_df, DOCUMENT_KEY, "left")
    return map_chunks(
        joined_df,
        deduplicate_chunk,
        "doc_id long, n_words long, n_removed long, text string",
    )
