"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index per shard of its documents and searches it for benchmark phrases.
Only a small row of match results per document is shuffled, never the text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    range_mask,
    flatten_bytes,
    list_column,
    map_chunks,
    find_segment_indices,
)
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sanitize_text,
    replace_document_spans,
    exclude_documents,
)
from tallyhouse.llm.expressions import merge_spans
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.words import WITHOUT_PUNCTUATION, Words
from tallyhouse.operators.frames import union_all

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CONTAMINATION_SCHEMA = (
    f"doc_id long, text_hash int, n_words long, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, "
    "item_ids array<string>"
)


@dataclass(frozen=True)
class _Phrases:
    """Distinct phrases of equal length. Phrase `p` occurs in `items[bounds[p]:bounds[p + 1]]`."""

    codes: np.ndarray
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def at(cls, words: Words, starts: np.ndarray, length: int) -> "_Phrases":
        ngrams = words.codes[starts[:, None] + np.arange(length)]
        codes, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        phrase_ids, items = np.unique(
            [phrase_ids, find_segment_indices(words.bounds, starts)], axis=1
        )
        return cls(codes, items, np.searchsorted(phrase_ids, np.arange(len(codes) + 1)))


@dataclass(frozen=True)
class _Block:
    """A batch of benchmark items that are broadcast together."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    phrases: list[_Phrases]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Block":
        words = Words.of(items["text"].combine_chunks(), WITHOUT_PUNCTUATION)
        starts_by_length = {
            n: words.bounds[:-1][words.counts == n] for n in range(1, ngram_size)
        }
        starts_by_length[ngram_size] = words.windows(ngram_size)
        phrases = [
            _Phrases.at(words, starts, n)
            for n, starts in starts_by_length.items()
            if len(starts)
        ]
        return cls(items["item_id"].to_pylist(), words.vocabulary, phrases)

    def search(self, shard: pa.RecordBatch) -> dict:
        """Search a shard for this block's phrases and return `_CONTAMINATION_SCHEMA` columns."""
        words = Words.of(shard["text"], WITHOUT_PUNCTUATION)
        n_docs = len(shard)
        # End each document with a unique sentinel so no phrase or span crosses a document boundary.
        text = np.insert(words.codes + n_docs, words.bounds[1:], np.arange(n_docs))
        offsets = words.bounds + np.arange(n_docs + 1)
        is_hit = np.zeros(len(text), bool)
        item_ids = defaultdict(set)
        for phrases, phrase_ids, starts in self._occurrences(
            FMIndex(text), words.vocabulary, n_docs
        ):
            is_hit |= range_mask(starts, starts + phrases.codes.shape[1], len(text))
            for doc_idx, phrase_id in np.unique(
                [find_segment_indices(offsets, starts), phrase_ids], axis=1
            ).T:
                items = phrases.items[
                    phrases.bounds[phrase_id] : phrases.bounds[phrase_id + 1]
                ]
                item_ids[doc_idx].update(self.item_ids[item] for item in items)
        hit_starts, hit_ends = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        )
        doc_idx = find_segment_indices(offsets, hit_starts)
        start_bytes = words.starts[hit_starts - doc_idx]
        end_bytes = words.ends[hit_ends - doc_idx - 1]
        return {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "n_words": words.counts,
            "word_spans": _build_span_lists(
                n_docs,
                doc_idx,
                hit_starts - offsets[doc_idx],
                hit_ends - offsets[doc_idx],
            ),
            "spans": _build_span_lists(
                n_docs,
                doc_idx,
                *_to_code_point_offsets(shard, doc_idx, start_bytes, end_bytes),
            ),
            "item_ids": pa.array(
                [list(item_ids[d]) for d in range(n_docs)], pa.list_(pa.string())
            ),
        }

    def _occurrences(
        self, index: FMIndex, vocabulary: pa.Array, n_docs: int
    ) -> Iterator[tuple]:
        shard_codes = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()
        for phrases in self.phrases:
            codes = shard_codes[phrases.codes]
            candidate_ids = np.flatnonzero(codes.min(axis=1) >= 0)
            match_indices, starts = index.find(codes[candidate_ids] + n_docs)
            yield phrases, candidate_ids[match_indices], starts


def _to_code_point_offsets(
    shard: pa.RecordBatch, doc_idx: np.ndarray, *byte_offsets: np.ndarray
) -> list:
    """Convert shard-relative byte offsets to document-relative code point offsets."""
    data, doc_offsets = flatten_bytes(shard["text"])
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    doc_starts, *char_offsets = (
        pos - np.searchsorted(continuations, pos)
        for pos in (doc_offsets[doc_idx], *byte_offsets)
    )
    return [pos - doc_starts for pos in char_offsets]


def _build_span_lists(
    n_docs: int, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return list_column(spans, np.searchsorted(doc_idx, np.arange(n_docs + 1)))


def _blocks(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[_Block]:
    """Measure the benchmark, then collect it to the driver in blocks of about `block_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield _Block.of(block_items.toArrow(), ngram_size)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find where each document shares `ngram_size` consecutive words with a `benchmark` item.

    Text is split on ASCII punctuation and whitespace, with A-Z lowercased. An item (`item_id`,
    `text`) with fewer words must match in full. A benchmark larger than `block_bytes` is
    broadcast in blocks, with one pass over the documents per block.

    Returns the `DOCUMENT_KEY` columns, `n_words`, `n_hit` (the number of words covered by a match),
    the merged `spans` to remove as code point offsets, and the distinct matching `item_ids` as
    sorted strings.

    Null and empty texts have no words in either input. A text larger than `shard_bytes` gets its
    own shard. Rows with the same ID and text count as one document, even if the ID is null. Items
    with a null ID still match but are omitted from `item_ids`. An empty benchmark matches nothing.
    """
    texts = select_keyed_texts(docs)

    def find_block_matches(block: _Block) -> DataFrame:
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        return map_chunks(
            texts,
            lambda shard: broadcast_block.value.search(shard),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )

    array_cols = ["word_spans", "spans", "item_ids"]
    matches_by_doc = (
        union_all(map(find_block_matches, _blocks(benchmark, ngram_size, block_bytes)))
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(*(F.flatten(F.collect_set(name)).alias(name) for name in array_cols))
    )
    n_hit = F.aggregate(
        merge_spans(F.col("word_spans")),
        F.lit(0),
        lambda acc, hit: acc + hit["end"] - hit["start"],
    )
    return matches_by_doc.select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        merge_spans(F.col("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the documents in which `find_contamination` found a match, keeping all columns."""
    return exclude_documents(docs, contamination.filter("n_hit > 0"))


def cut_contamination(
    docs: DataFrame, contamination: DataFrame, replacement: str = ""
) -> DataFrame:
    """Replace each span found by `find_contamination`, keeping all rows and columns."""
    return replace_document_spans(docs, contamination, replacement)
