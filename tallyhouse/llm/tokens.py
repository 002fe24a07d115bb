"""Tokenize texts and split the token ids into segments that fit in a sequence."""

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import flatten_bytes, lengths_to_offsets, expand_ranges
from tallyhouse.llm.words import PRESERVE_CASE, Words

_WORD_CACHE_SIZE = 800_000
_ENCODE_BATCH_SIZE = 4096
_WHITE_SPACE_PROBE = " One  two,\tthree's\n\n4 \r\nfünf.\x0b\x0csix "


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer config: the `path` of a `tokenizers` file all executors can read, and an EOS id."""

    path: str
    end_id: int = 0

    @classmethod
    def named(cls, file_name: str, end_id: int = 0) -> "Tokenization":
        """Create a config for the tokenizer file `file_name` in `TOKENIZER_DIR`."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], file_name), end_id)

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if all token ids fit, otherwise little-endian uint32."""
        max_id = max(_get_encoder(self.path).greatest_id, self.end_id)
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids, with `end_id` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return ids_with_eos, offsets + np.arange(len(offsets))


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._known: dict[bytes, bytes] = {}
        text_ids, *word_ids = self._packed_ids(
            [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        self._ignores_white_space = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._ignores_white_space:
            words = Words.of(texts, PRESERVE_CASE)
            data, offsets = flatten_bytes(
                self._ids_of_words(words.vocabulary).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = flatten_bytes(
                pa.array(self._packed_ids(texts.to_pylist()), pa.binary())
            )
        return data.view(np.uint32), offsets // 4

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        packed = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return packed

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so keep the older half of the cache.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        words = vocabulary.to_numpy(zero_copy_only=False)
        packed = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            misses, self._packed_ids([words[i].decode() for i in misses])
        ):
            packed[i] = self._known[words[i]] = ids
        return pa.array(packed, pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    """Return this worker's cached encoder, single-threaded since Spark runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(path)


@dataclass(frozen=True)
class Pieces:
    """Per-segment arrays: source text index, index within that text, token offset and length."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def cut(cls, lengths: np.ndarray, capacity: int) -> "Pieces":
        """Split texts longer than `capacity` into full segments and a remainder, losslessly."""
        counts = -(-lengths // capacity)
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        segment_idx = expand_ranges(np.zeros_like(counts), counts)
        start = segment_idx * capacity
        return cls(
            text_idx,
            segment_idx,
            start,
            np.minimum(lengths[text_idx] - start, capacity),
        )

    @property
    def bounds(self) -> np.ndarray:
        """Start offset of each segment in the flat token array, plus the final end offset."""
        return lengths_to_offsets(self.length)
