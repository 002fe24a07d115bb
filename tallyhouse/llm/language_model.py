"""Score documents with a hidden Markov language model (HMM) trained on the corpus itself.

States emit an end-of-text token, a word that meets the minimum count, or a shared rare-word token.
The rare-word probability is divided among rare words according to their corpus counts. Emissions
for the most common words are broadcast. The remaining emissions grow with the corpus, so they stay
in a table sharded into pages, and each block of texts receives only the rows for the words it uses.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import pages
from tallyhouse.llm.batches import (
    Batches,
    binary_column,
    iter_chunks,
    flatten_bytes,
    list_column,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    run_starts,
)
from tallyhouse.llm.corpus import short_lived_shuffles, select_texts
from tallyhouse.llm.hidden_markov import HiddenMarkov
from tallyhouse.llm.tokens import Pieces
from tallyhouse.llm.words import LOWER_CASE, Words
from tallyhouse.storage.scratch import iterate, materialise

_END, _RARE, _FIRST_WORD = 0, 1, 2
_SYMBOL = np.dtype("<u2")
_CODE = np.dtype("<i4")
_COUNT = np.dtype("<i8")
MAX_COMMON_WORDS = (1 << 16) - _FIRST_WORD
# Longer words are paged no matter how frequent, which also bounds the broadcast size in bytes.
MAX_COMMON_WORD_BYTES = 64

# Page ids above `_NO_PAGE` hold the paged words; ids below it hold the broadcast rows.
_NO_PAGE = 0
_WORDS_PER_PAGE = 1 << 14
# Every block updates nearly all broadcast rows, so keep their pages small.
_BROADCAST_ROWS_PER_PAGE = 1 << 9

_TOKENS_PER_TRAINING_STEP = 1 << 17
_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Words seen at least `min_count` times get their own emissions, and those of the `common_words`
    most frequent are broadcast. Each of the Baum-Welch `iterations` reads all training tokens in
    segments of `stretch` tokens, which bounds memory use regardless of text length.
    """

    states: int = 8
    iterations: int = 5
    common_words: int = MAX_COMMON_WORDS
    min_count: int = 3
    stretch: int = 128
    smoothing: float = 0.05


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary, with `common` words in memory and all `others` in a DataFrame.

    `others` holds each `word`, its count `n`, and the `page` and `slot` of its emissions. Rare
    words are assigned `_NO_PAGE`. `tokens` includes one end-of-text token per text.
    """

    others: DataFrame
    common: pa.Array
    symbol_counts: np.ndarray
    tokens: int
    distinct_words: int
    distinct_rare_words: int

    @classmethod
    def of(cls, texts: DataFrame, config: TrainingConfig) -> "Vocabulary":
        """Build the vocabulary by counting all words in `texts`."""
        word, n = F.col("word"), F.col("n")
        partial_counts = map_chunks(
            texts, _count_words, "word binary, n long", max_bytes=4 << 20
        )
        counts = materialise(partial_counts.groupBy(word).agg(F.sum(n).alias("n")))
        is_rare = n < config.min_count
        stats = counts.agg(
            F.count("*"), F.sum(n), F.count_if(is_rare), F.sum(F.when(is_rare, n))
        )
        distinct, total, distinct_rare, total_rare = (
            value or 0 for value in stats.first()
        )
        is_broadcastable = ~is_rare & (F.length(word) <= MAX_COMMON_WORD_BYTES)
        common = (
            counts.filter(is_broadcastable)
            .orderBy(n.desc(), word)
            .limit(min(config.common_words, MAX_COMMON_WORDS))
            .toArrow()
        )
        if len(common):
            last_word, last_n = (column[-1].as_py() for column in common.columns)
            is_after_cutoff = (n < last_n) | (n == last_n) & (word > F.lit(last_word))
            counts = counts.filter(~is_broadcastable | is_after_cutoff)
        page_count = (distinct - distinct_rare - len(common)) // _WORDS_PER_PAGE + 1
        paged = (
            counts.filter(~is_rare)
            .withColumn("page", F.pmod(F.xxhash64(word), page_count) + _NO_PAGE + 1)
            .withColumn(
                "slot",
                F.row_number().over(Window.partitionBy("page").orderBy(word)) - 1,
            )
        )
        rare = counts.filter(is_rare).withColumns(
            {"page": F.lit(_NO_PAGE), "slot": F.lit(0)}
        )
        others = materialise(paged).unionByName(rare)
        text_count = texts.count()
        symbol_counts = np.concatenate(
            [[text_count, total_rare], common["n"].to_numpy()]
        )
        words = common["word"].combine_chunks()
        return cls(
            others, words, symbol_counts, total + text_count, distinct, distinct_rare
        )

    @property
    def add_one_total(self) -> int:
        """Denominator for add-one smoothing, with one extra count shared by all unseen tokens."""
        return self.tokens + self.distinct_words + int(self.symbol_counts[_END] > 0) + 1

    @property
    def rare_add_one_total(self) -> int:
        """`add_one_total` restricted to rare words."""
        return int(self.symbol_counts[_RARE]) + self.distinct_rare_words + 1


@dataclass(frozen=True)
class EncodedCorpus:
    """Texts grouped into blocks, each with its own dictionary encoding of non-common words.

    `texts` holds each text's `symbols`, with `_RARE` in place of those words, and their `codes`
    within its `block`. `links` holds the `codes`, `slots` and `counts` of those in the vocabulary,
    by block and `page`.
    """

    texts: DataFrame
    links: DataFrame


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"], LOWER_CASE)
    return {"word": words.vocabulary, "n": np.bincount(words.codes)}


def _decode_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _encode_chunk(chunk: pa.RecordBatch, common_words: pa.Array) -> pa.RecordBatch:
    words = Words.of(chunk["text"], LOWER_CASE)
    common_indices = pc.index_in(words.vocabulary, common_words).fill_null(
        _RARE - _FIRST_WORD
    )
    symbols = (common_indices.to_numpy() + _FIRST_WORD).astype(_SYMBOL)[words.codes]
    uncommon_positions = np.flatnonzero(symbols == _RARE)
    uncommon_words = words.vocabulary.take(words.codes[uncommon_positions])
    terminated_symbols = np.insert(symbols, words.bounds[1:], _END)
    return pa.record_batch(
        {
            **{name: chunk[name] for name in ("row", "doc_id", "held_out")},
            "symbols": binary_column(
                terminated_symbols, lengths_to_offsets(words.counts + 1)
            ),
            "words": list_column(
                uncommon_words, np.searchsorted(uncommon_positions, words.bounds)
            ),
        }
    )


def _merge_into_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge encoded chunks into one block.

    The first row supplies the block id and stores the block's dictionary in `words`.
    """
    (batch,) = pa.Table.from_batches(chunks).combine_chunks().to_batches()
    encoded = batch["words"].flatten().dictionary_encode()
    offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
    dictionary_offsets = np.minimum(np.arange(len(batch) + 1), 1) * len(
        encoded.dictionary
    )
    return pa.record_batch(
        {
            "block": pa.repeat(batch["row"][0], len(batch)),
            **{name: batch[name] for name in ("doc_id", "held_out", "symbols")},
            "codes": binary_column(encoded.indices.to_numpy().astype(_CODE), offsets),
            "words": list_column(encoded.dictionary, dictionary_offsets),
        }
    )


def _build_block_links(words: pa.Table) -> pa.Table:
    words = words.sort_by("page")
    starts = run_starts(words["page"].to_numpy())
    offsets = np.append(starts, len(words))
    links = words.select(["block", "page"]).take(starts)
    for name, dtype in {"codes": _CODE, "slots": pages.SLOT, "counts": _COUNT}.items():
        packed = binary_column(words[name].to_numpy().astype(dtype), offsets)
        links = links.append_column(name, packed)
    return links


def encode(texts: DataFrame, vocabulary: Vocabulary) -> EncodedCorpus:
    """Materialise texts as token ids, so later passes skip tokenisation and the vocabulary join."""
    common_words_bc = texts.sparkSession.sparkContext.broadcast(vocabulary.common)

    def encode_blocks(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for chunk in iter_chunks(batches):
            buffer.append(_encode_chunk(chunk, common_words_bc.value))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield _merge_into_block(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _merge_into_block(buffer)

    schema = (
        "block long, doc_id long, held_out boolean, symbols binary, codes binary, "
        "words array<binary>"
    )
    with_row_id = texts.withColumn("row", F.monotonically_increasing_id())
    blocks = materialise(map_batches(with_row_id, encode_blocks, schema))
    link_schema = "block long, page long, codes binary, slots binary, counts binary"
    links = (
        blocks.select("block", F.posexplode("words").alias("codes", "word"))
        .join(vocabulary.others, "word")
        .select(
            "block",
            "page",
            "codes",
            F.col("slot").alias("slots"),
            F.col("n").alias("counts"),
        )
        .groupBy("block")
        .applyInArrow(_build_block_links, link_schema)
    )
    return EncodedCorpus(blocks.drop("words"), materialise(links))


@dataclass(frozen=True)
class _Block:
    """A block's texts as `symbols` with offsets `bounds`, and the HMM (`chain`) that emits them.

    Paged words are numbered after the broadcast symbols, in `links` order. `known` holds `links`
    plus the entry for rare words. `uses` holds the dictionary code of each non-common token.
    """

    chain: HiddenMarkov
    symbols: np.ndarray
    bounds: np.ndarray
    links: pa.Table
    known: pa.Table
    uses: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Table,
        page_data: pa.Table,
        broadcast_rows: np.ndarray,
        totals: np.ndarray,
    ) -> "_Block":
        """Build a block from the links and weights in `page_data` and the broadcast rows."""
        page_data, states = page_data.sort_by("page"), len(totals)
        known, weight_rows = (
            page_data.filter(page_data[name].is_valid())
            for name in ("codes", "weights")
        )
        links = known.filter(pc.greater(known["page"], _NO_PAGE))
        weights = _decode_binary_column(weight_rows["weights"], pages.WEIGHT)[
            0
        ].reshape(-1, states)
        emission = np.vstack([broadcast_rows[1 + states :], weights])
        emission /= totals
        token_codes, known_codes, paged_codes = (
            _decode_binary_column(table["codes"], _CODE)[0]
            for table in (texts, known, links)
        )
        num_codes = max(token_codes.max(initial=0), known_codes.max(initial=0)) + 1
        code_to_symbol = np.full(num_codes, _RARE, _CODE)
        code_to_symbol[paged_codes] = np.arange(
            len(emission) - len(weights), len(emission)
        )
        stored_symbols, offsets = _decode_binary_column(texts["symbols"], _SYMBOL)
        symbols = stored_symbols.astype(_CODE)
        symbols[stored_symbols == _RARE] = code_to_symbol[token_codes]
        hmm = replace(
            HiddenMarkov.from_counts(broadcast_rows, smoothing=0), emission=emission
        )
        return cls(hmm, symbols, offsets, links, known, token_codes)

    def use_counts(self) -> np.ndarray:
        """Return the training-set word count for each token in `uses`."""
        codes, _ = _decode_binary_column(self.known["codes"], _CODE)
        code_to_count = np.zeros(
            max(self.uses.max(initial=0), codes.max(initial=0)) + 1, _COUNT
        )
        code_to_count[codes] = _decode_binary_column(self.known["counts"], _COUNT)[0]
        return code_to_count[self.uses]

    def add_expected_counts(self, counts: np.ndarray, offsets: np.ndarray) -> None:
        """Add the expected counts of the segments delimited by `offsets` to `counts` in place.

        Emission rows are updated only for symbols that occur in those segments.
        """
        encoded = pa.array(self.symbols[offsets[0] : offsets[-1]]).dictionary_encode()
        used_symbols = encoded.dictionary.to_numpy()
        emission_start = 1 + len(self.chain.initial)
        hmm = replace(
            self.chain, emission=self.chain.emission.take(used_symbols, axis=0)
        )
        expected = hmm.expected_counts(encoded.indices.to_numpy(), offsets - offsets[0])
        counts[:emission_start] += expected[:emission_start]
        counts[emission_start + used_symbols] += expected[emission_start:]


def _iter_broadcast_pages(row_count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (page id, row indices) for the initial, transition and broadcast emission rows."""
    for page_no, start in enumerate(range(0, row_count, _BROADCAST_ROWS_PER_PAGE), 1):
        yield _NO_PAGE - page_no, np.arange(
            start, min(start + _BROADCAST_ROWS_PER_PAGE, row_count)
        )


def _as_broadcast_pages(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    records = [
        pages.make_page_record(page, weights[rows])
        for page, rows in _iter_broadcast_pages(len(weights))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def _map_blocks(
    encoded: EncodedCorpus,
    model: DataFrame,
    func: Callable[[pa.Table, _Block], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block's texts, along with the model parameters that they need."""
    is_paged = F.col("page") > _NO_PAGE
    broadcast_pages = (
        model.filter(~is_paged).toArrow().sort_by([("page", "descending")])
    )
    states = len(broadcast_pages["totals"][0])
    broadcast_rows = (
        _decode_binary_column(broadcast_pages["weights"], pages.WEIGHT)[0]
        .reshape(-1, states)
        .astype(float)
    )
    paged = model.filter(is_paged)
    paged_totals = paged.agg(
        *(F.sum(F.col("totals")[state]) for state in range(states))
    ).first()
    totals = broadcast_rows[1 + states :].sum(axis=0) + [
        total or 0 for total in paged_totals
    ]
    rows_bc = model.sparkSession.sparkContext.broadcast(broadcast_rows)

    def process_block(texts: pa.Table, page_data: pa.Table) -> pa.Table:
        return func(texts, _Block.of(texts, page_data, rows_bc.value, totals))

    weights = pages.lookup_weights(paged, encoded.links.filter(is_paged), states)
    page_data = encoded.links.unionByName(weights, allowMissingColumns=True)
    return (
        encoded.texts.groupBy("block")
        .cogroup(page_data.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _init_random_model(vocabulary: Vocabulary, states: int) -> DataFrame:
    """Initialise a random model, weighting each page by its word counts in every state."""

    def init_page(words: pa.Table) -> pa.Table:
        page = words["page"][0].as_py()
        counts = words.sort_by("slot")["n"].to_numpy() + 1
        emission = HiddenMarkov.random(counts, states, seed=page).emission
        return pa.Table.from_pylist(
            [pages.make_page_record(page, emission * counts.sum())]
        )

    counts = vocabulary.symbol_counts + 1
    hmm = HiddenMarkov.random(counts, states)
    broadcast_rows = np.vstack(
        [hmm.initial, hmm.transition, hmm.emission * counts.sum()]
    )
    words = vocabulary.others.filter(F.col("page") > _NO_PAGE).drop("word")
    paged = words.groupBy("page").applyInArrow(init_page, pages.PAGE_SCHEMA)
    return paged.union(_as_broadcast_pages(words.sparkSession, broadcast_rows))


def _baum_welch_step(
    encoded: EncodedCorpus, model: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Run one Baum-Welch iteration: compute expected counts per block, then sum them by page."""
    batch_size = max(_TOKENS_PER_TRAINING_STEP // config.stretch, 1)

    def compute_updates(_: pa.Table, block: _Block) -> pa.Table:
        counts = np.zeros(
            (1 + config.states + len(block.chain.emission), config.states)
        )
        segment_offsets = Pieces.cut(np.diff(block.bounds), config.stretch).bounds
        for batch_start in range(0, len(segment_offsets) - 1, batch_size):
            block.add_expected_counts(
                counts, segment_offsets[batch_start : batch_start + batch_size + 1]
            )
        slots, offsets = _decode_binary_column(block.links["slots"], pages.SLOT)
        broadcast_counts, paged_counts = np.split(counts, [len(counts) - len(slots)])
        updates = [
            pages.make_page_update(page, rows - rows[0], broadcast_counts[rows])
            for page, rows in _iter_broadcast_pages(len(broadcast_counts))
        ]
        for page, start, stop in zip(
            block.links["page"].to_pylist(), offsets, offsets[1:]
        ):
            updates.append(
                pages.make_page_update(
                    page, slots[start:stop], paged_counts[start:stop]
                )
            )
        return pa.Table.from_pylist(updates)

    updates = _map_blocks(encoded, model, compute_updates, pages.PAGE_UPDATE_SCHEMA)
    return pages.sum_page_updates(updates, config.states, config.smoothing)


def train(
    encoded: EncodedCorpus, vocabulary: Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Fit the HMM to all texts that are not held out, and return the pages of smoothed counts."""
    links = encoded.links.filter(F.col("page") > _NO_PAGE).drop("counts")
    train_corpus = EncodedCorpus(encoded.texts.filter("NOT held_out"), links)
    if not vocabulary.tokens:
        uniform = np.ones((1 + config.states + _FIRST_WORD, config.states))
        return _as_broadcast_pages(train_corpus.texts.sparkSession, uniform)
    initial_model = _init_random_model(vocabulary, config.states)
    # The first step only materialises the initial model, so it is freed like any superseded model.
    return iterate(
        initial_model,
        lambda model: (
            model
            if model is initial_model
            else _baum_welch_step(train_corpus, model, config)
        ),
        lambda _, steps_done: steps_done > config.iterations,
    )


def score(
    encoded: EncodedCorpus, vocabulary: Vocabulary, model: DataFrame
) -> DataFrame:
    """Score an encoded corpus. See `score_documents` for the output columns."""
    log_counts_bc = model.sparkSession.sparkContext.broadcast(
        np.log10(vocabulary.symbol_counts + 1)
    )
    log_total = math.log10(vocabulary.add_one_total)
    log_rare_total = math.log10(vocabulary.rare_add_one_total)

    def score_block(texts: pa.Table, block: _Block) -> pa.Table:
        symbols = block.symbols
        starts = block.bounds[:-1]
        lengths = np.diff(block.bounds)
        is_rare = symbols == _RARE
        log_counts = log_counts_bc.value.take(symbols, mode="clip")
        log_counts[is_rare | (symbols >= len(log_counts_bc.value))] = np.log10(
            block.use_counts() + 1
        )
        rare_log_probs = np.add.reduceat(
            (log_counts - log_rare_total) * is_rare, starts
        )
        return pa.table(
            {
                **{name: texts[name] for name in ("doc_id", "held_out")},
                "n_tokens": lengths,
                "n_known": np.add.reduceat(log_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(log_counts, starts) - lengths * log_total,
                "score": block.chain.log10_likelihoods(symbols, block.bounds)
                + rare_log_probs,
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "score double"
    )
    return _map_blocks(encoded, model, score_block, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score every row's full text.

    Text is tokenised on whitespace, with A-Z lower-cased and an end-of-text token appended. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (the log10 probability under an add-one unigram baseline), `score` (the model's
    exact log10 probability, from the forward algorithm on the unsegmented text) and `perplexity`.

    A null or empty text has only the end-of-text token. Rows are treated independently in training
    and scoring, including duplicates and rows with null ids. A null `held_out` counts as false.
    With no training rows, every token is unknown. Empty input produces empty output.
    """
    texts = select_texts(docs, held_out=F.coalesce(held_out, F.lit(False)))
    with short_lived_shuffles(docs.sparkSession):
        vocabulary = Vocabulary.of(texts.filter("NOT held_out"), config)
        encoded = encode(texts, vocabulary)
        model = train(encoded, vocabulary, config)
    return score(encoded, vocabulary, model)
