"""Order MinHash fingerprints, whose similarity tracks the edit distance between texts.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Plain MinHash
treats a text as a set of k-mers. Order MinHash also captures frequency, by numbering repeated
k-mers, and order, by hashing each slot's lowest-ranked k-mers in text order.

Implemented entirely as column expressions, so fingerprinting needs no shuffle or Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts, sanitize_text
from tallyhouse.llm.expressions import count_below, let

# Thai, Lao, Chinese and Japanese are written without spaces, so each character is a token.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\u9fff"
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[{_UNSPACED_SCRIPT_RANGES}]"

# Each entry is packed into a long for fast sorting: hash in the high 32 bits, position in the low.
_POSITION_BITS = 32


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(hash_value, _POSITION_BITS).bitwiseOR(position.cast("long"))


def _unpack_hash(entry: Column) -> Column:
    return F.shiftrightunsigned(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _POSITION_BITS) - 1)


def _hash_kmers(tokens: Column, k: int) -> Column:
    """Return a packed entry per k-mer. Both ends are null-padded, so the result is never empty."""
    last_pos = F.greatest(F.size(tokens) + (k - 2), F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last_pos),
        lambda pos: _pack_entry(
            F.xxhash64(*(F.get(tokens, pos - lag) for lag in range(k))), pos
        ),
    )


def _matches_previous_hash(entries: Column, entry: Column, index: Column) -> Column:
    return _unpack_hash(entry.bitwiseXOR(F.get(entries, index - 1))).eqNullSafe(0)


def _rehash_repeats(repeats: Column) -> Column:
    """Rehash each sorted entry with its occurrence number among identical k-mers."""

    def rehash_entry(index: Column, occurrence: Column) -> Column:
        kmer = F.get(repeats, index)
        return _pack_entry(
            F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    def rehash_runs(starts: Column) -> Column:
        def rehash_run(start: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(starts, i + 1), F.size(repeats))
            return F.transform(F.sequence(start, next_start - 1), rehash_entry)

        return F.flatten(F.transform(starts, rehash_run))

    starts = F.transform(
        repeats, lambda entry, i: F.when(~_matches_previous_hash(repeats, entry, i), i)
    )
    return let(F.array_compact(starts), rehash_runs)


def _uniquify_kmers(kmers: Column) -> Column:
    """Give each occurrence in the sorted k-mers its own hash; first occurrences are unchanged."""
    first_occurrences = F.filter(
        kmers, lambda kmer, i: ~_matches_previous_hash(kmers, kmer, i)
    )
    repeats = F.filter(kmers, lambda kmer, i: _matches_previous_hash(kmers, kmer, i))
    return F.concat(first_occurrences, let(repeats, _rehash_repeats))


def _hash_slots(hash_ring: Column, slots: int, kept: int) -> Column:
    """Hash each slot's `kept` lowest-ranked entries in text order.

    Each slot ranks the hashes in ascending order from its own offset on the hash ring, wrapping
    around. Each ranking is a random permutation, and all of them share a single sort.
    """
    spacing = (1 << 32) // slots
    slot_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda slot: _pack_entry(slot.cast("long") * spacing, F.lit(0)),
    )

    def hash_slot(start: Column) -> Column:
        min_entries = F.array(
            *(
                F.get(hash_ring, (start + rank) % F.size(hash_ring))
                for rank in range(kept)
            )
        )
        by_position = F.transform(
            min_entries, lambda e: _pack_entry(_unpack_position(e), _unpack_hash(e))
        )
        return F.hash(F.transform(F.sort_array(by_position), _unpack_position))

    return F.transform(count_below(hash_ring, slot_offsets), hash_slot)


def order_minhash(
    text: Column | str, k: int = 2, kept: int = 2, slots: int = 64
) -> Column:
    """Compute the full text's signature: `slots` integers, each from `kept` k-mers of `k` tokens.

    Null, empty and blank texts share one fixed signature. Whitespace only separates tokens.
    """
    tokens = F.regexp_extract_all(sanitize_text(text), F.lit(TOKEN_PATTERN), 0)
    kmers = F.sort_array(let(tokens, lambda arr: _hash_kmers(arr, k)))
    hash_ring = F.sort_array(let(kmers, _uniquify_kmers))
    return let(hash_ring, lambda arr: _hash_slots(arr, slots, kept))


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(signature, other, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matches) / F.size(signature)


def as_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.substring(F.lpad(F.hex(slot), 16, "0"), 9, 8)
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, k: int = 2, kept: int = 2, slots: int = 64
) -> DataFrame:
    """Return (`doc_id`, `signature`, `fingerprint`) per row, preserving null IDs and duplicates.

    Null text is treated as empty, text is never truncated, and empty input yields empty output.
    """
    signature = order_minhash("text", k, kept, slots).alias("signature")
    doc_signatures = select_texts(docs).select("doc_id", signature)
    return doc_signatures.withColumn("fingerprint", as_hex(F.col("signature")))
