"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains `documents` (`doc_id`, `text`, `lang`) and `benchmark` (`item_id`, `text`).
Large outputs, such as texts and lists, are reported as SHA-256 digests so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import is_held_out
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.fingerprints import fingerprint_documents
from tallyhouse.llm.jaccard_join import similarity_classes
from tallyhouse.llm.language_id import identify_languages, train_classifier
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import LEARNED_KIND, find_pii
from tallyhouse.llm.pii_rules import RULES
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.token_matrices import pack_token_ids, write_token_matrices
from tallyhouse.llm.tokens import Tokenization
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and any licences or notices it contains."""
    return scan_licences(_read_documents(spark, data_dir)).withColumn(
        "licences", F.array_join("licences", ",")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model fit on 6/7 of the corpus."""
    return score_documents(_read_documents(spark, data_dir), is_held_out(folds=7))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long one, a position in a 2048-token sequence."""
    return pack_documents(
        _read_documents(spark, data_dir), Tokenization.named(TOKENIZER_FILE)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a word 5-gram Jaccard threshold of 0.8."""
    return similarity_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash signature in numeric and string form."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and summarise each document's remaining text."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 3/4 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(folds=4)
    predictions_df = identify_languages(docs, train_classifier(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into rows of 2048 token ids, write them to scratch and read them back."""
    sequences_df = pack_token_ids(
        _read_documents(spark, data_dir), Tokenization.named(TOKENIZER_FILE)
    )
    return write_token_matrices(sequences_df, f"{scratch_folder(spark)}/sequences")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts per rule, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda s: s["kind"] != LEARNED_KIND)
    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
