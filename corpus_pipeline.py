"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including extra columns with any name. Every stage processes the full
text, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import filter_by_language_score, train_classifier
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import find_pii, redact
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.tokens import Tokenization
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import iterate

REDACTED = "[PII]"


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and keep confidently classified documents.

    Drops text that is null, empty or has no letters. Rows with a null `lang` are scored as usual.
    """
    return filter_by_language_score(docs, train_classifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates or repeated rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop whole documents containing a benchmark passage, as the rest may also leak the item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder and update `n_chars`, leaving other rows unchanged."""
    redacted = redact(docs, find_pii(docs), REDACTED)
    is_redacted = F.col("text").contains(REDACTED)
    n_chars = F.when(is_redacted, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per document chunk."""
    return pack_documents(docs, Tokenization.named(TOKENIZER_FILE))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet."""
    remaining_stages = iter(stage for _, stage in STAGES)
    return iterate(
        read_table(spark, data_dir, "documents"),
        step=lambda docs: next(remaining_stages)(spark, docs, data_dir),
        until=lambda _, num_completed: num_completed == len(STAGES),
    )
