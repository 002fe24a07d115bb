"""Helpers for selecting operator inputs from a corpus and joining the results back to it."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import replace_spans
from tallyhouse.storage.scratch import materialise

# The text hash distinguishes documents with null or duplicate IDs.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, the sanitized `text` and any `extra_columns`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the sanitized `text` and the `DOCUMENT_KEY` columns."""
    return select_texts(docs, text_hash=F.hash(sanitize_text()))


def _temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def _add_document_key(docs: DataFrame, key_col: str) -> DataFrame:
    exprs = (F.col("doc_id").cast("long"), F.hash(sanitize_text()))
    return docs.withColumn(
        key_col, F.struct(*(e.alias(n) for e, n in zip(exprs, DOCUMENT_KEY)))
    )


def select_distinct_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `DOCUMENT_KEY` in `selected_docs`."""
    key_col = _temp_column_name()
    keys = selected_docs.select(F.struct(*DOCUMENT_KEY).alias(key_col)).distinct()
    return (
        _add_document_key(docs, key_col)
        .dropDuplicates([key_col])
        .join(keys, key_col, "left_semi")
        .drop(key_col)
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `DOCUMENT_KEY`, keeping all columns."""
    key_col = _temp_column_name()
    keys = materialise(excluded_docs.select(F.struct(*DOCUMENT_KEY).alias(key_col)))
    return (
        _add_document_key(docs, key_col).join(keys, key_col, "left_anti").drop(key_col)
    )


def replace_document_spans(
    docs: DataFrame, doc_spans: DataFrame, replacement: str
) -> DataFrame:
    """Replace the `spans` given per `DOCUMENT_KEY` in `doc_spans`, keeping all rows and columns."""
    key_col = _temp_column_name()
    spans_col = _temp_column_name()
    edits = (
        doc_spans.filter(F.size("spans") > 0)
        .select(F.struct(*DOCUMENT_KEY), "spans")
        .distinct()
    )
    joined = _add_document_key(docs, key_col).join(
        materialise(edits.toDF(key_col, spans_col)), key_col, "left"
    )
    text = replace_spans(F.col("text"), F.col(spans_col), replacement)
    return joined.withColumn("text", text).drop(key_col, spans_col)


def is_held_out(folds: int, fold: int = 2) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a row to `fold`; false for null IDs."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    If an operator materializes each step, its peak disk usage is then that of its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
