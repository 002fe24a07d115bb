"""Small test corpora. All texts, including any personal data in them, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash score spans n_words n_links class_id digest signature held_out row length piece new "
    "mentions licence lang_pred predicted lines"
).split()


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (5, " ".join(random_words(905, 40)))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (-4, " ".join(random_words(904, long_text_words))),
        duplicate_row,
        duplicate_row,
        (6, "Ünï 🙂 çödé\x00 x"),
        (6, " ".join(random_words(906, 30))),
        (None, " ".join(random_words(907, 30))),
        (None, None),
    ]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (`doc_id`, `text`[, `lang`]) tuples. Other columns are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame coalesced to two partitions, with `CONFLICTING_COLUMNS` added."""
    docs = spark.createDataFrame(table(rows)).coalesce(2)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str) -> list[tuple]:
    """Read the documents in `data_dir` as (`doc_id`, `text`, `lang`) tuples, sorted by ID."""
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(*(docs[name].to_pylist() for name in SCHEMA.names[:3])))


def sort_null_safe(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by `repr` so that nulls are comparable."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
