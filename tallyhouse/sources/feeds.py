"""Readers that map both invoice line feeds to a common schema, leaving values as raw strings."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.tables import read_table

DAILY_FEED = "ecommerce_data"
HISTORY_FEED = "online_retail"
FEEDS = (DAILY_FEED, HISTORY_FEED)

FEED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
RAW_COLUMNS = ("source_dataset", "source_row", *FEED_COLUMNS)

# Source headers that differ from the canonical column name by more than case.
HEADER_ALIASES = {
    "InvoiceNo": "invoice_no",
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "Price": "unit_price",
    "CustomerID": "customer_id",
    "Customer ID": "customer_id",
}
# Leading row index column in history exports.
INDEX_COLUMN = "index"


class FeedSchemaError(ValueError):
    """Raised when one of a feed's eight required columns is missing or duplicated."""


def harmonise_schema(df: DataFrame, feed: str) -> DataFrame:
    """Rename and cast a feed's columns to `RAW_COLUMNS`, followed by any extra columns.

    The first input column must be the row number, which increases with arrival order. Names are
    matched case-insensitively because databases normalise identifier case.
    """
    if feed not in FEEDS:
        raise ValueError(f"Unknown feed {feed!r}; expected one of {FEEDS}")
    aliases = {alias.lower(): name for alias, name in HEADER_ALIASES.items()}
    names = [aliases.get(name.lower(), name.lower()) for name in df.columns[1:]]
    name_counts = Counter(names)
    missing = [name for name in FEED_COLUMNS if not name_counts[name]]
    duplicates = [name for name in FEED_COLUMNS if name_counts[name] > 1]
    if missing or duplicates:
        raise FeedSchemaError(
            f"{feed}: missing columns {missing}, doubled columns {duplicates}"
        )
    return df.toDF("source_row", *names).selectExpr(
        f"'{feed}' AS source_dataset",
        "CAST(source_row AS bigint)",
        *(f"CAST({name} AS string)" for name in FEED_COLUMNS),
        *(f"`{name}`" for name in names if name not in (*FEED_COLUMNS, INDEX_COLUMN)),
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed and harmonise its schema. The daily feed keeps `dump_date` and `landed_at`."""
    return harmonise_schema(read_table(spark, data_dir, feed), feed)


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw lines of both feeds."""
    return union_all(
        read_feed(spark, data_dir, feed).select(*RAW_COLUMNS) for feed in FEEDS
    )


def count_lines_by_feed(raw_lines: DataFrame) -> DataFrame:
    """Count the raw lines of each non-empty feed as `feed_lines`."""
    return raw_lines.groupBy("source_dataset").agg(F.count("*").alias("feed_lines"))
