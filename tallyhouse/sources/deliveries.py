"""Delivered files awaiting ingestion, as one row per file with its binary content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import ensure_parallelism
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.tables import has_table, read_table

FILE_SCHEMA = "file_id bigint, feed string, file_name string, arrived_at timestamp, file_bytes binary"


def is_data_file() -> Column:
    """Check whether a file belongs to a known feed and has a `.csv` or `.xlsx` extension."""
    name = F.col("file_name")
    return F.col("feed").isin(*FEEDS) & (name.endswith(".csv") | name.endswith(".xlsx"))


def is_workbook() -> Column:
    """Check for an `.xlsx` extension and ZIP magic bytes. Many `.xlsx` files are misnamed CSVs."""
    return F.col("file_name").endswith(".xlsx") & (
        F.substring("file_bytes", 1, 2) == b"PK"
    )


def require_all_feeds(files: DataFrame) -> None:
    """Raise if any feed has no data file, so that a missing delivery cannot empty its tables."""
    feeds = files.filter(is_data_file()).select("feed").distinct()
    delivered = {row.feed for row in feeds.collect()}
    if missing := [feed for feed in FEEDS if feed not in delivered]:
        raise FileNotFoundError(
            f"No .csv or .xlsx file was delivered for {', '.join(missing)}"
        )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of delivered files from `data_dir`."""
    return ensure_parallelism(read_table(spark, data_dir, "feed_files"), "file_id")


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files and union them with the workbooks table, if it exists."""
    files = read_deliveries(spark, data_dir)
    if not has_table(spark, data_dir, "feed_workbooks"):
        return files
    return files.unionByName(read_table(spark, data_dir, "feed_workbooks"))
