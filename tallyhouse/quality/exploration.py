"""Exploratory analysis of the feeds: duplicate rows, value distributions and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layers.silver import parse_raw_lines
from tallyhouse.operators.frames import add_pushdown_barrier, union_all
from tallyhouse.sources.feeds import FEED_COLUMNS, FEEDS, read_feeds


def find_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return groups of rows within a feed that are identical across all eight raw columns."""
    return (
        raw.groupBy("source_dataset", *FEED_COLUMNS)
        .agg(
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "source_dataset",
            "first_row",
            "last_row",
            "copies",
            "invoice_no",
            "stock_code",
        )
    )


def magnitude_histograms(parsed_lines: DataFrame) -> DataFrame:
    """Bin quantities and prices by sign and order of magnitude, since both are long-tailed."""
    columns = ["quantity", "unit_price"]
    amounts = parsed_lines.select(
        "source_dataset", *(F.col(name).cast("decimal(18,4)") for name in columns)
    )
    values = add_pushdown_barrier(amounts, columns).unpivot(
        "source_dataset", columns, "column_name", "value"
    )
    value = F.col("value")
    # Scale to an integer and count digits: unlike a logarithm, this is exact at powers of ten.
    num_digits = F.length((F.abs(value) * 10_000).cast("bigint").cast("string"))
    return (
        values.filter(value.isNotNull())
        .groupBy(
            "source_dataset",
            "column_name",
            F.signum(value).cast("int").alias("value_sign"),
            F.when(value == 0, 0).otherwise(num_digits - 5).alias("magnitude"),
        )
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def sample_rows(feed_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if the feed has fewer.

    Rows with the lowest seeded hash of feed and row number are selected, so the sample is
    independent of partitioning. Only a hash range expected to hold `2 * size + 200` rows is
    sorted; the probability that it holds fewer than `size` is below 1e-40.
    """
    fraction = (2 * size + 200) / max(feed_df.count(), 1)
    row_hash = F.xxhash64(F.lit(seed), "source_dataset", "source_row")
    candidates = feed_df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(row_hash, "source_row").limit(size)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact duplicate rows within each raw feed."""
    return find_duplicate_rows(read_feeds(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution and range of quantities and prices in each feed."""
    return magnitude_histograms(parse_raw_lines(read_feeds(spark, data_dir)))


def feed_row_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of each feed's parsed lines, for exploration."""
    raw = read_feeds(spark, data_dir)
    feed_dfs = (raw.filter(F.col("source_dataset") == feed) for feed in FEEDS)
    return parse_raw_lines(
        union_all(sample_rows(feed_df, size, seed) for feed_df in feed_dfs)
    )
