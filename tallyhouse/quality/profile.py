"""Column profiles of the raw feeds.

Profiles are computed from per-column value counts, so each distinct value is parsed and measured
only once, however often it occurs. Counting value types does not need this pre-aggregation.
"""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.measures import percent, ratio, total
from tallyhouse.functions.text import strip
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.feeds import (
    FEED_COLUMNS,
    FEEDS,
    count_lines_by_feed,
    read_feeds,
)
from tallyhouse.storage.warehouse import Table, Warehouse

FEED_COLUMN_KEY = ["source_dataset", "column_name"]
NUMBER_PARSERS = {
    "quantity": parsing.parse_quantity,
    "unit_price": parsing.parse_price,
    "customer_id": parsing.parse_customer_id,
}
# Inferred value types, in order of precedence for breaking ties on a column's main type.
VALUE_TYPES = ("integer", "decimal", "timestamp", "text")

COLUMN_PROFILE = Table(
    "bronze",
    "column_profile",
    "source_dataset string, column_name string, null_count bigint, distinct_count bigint, "
    "single_count bigint, min_length int, max_length int, mean_length double, min_text string, "
    "max_text string, unreadable_count bigint, zero_count bigint, negative_count bigint",
    partition_by="source_dataset",
)


def _unpivot_columns(
    raw: DataFrame, columns: Iterable[str] = FEED_COLUMNS
) -> DataFrame:
    return raw.unpivot("source_dataset", list(columns), "column_name", "raw_value")


def value_counts(raw: DataFrame, columns: Iterable[str] = FEED_COLUMNS) -> DataFrame:
    """Return `value_count` per feed, `column_name` and `raw_value`, including nulls."""
    grouped = _unpivot_columns(raw, columns).groupBy(*FEED_COLUMN_KEY, "raw_value")
    return grouped.agg(F.count("*").alias("value_count"))


def with_parsed_numbers(counts: DataFrame) -> DataFrame:
    """Add each value's stripped `text` and, for numeric columns, its parsed `number`."""
    parse_exprs = [
        F.when(F.col("column_name") == name, parse(F.col("text")))
        for name, parse in NUMBER_PARSERS.items()
    ]
    return counts.withColumn("text", strip("raw_value")).withColumn(
        "number", F.coalesce(*parse_exprs)
    )


def fill_missing_column_stats(
    stats: DataFrame, feeds: Sequence[str], columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Add a row of nulls for each feed column missing from `stats`, e.g. when a feed is empty."""
    schema = "source_dataset string, column_name string"
    expected_keys = create_literal_df(
        stats.sparkSession, product(feeds, columns), schema
    )
    return expected_keys.join(stats, FEED_COLUMN_KEY, "left")


def _is_unparseable() -> Column:
    name, text = F.col("column_name"), F.col("text")
    return text.isNotNull() & (
        F.when(name == "invoice_date", parsing.parse_timestamp(text).isNull())
        .when((name == "customer_id") & (text == ""), False)
        .otherwise(name.isin(*NUMBER_PARSERS) & F.isnull("number"))
    )


def profile_columns(counts: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Compute exact null, distinct and unparseable counts, lengths and ranges per raw column."""
    value = F.col("raw_value")
    count = F.col("value_count")
    length = F.length("raw_value")
    profile = (
        with_parsed_numbers(counts)
        .groupBy(FEED_COLUMN_KEY)
        .agg(
            total(count, value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.count_if(value.isNotNull() & (count == 1)).alias("single_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            ratio(F.sum(length * count), total(count, value.isNotNull())).alias(
                "mean_length"
            ),
            F.min(value).alias("min_text"),
            F.max(value).alias("max_text"),
            total(count, _is_unparseable()).alias("unreadable_count"),
            total(count, F.col("number") == 0).alias("zero_count"),
            total(count, F.col("number") < 0).alias("negative_count"),
        )
    )
    is_amount = F.col("column_name").isin("quantity", "unit_price")
    sign_counts = {
        name: F.when(is_amount, F.col(name))
        for name in ("zero_count", "negative_count")
    }
    count_columns = [name for name in profile.columns if name.endswith("_count")]
    return (
        fill_missing_column_stats(profile, feeds)
        .fillna(0, count_columns)
        .withColumns(sign_counts)
    )


def count_value_types(raw: DataFrame) -> DataFrame:
    """Count values by inferred type and flag each column's main type, without shuffling values."""
    text = F.col("text")
    value_type = (
        F.when(text.isNull(), "null")
        .when(text == "", "blank")
        # Numbers and timestamps start with a minus or a digit, so most text can skip the regexes.
        .when(~text.between("-", ":"), "text")
        .when(parsing.matches(text, "-?[0-9]+"), "integer")
        .when(parsing.matches(text, r"-?[0-9]+\.[0-9]+"), "decimal")
        .when(parsing.parse_timestamp(text).isNotNull(), "timestamp")
        .otherwise("text")
    )
    type_counts = (
        _unpivot_columns(raw)
        .withColumn("text", strip("raw_value"))
        .groupBy(*FEED_COLUMN_KEY, value_type.alias("value_type"))
        .agg(F.count("*").alias("value_count"))
    )
    type_index = F.array_position(F.lit(list(VALUE_TYPES)), F.col("value_type"))
    sort_key = F.when(
        type_index > 0, F.struct("value_count", (-type_index).alias("precedence"))
    )
    is_main_type = sort_key == F.max(sort_key).over(Window.partitionBy(FEED_COLUMN_KEY))
    return type_counts.withColumn(
        "is_main_type", F.coalesce(is_main_type, F.lit(False))
    )


def top_values(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return each raw column's most frequent non-null values and their percentage of feed rows."""
    rank_window = Window.partitionBy(FEED_COLUMN_KEY).orderBy(
        F.desc("value_count"), "raw_value"
    )
    # Filtering on rank right after the window lets each task keep only its top N before the shuffle.
    top_n = (
        value_counts(raw)
        .filter(F.isnotnull("raw_value"))
        .withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= limit)
    )
    return top_n.join(F.broadcast(count_lines_by_feed(raw)), "source_dataset").select(
        *FEED_COLUMN_KEY,
        "value_rank",
        "raw_value",
        "value_count",
        percent("value_count", "feed_lines").alias("pct_of_rows"),
    )


def write_profile(
    warehouse: Warehouse, counts: DataFrame, feeds: Sequence[str] = FEEDS
) -> None:
    """Overwrite the profile partitions of the feeds that `counts` was computed from."""
    warehouse.replace_partitions(COLUMN_PROFILE, profile_columns(counts, feeds), feeds)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the profile of every column in both raw feeds."""
    warehouse = Warehouse.scratch(spark)
    write_profile(warehouse, value_counts(read_feeds(spark, data_dir)))
    return warehouse.read(COLUMN_PROFILE)


def column_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of inferred value types in each raw string column."""
    return count_value_types(read_feeds(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of every column in both raw feeds."""
    return top_values(read_feeds(spark, data_dir))
