"""Approximate single-pass profiles for very large feeds, shuffling only fixed-size sketches.

A feed may have a million input splits, so sketches are merged first by bucket and then by feed.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import distinct_sketch
from tallyhouse.layers.silver import parse_raw_lines
from tallyhouse.quality.profile import (
    FEED_COLUMN_KEY,
    NUMBER_PARSERS,
    fill_missing_column_stats,
)
from tallyhouse.quality.statistics import QUARTILES, parse_numeric_columns
from tallyhouse.sources.feeds import FEED_COLUMNS, FEEDS, read_feeds

# KLL sketch size that limits the quantile rank error to about 0.2%.
_QUANTILE_SKETCH_SIZE = 2_000
_NUM_SPLIT_BUCKETS = 1_024


def _group_by_split_bucket(lines: DataFrame) -> GroupedData:
    """Group by feed and split bucket. Each split maps to one bucket, so it shuffles one sketch."""
    bucketed = lines.withColumn("bundle", F.spark_partition_id() % _NUM_SPLIT_BUCKETS)
    return bucketed.groupBy("source_dataset", "bundle")


def _sketch_column(name: str) -> Column:
    quantile_sketch = F.lit(None).cast("binary")
    if name in NUMBER_PARSERS:
        number = F.col(f"number_{name}").cast("double")
        quantile_sketch = F.kll_sketch_agg_double(number, _QUANTILE_SKETCH_SIZE)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(F.isnull(name)).alias("nulls"),
        distinct_sketch(F.col(name)).alias("values"),
        quantile_sketch.alias("numbers"),
    )


def sketch_columns(raw: DataFrame) -> DataFrame:
    """Count each raw column's nulls and estimate its distinct count and, if numeric, quartiles."""
    merged_sketch = F.kll_merge_agg_double("numbers", _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUARTILES.values()))
    )
    stats = (
        _group_by_split_bucket(parse_numeric_columns(raw, prefix="number_"))
        .agg(F.array(*map(_sketch_column, FEED_COLUMNS)).alias("columns"))
        .select("source_dataset", F.inline("columns"))
        .groupBy(FEED_COLUMN_KEY)
        .agg(
            F.sum("nulls").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_estimate"),
            F.when(F.kll_sketch_get_n_double(merged_sketch) > 0, estimates).alias(
                "quartiles"
            ),
        )
    )
    count_columns = ["null_count", "distinct_estimate"]
    quartiles = [
        F.col("quartiles")[i].alias(name)
        for i, name in enumerate(["q25", "q50", "q75"])
    ]
    profile = fill_missing_column_stats(stats, FEEDS).fillna(0, count_columns)
    return profile.select(*FEED_COLUMN_KEY, *count_columns, *quartiles)


def find_frequent_codes(
    parsed_lines: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all stock codes that appear on at least a `min_support` fraction of a feed's lines.

    No code below `min_support - tolerance` is returned. A frequent-items sketch with m counters has
    an error below 4/m of the line count. It is sized to keep the error within half the tolerance,
    and the reporting threshold is the midpoint of the tolerance interval.
    """
    threshold = min_support - tolerance / 2
    max_codes = int(1 / (min_support - tolerance)) + 1
    num_counters = int(8 / tolerance)
    merge_sql = f"approx_top_k_combine(codes, {num_counters})"
    return (
        _group_by_split_bucket(parsed_lines)
        .agg(
            F.expr(f"approx_top_k_accumulate(stock_code, {num_counters})").alias(
                "codes"
            ),
            F.count("*").alias("lines"),
        )
        .groupBy("source_dataset")
        .agg(
            F.expr(f"approx_top_k_estimate({merge_sql}, {max_codes})").alias("top"),
            F.sum("lines").alias("feed_lines"),
        )
        .select(
            "source_dataset",
            F.inline("top").alias("stock_code", "lines_estimate"),
            "feed_lines",
        )
        .filter(F.col("lines_estimate") >= threshold * F.col("feed_lines"))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and quartiles for the columns of both raw feeds."""
    return sketch_columns(read_feeds(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stock codes in each raw feed, with estimated line counts."""
    return find_frequent_codes(parse_raw_lines(read_feeds(spark, data_dir)))
