"""Product master data checks: description variants, nonconforming codes and duplicate products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import line_amount, money_total
from tallyhouse.functions.parsing import matches
from tallyhouse.functions.text import has_text, normalise
from tallyhouse.layers.gold import build_dim_products
from tallyhouse.layers.silver import (
    has_product_code,
    load_transactions,
    parse_raw_lines,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.similarity import find_near_duplicates
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.storage.scratch import materialise

# A catalogue code: five or more digits, then up to two letters for the variant.
CATALOG_PATTERN = "[0-9]{5,}[A-Z]{0,2}"


def get_description_candidates(transactions: DataFrame) -> DataFrame:
    """Return each stock code's lexicographically greatest, latest and most frequent description."""
    description_stats = transactions.groupBy(
        "stock_code", F.nullif(F.col("description"), F.lit("")).alias("text")
    ).agg(
        F.count("*").alias("lines"),
        F.max(F.struct("invoice_date", "invoice_no")).alias("used"),
    )
    has_description = F.isnotnull("text")
    line_count = F.col("lines")
    return description_stats.groupBy("stock_code").agg(
        F.max("text").alias("max_description"),
        F.max_by("text", F.when(has_description, F.struct("used", "text"))).alias(
            "latest_description"
        ),
        F.min_by("text", F.when(has_description, F.struct(-line_count, "text"))).alias(
            "frequent_description"
        ),
        F.max(F.when(has_description, line_count).otherwise(0)).alias("frequent_lines"),
    )


def count_description_variants(raw: DataFrame) -> DataFrame:
    """Count variants for codes with multiple descriptions, flagging those normalisation resolves."""
    raw_variants = (
        parse_raw_lines(raw.withColumn("as_written", F.col("description")))
        .groupBy("stock_code", "as_written")
        .count()
    )
    normalised_variants = (
        raw_variants.groupBy("stock_code", normalise("as_written").alias("description"))
        .agg(F.count("*").alias("spellings"), F.sum("count").alias("lines"))
        .filter(has_text("description"))
    )
    return (
        normalised_variants.groupBy("stock_code")
        .agg(
            F.sum("spellings").alias("raw_spellings"),
            F.count("*").alias("clean_spellings"),
            F.sum("lines").alias("line_count"),
            (F.count("*") == 1).alias("resolved"),
        )
        .filter(F.col("raw_spellings") > 1)
    )


def find_nonconforming_codes(
    transactions: DataFrame, pattern: str = CATALOG_PATTERN
) -> DataFrame:
    """Return stock codes that do not match `pattern`, with their line counts and net revenue."""
    code = F.col("stock_code")
    nonconforming = transactions.filter(~matches(code, pattern))
    products = build_dim_products(
        nonconforming, line_count=F.count("*"), net_revenue=money_total(line_amount())
    )
    return products.select(
        "stock_code",
        "description",
        code.rlike(r"\A[A-Z]").alias("starts_with_letter"),
        "line_count",
        "net_revenue",
    )


def group_identical_products(transactions: DataFrame) -> DataFrame:
    """Group stock codes linked directly or transitively by shared descriptions.

    Each code is linked only to the minimum code for each of its descriptions. This yields the same
    connected components as linking all pairs, with just one edge per (code, description) pair.
    """
    code_descriptions = materialise(
        transactions.filter(has_product_code())
        .groupBy("stock_code", "description")
        .agg(money_total(line_amount()).alias("revenue"))
    )
    non_blank = code_descriptions.filter(has_text("description")).select(
        "stock_code", "description"
    )
    shared_descriptions = (
        non_blank.groupBy("description")
        .agg(F.min("stock_code").alias("b"), F.count("*").alias("codes"))
        .filter(F.col("codes") > 1)
    )
    edges = salted_join(
        non_blank, shared_descriptions, ["description"]
    ).withColumnRenamed("stock_code", "a")
    components = connected_components(edges).toDF("stock_code", "component")
    codes = materialise(
        code_descriptions.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, "stock_code", "left")
        .withColumn("group_code", F.coalesce("component", "stock_code"))
    )
    groups = codes.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("revenue").alias("group_net_revenue")
    )
    return salted_join(
        codes.select("stock_code", "group_code"), groups, ["group_code"]
    ).select("stock_code", "group_code", "group_size", "group_net_revenue")


def find_misspellings(transactions: DataFrame, min_length: int = 10) -> DataFrame:
    """Return all description pairs at edit distance 1 or 2, and whether they share a stock code."""
    eligible_lines = transactions.filter(F.length("description") >= min_length)
    description_codes = materialise(
        eligible_lines.select(
            F.col("description").alias("text"), "stock_code"
        ).distinct()
    )
    descriptions = materialise(
        description_codes.groupBy("text").agg(F.count("*").alias("codes"))
    )
    pairs = materialise(find_near_duplicates(descriptions))

    # Probe from the description with fewer codes, looking each code up under the other description.
    directed_pairs = pairs.select(
        "*",
        F.stack(F.lit(2), "text_a", "text_b", "text_b", "text_a").alias(
            "text", "other"
        ),
    )
    probe_pairs = (
        directed_pairs.join(descriptions, "text")
        .groupBy(pairs.columns)
        .agg(F.min(F.struct("codes", "text", "other")).alias("walk"))
        .select(*pairs.columns, "walk.text", "walk.other")
    )
    code_lookup = description_codes.toDF("other", "stock_code").withColumn(
        "is_shared", F.lit(True)
    )
    return (
        salted_join(description_codes, probe_pairs, ["text"])
        .join(code_lookup, ["other", "stock_code"], "left")
        .groupBy(pairs.columns)
        .agg(F.count("is_shared") > 0)
        .toDF("description_a", "description_b", "distance", "share_code")
    )


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three candidates for each product's canonical description."""
    return get_description_candidates(load_transactions(spark, data_dir))


def inconsistent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes with multiple description variants in the raw feeds."""
    return count_description_variants(read_feeds(spark, data_dir))


def off_pattern_codes(
    spark: SparkSession, data_dir: str, pattern: str = CATALOG_PATTERN
) -> DataFrame:
    """Return codes that do not match the catalogue format, e.g. charges, legacy codes and typos."""
    return find_nonconforming_codes(load_transactions(spark, data_dir), pattern)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, with each group's net revenue."""
    return group_identical_products(load_transactions(spark, data_dir))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate descriptions across all products that differ after normalisation."""
    return find_misspellings(load_transactions(spark, data_dir))
