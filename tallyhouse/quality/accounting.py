"""Reconciliation of raw lines against rejected, duplicate and booked lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.measures import line_amount, money_total, percent, total
from tallyhouse.layers.silver import LINE_KEY, LINE_SORT_KEY, load_validated_lines
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.feeds import DAILY_FEED, FEEDS, HISTORY_FEED

_FEEDS_BY_ALIAS = {"ecommerce": DAILY_FEED, "retail": HISTORY_FEED}


def _pivot_by_feed(validated_df: DataFrame) -> DataFrame:
    """Pivot each feed's count, amount, and last price and description by line key and validity."""
    measures = []
    for alias, feed in _FEEDS_BY_ALIAS.items():
        source_row = F.when(F.col("source_dataset") == feed, F.col("source_row"))
        measures += [
            F.count(source_row).alias(f"{alias}_lines"),
            money_total(line_amount(), source_row.isNotNull()).alias(f"{alias}_amount"),
            F.max_by("unit_price", source_row).alias(f"{alias}_price"),
            F.max_by("description", source_row).alias(f"{alias}_description"),
        ]
    is_valid = F.isnull("rejection_reason").alias("is_valid")
    return validated_df.groupBy(*LINE_SORT_KEY, is_valid).agg(*measures)


def _resolve_feed_precedence(validated_df: DataFrame) -> DataFrame:
    """Return line counts and amounts per feed, line key and validity.

    `wins` marks the feed whose line is retained by deduplication. The history feed has precedence.
    """
    in_history = F.col("retail_lines") > 0

    def build_feed_struct(alias: str, has_precedence: Column) -> Column:
        return F.struct(
            F.lit(_FEEDS_BY_ALIAS[alias]).alias("source_dataset"),
            F.col(f"{alias}_lines").alias("lines"),
            F.col(f"{alias}_amount").alias("amount"),
            line_amount(f"{alias}_price").alias("last_amount"),
            (F.col("is_valid") & has_precedence).alias("wins"),
        )

    feed_rows = F.inline(
        F.array(
            build_feed_struct("ecommerce", ~in_history),
            build_feed_struct("retail", in_history),
        )
    )
    unpivoted_df = _pivot_by_feed(validated_df).select(
        "invoice_date", "is_valid", feed_rows
    )
    return unpivoted_df.filter(F.col("lines") > 0)


def reconcile_line_counts(validated_df: DataFrame) -> DataFrame:
    """Count each feed's read, rejected, valid, duplicate (same- and cross-feed) and kept lines."""
    is_valid = F.col("is_valid")
    is_retained = F.col("wins")
    counts = (
        _resolve_feed_precedence(validated_df)
        .groupBy("source_dataset")
        .agg(
            total("lines").alias("read_lines"),
            total("lines", ~is_valid).alias("rejected_lines"),
            total("lines", is_valid).alias("valid_lines"),
            total(F.col("lines") - 1, is_retained).alias("dropped_for_same_feed"),
            total("lines", is_valid & ~is_retained).alias("dropped_for_other_feed"),
            F.count_if(is_retained).alias("kept_lines"),
        )
    )
    feeds = create_literal_df(
        validated_df.sparkSession, [(feed,) for feed in FEEDS], "source_dataset string"
    )
    return feeds.join(counts, "source_dataset", "left").fillna(0)


def reconcile_monthly_totals(validated_df: DataFrame) -> DataFrame:
    """Break down raw totals into rejected, duplicate and booked, per feed and invoice month."""
    is_valid = F.col("is_valid")
    is_retained = F.col("wins")
    booked_lines = F.count_if(is_retained)
    booked_amount = money_total("last_amount", is_retained)
    return (
        _resolve_feed_precedence(validated_df)
        .groupBy("source_dataset", month_start(utc_date("invoice_date")))
        .agg(
            total("lines").alias("raw_lines"),
            money_total("amount").alias("raw_amount"),
            total("lines", ~is_valid).alias("rejected_lines"),
            money_total("amount", ~is_valid).alias("rejected_amount"),
            (total("lines", is_valid) - booked_lines).alias("duplicate_lines"),
            (money_total("amount", is_valid) - booked_amount).alias("duplicate_amount"),
            booked_lines.alias("booked_lines"),
            booked_amount.alias("booked_amount"),
        )
    )


def find_overlapping_lines(validated_df: DataFrame) -> DataFrame:
    """Return valid line keys found in both feeds, comparing their last prices and descriptions."""
    descriptions_match = F.col("ecommerce_description").eqNullSafe(
        F.col("retail_description")
    )
    return (
        _pivot_by_feed(validated_df)
        .filter("is_valid AND ecommerce_lines > 0 AND retail_lines > 0")
        .select(
            *LINE_KEY,
            "ecommerce_lines",
            "retail_lines",
            "ecommerce_price",
            "retail_price",
            (~descriptions_match).alias("description_differs"),
        )
    )


def summarise_rejects(validated_df: DataFrame) -> DataFrame:
    """Return line and invoice counts, reject rate and date range per feed and rejection reason."""
    is_rejected = F.isnotnull("rejection_reason")
    # Keep valid lines as a null-reason group so feed totals can be computed in the same pass.
    reason_stats = validated_df.groupBy("source_dataset", "rejection_reason").agg(
        F.count("*").alias("rejected_lines"),
        F.count_distinct(F.when(is_rejected, F.col("invoice_no"))).alias(
            "invoice_count"
        ),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    feed_line_count = F.sum("rejected_lines").over(Window.partitionBy("source_dataset"))
    return reason_stats.select(
        "source_dataset",
        "rejection_reason",
        "rejected_lines",
        "invoice_count",
        percent("rejected_lines", feed_line_count).alias("pct_of_feed"),
        "first_invoice_date",
        "last_invoice_date",
    ).filter(is_rejected)


def silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and silver row counts for each feed."""
    return reconcile_line_counts(load_validated_lines(spark, data_dir))


def monthly_close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw feed amounts to booked net sales for the month-end close."""
    return reconcile_monthly_totals(load_validated_lines(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice lines present in both feeds and any discrepancies between them."""
    return find_overlapping_lines(load_validated_lines(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected lines by feed and rejection reason."""
    return summarise_rejects(load_validated_lines(spark, data_dir))
