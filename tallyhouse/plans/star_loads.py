"""Full builds and incremental refreshes of the star schema."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import money_total
from tallyhouse.layers import gold, silver
from tallyhouse.layers.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, Star
from tallyhouse.quality.integrity import check_stored_star
from tallyhouse.reports.business import product_sales
from tallyhouse.sources.feeds import DAILY_FEED, HISTORY_FEED, RAW_COLUMNS, read_feed
from tallyhouse.storage.scratch import materialise, staged
from tallyhouse.storage.warehouse import Warehouse, is_too_small_for_daily_partitions

logger = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised when the star schema fails an integrity check of severity `error`."""


def build_star(warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild the star schema from the transactions table, validate it and publish it to SQL.

    Failed checks of severity `error` are logged. If `strict` is set, they instead raise
    `IntegrityError` before publishing.
    """
    warehouse.create_namespaces("gold")
    gold.rebuild_star_schema(warehouse)
    failed_checks = (
        check_stored_star(warehouse)
        .filter("severity = 'error' AND NOT passed")
        .collect()
    )
    if failed_checks:
        summary = ", ".join(
            f"{check.check_name} ({check.violations})" for check in failed_checks
        )
        if strict:
            raise IntegrityError(summary)
        logger.error("The star schema failed checks: %s", summary)
    warehouse.publish(FACT_SALES, DIM_PRODUCTS, DIM_CUSTOMERS)


def compute_control_totals(star: Star) -> DataFrame:
    """Join the fact table to both dimensions and aggregate by month, category and customer type."""
    lines = star.fact.select(
        month_start("date_id"), "stock_code", "customer_id", "gross_revenue"
    )
    return (
        gold.add_customer_type(gold.add_category(lines, star.products), star.customers)
        .groupBy("month_start", "category", "customer_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("stock_code").alias("product_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_total("gross_revenue").alias("net_revenue"),
        )
    )


def refresh_star(warehouse: Warehouse, valid_df: DataFrame) -> None:
    """Upsert new valid lines into the transactions table and star schema, matching a full rebuild.

    The lines may already have been merged into the transactions. Only affected dates are read.
    """
    with staged(warehouse.spark, valid_df.select(silver.LINE_COLUMNS)) as lines:
        gold.update_star_schema(warehouse, silver.upsert_transactions(warehouse, lines))


def diff_product_sales(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compare each product's description, line count and revenue in two `product_sales` results."""
    old_df = old_totals.select(
        "stock_code", F.struct("description", "lines", "revenue").alias("old")
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("description").eqNullSafe(F.col("old.description")), "unchanged")
        .otherwise("updated")
    )
    return new_totals.join(old_df, "stock_code", "left").select(
        "stock_code",
        "description",
        "category",
        change_type.alias("dimension_change"),
        (F.col("lines") - F.zeroifnull("old.lines")).alias("lines_added"),
        (F.zeroifnull("revenue") - F.zeroifnull("old.revenue")).alias("revenue_change"),
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the star schema, then return its control totals."""
    warehouse = Warehouse.scratch(spark)
    silver.replace_transactions(warehouse, silver.load_raw_lines(spark, data_dir))
    build_star(warehouse)
    return compute_control_totals(Star.read(warehouse))


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, new_days: int = 30
) -> DataFrame:
    """Build the star schema without the latest dumps, upsert them and return changes by product."""
    history, dumps = (
        read_feed(spark, data_dir, feed) for feed in (HISTORY_FEED, DAILY_FEED)
    )
    latest_date = dumps.agg(F.max("dump_date")).first()[0] or date.max
    is_new = F.col("dump_date") > latest_date - timedelta(days=new_days)
    baseline_df = history.select(*RAW_COLUMNS).union(
        dumps.filter(~is_new).select(*RAW_COLUMNS)
    )
    incremental_df = silver.valid_lines(silver.validate_lines(dumps.filter(is_new)))

    warehouse = gold.build_scratch_star_from_raw(
        baseline_df, is_too_small_for_daily_partitions(dumps)
    )
    old_totals = materialise(product_sales(Star.read(warehouse)))
    refresh_star(warehouse, incremental_df)
    return diff_product_sales(old_totals, product_sales(Star.read(warehouse)))
