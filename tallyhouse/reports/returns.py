"""Returns reports: rolling product rates, returned value by category and matching to sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY, line_amount, money_total, percent
from tallyhouse.layers.gold import build_dim_products, load_fact
from tallyhouse.layers.silver import (
    arrival_order,
    is_purchase,
    is_registered,
    load_transactions,
)
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordered import OrderedGroups, sum_before
from tallyhouse.storage.scratch import materialise

_LINE_ID = ["source_dataset", "source_row"]
_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def trailing_returns(fact: DataFrame, days: int = 28) -> DataFrame:
    """Compute return rate and net revenue over the trailing `days` for each day a product traded.

    Lines are pre-aggregated by day, so each window partition holds at most one row per date.
    """
    daily = fact.groupBy("stock_code", "date_id").agg(
        F.count("*").alias("lines"),
        F.count_if("is_return").alias("returns"),
        money_total("gross_revenue").alias("net"),
    )
    window = Window.partitionBy("stock_code").orderBy(F.unix_date("date_id"))
    line_count, return_count, net_revenue = (
        F.sum(name).over(window.rangeBetween(1 - days, 0))
        for name in ("lines", "returns", "net")
    )
    rolling_totals = daily.select(
        "stock_code",
        "date_id",
        line_count.alias("window_lines"),
        return_count.alias("window_return_lines"),
        net_revenue.alias("window_net"),
    )
    return_rate = percent("window_return_lines", "window_lines").alias(
        "return_rate_pct"
    )
    return rolling_totals.select(
        *rolling_totals.columns[:-1], return_rate, "window_net"
    )


def returned_value_by_category(transactions: DataFrame) -> DataFrame:
    """Compute gross sales per category and the percentage of that value that was returned."""
    is_return = F.col("is_return")
    products = build_dim_products(
        transactions,
        sold=money_total(line_amount(), ~is_return),
        returned=money_total(line_amount(), is_return),
    )
    gross_sales = F.sum("sold")
    returned_value = F.sum("returned")
    return products.groupBy("category").agg(
        F.count("*").alias("product_count"),
        gross_sales.alias("gross_sales"),
        returned_value.alias("returned_value"),
        (gross_sales + returned_value).alias("net_revenue"),
        percent(-returned_value, gross_sales).alias("returned_pct"),
    )


def _join_returns_to_sales(transactions: DataFrame) -> DataFrame:
    """As-of join returns to sales, adding the matched `sale` struct and `seconds_since_sale`."""
    lines = materialise(
        transactions.filter(is_purchase() | (F.col("quantity") < 0)).select(
            *_LINE_ID, *_CUSTOMER_PRODUCT_KEY, "quantity", "invoice_date"
        )
    )
    returns = materialise(lines.filter(F.col("quantity") < 0))
    # Most purchases are never returned, so filter those out before the as-of join sorts them.
    return_keys = returns.select(_CUSTOMER_PRODUCT_KEY).distinct()
    sales = salted_join(
        lines.filter(is_purchase()), return_keys, _CUSTOMER_PRODUCT_KEY, "left_semi"
    )
    matched = asof_join(
        returns,
        sales,
        _CUSTOMER_PRODUCT_KEY,
        at="invoice_date",
        since="invoice_date",
        name="sale",
        tie_break=arrival_order(),
    )
    elapsed_seconds = F.unix_seconds("invoice_date") - F.unix_seconds(
        "sale.invoice_date"
    )
    return matched.withColumn("seconds_since_sale", elapsed_seconds)


def match_returns(transactions: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time."""
    status = (
        F.when(~is_registered(), "guest")
        .when(F.isnull("sale"), "no_sale")
        .when(-F.col("quantity") > F.col("sale.quantity"), "exceeds_sale")
        .otherwise("matched")
    )
    return _join_returns_to_sales(transactions).select(
        *_LINE_ID,
        *_CUSTOMER_PRODUCT_KEY,
        "quantity",
        F.col("sale.source_dataset").alias("sale_dataset"),
        F.col("sale.source_row").alias("sale_row"),
        "seconds_since_sale",
        status.alias("status"),
    )


def find_cancellations(
    transactions: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find sale lines returned in full within `max_delay`, each paired with a single reversal.

    Matching is LIFO: a return reverses the customer's latest unmatched sale with the same product
    and quantity. Guests are excluded because they cannot be identified individually.
    """
    key = [*_CUSTOMER_PRODUCT_KEY, "units"]
    sign = F.signum("quantity").cast("int")
    lines = materialise(
        transactions.filter(is_registered() & (F.col("quantity") != 0))
        .withColumn("units", F.abs("quantity"))
        .select(*_LINE_ID, *key, "quantity", "invoice_date", "invoice_no", "unit_price")
    )
    return_keys = materialise(lines.filter(sign < 0).select(key).distinct())
    sort_order = ["invoice_date", F.desc("quantity"), *arrival_order()]
    ordered = OrderedGroups.of(
        salted_join(lines, return_keys, key, "left_semi"), key, sort_order
    )
    balances = ordered.scan(turn=sum_before(F.lit(1)), balance=sum_before(sign)).rows
    with_depth = materialise(
        balances.withColumn("depth", F.col("balance") + F.greatest(sign, F.lit(0)))
    )
    sales = with_depth.filter(sign > 0)
    reversals = with_depth.filter(sign < 0)
    matched = asof_join(
        reversals, sales, [*key, "depth"], at="turn", since="turn", name="sale"
    )
    elapsed_seconds = F.unix_seconds("invoice_date") - F.unix_seconds(
        "sale.invoice_date"
    )
    return matched.filter(elapsed_seconds <= max_delay.total_seconds()).select(
        "sale.source_dataset",
        "sale.source_row",
        "sale.invoice_no",
        *_CUSTOMER_PRODUCT_KEY,
        "sale.quantity",
        (F.col("sale.quantity") * F.col("sale.unit_price"))
        .cast(MONEY)
        .alias("cancelled_value"),
        F.col("invoice_no").alias("credit_note"),
        elapsed_seconds.alias("seconds_since_sale"),
    )


def rolling_product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 28-day return rate and net revenue per product to spot problems early."""
    return trailing_returns(load_fact(spark, data_dir))


def category_returned_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by gross sales and returns, measured by value rather than line count."""
    return returned_value_by_category(load_transactions(spark, data_dir))


def return_to_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale, flagging those with no valid match."""
    return match_returns(load_transactions(spark, data_dir))


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales reversed within a day: data entry errors that inflate gross sales and returns."""
    return find_cancellations(load_transactions(spark, data_dir))
