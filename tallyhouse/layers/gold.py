"""Gold layer: the star schema of sales, products and customers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.measures import MONEY, line_amount
from tallyhouse.layers import silver
from tallyhouse.layers.silver import (
    TRANSACTIONS,
    UpsertResult,
    is_registered,
    load_transactions,
)
from tallyhouse.operators.frames import fill_calendar, keep_last_per_key, union_all
from tallyhouse.operators.joins import is_safe_to_broadcast, salted_join
from tallyhouse.operators.periods import SHUFFLE_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Table, Warehouse, column_names

# Description keywords for each category. The first matching category is used.
CATEGORY_KEYWORDS = {
    "Ropa y Accesorios": ("SHIRT", "BAG", "NECKLACE"),
    "Electrónica": ("PHONE", "CABLE", "USB"),
    "Deportes": ("BALL", "BIKE", "SPORT"),
    "Papelería": ("PAPER", "PEN", "PENCIL"),
}
DEFAULT_CATEGORY = "Hogar y Decoración"
DEFAULT_PROVIDER_COUNTRY = "Global"

GUEST = "Guest"
REGISTERED = "Registered"

FACT_KEY = ("invoice_no", "stock_code", "customer_id", "exact_timestamp", "quantity")
FACT_SCHEMA = (
    "invoice_no string, stock_code string, customer_id bigint, date_id date, "
    "exact_timestamp timestamp, country string, quantity int, unit_price decimal(18,4), "
    "gross_revenue decimal(38,4), is_return boolean, source_dataset string"
)
FACT_SALES = Table("gold", "fact_sales", FACT_SCHEMA, daily_by="date_id")
DIM_PRODUCTS = Table(
    "gold",
    "dim_products",
    "stock_code string, description string, category string, provider_country string, "
    "is_active boolean",
)
DIM_CUSTOMERS = Table(
    "gold",
    "dim_customers",
    "customer_id bigint, is_guest_customer boolean, customer_type string",
)
DIM_DATES = Table("gold", "dim_dates")

# Per-day inputs to the dimensions. They allow a correction that removes a description or the last
# guest to be applied without rescanning historical transactions.
PRODUCT_DAY = ["stock_code", "date_id"]
DAILY_NAMES = Table(
    "gold",
    "daily_names",
    "stock_code string, date_id date, description string",
    daily_by="date_id",
)
DAILY_GUESTS = Table(
    "gold",
    "daily_guests",
    "date_id date, customer_id bigint, is_guest_customer boolean",
    monthly_by="date_id",
)


def keyword_category(
    description: Column, category_keywords: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first category with a keyword that is a substring of the description."""
    candidates = [
        F.when(reduce(or_, map(description.contains, keywords)), category)
        for category, keywords in category_keywords.items()
    ]
    return F.coalesce(*candidates, F.lit(DEFAULT_CATEGORY))


def customer_type(is_guest: Column) -> Column:
    """Return the guest or registered label, aliased as `customer_type`."""
    return F.when(is_guest, GUEST).otherwise(REGISTERED).alias("customer_type")


def add_fact_columns(transactions: DataFrame) -> DataFrame:
    """Add each line's date key, timestamp and signed revenue (negative for returns)."""
    return transactions.withColumns(
        {
            "date_id": utc_date("invoice_date"),
            "exact_timestamp": F.col("invoice_date"),
            "gross_revenue": line_amount().cast(MONEY),
        }
    )


def fact_sales(transactions: DataFrame) -> DataFrame:
    """Build the fact table: one row per invoice line, with dimension keys and revenue."""
    return add_fact_columns(transactions).select(column_names(FACT_SCHEMA))


def build_dim_products(
    lines: DataFrame,
    /,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    **totals: Column,
) -> DataFrame:
    """Build one row per stock code, with its max description and a keyword-based category.

    `totals` are sums or counts over each product's lines. Computing them in the same pass avoids
    the second scan a report would need to join the dimension to the fact table.
    """
    if totals:
        measures = (measure.alias(name) for name, measure in totals.items())
        lines = lines.groupBy("stock_code", "description").agg(*measures)
    products = lines.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return products.withColumns(
        {
            "category": keyword_category(F.col("description"), keywords),
            "provider_country": F.lit(DEFAULT_PROVIDER_COUNTRY),
            "is_active": F.lit(True),
        }
    )


def build_dim_customers(transactions: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per customer, plus one shared by all guests."""
    customers = transactions.select("customer_id", "is_guest_customer").distinct()
    return customers.select("*", customer_type(F.col("is_guest_customer")))


def build_dim_dates(fact: DataFrame) -> DataFrame:
    """Build one row per day from the first transaction to the last, so charts have no date gaps."""
    trading_days = materialise(
        fact.select("date_id", F.lit(True).alias("has_trade")).distinct()
    )
    return fill_calendar(trading_days, "date_id").select(
        "date_id",
        F.year("date_id").alias("calendar_year"),
        F.quarter("date_id").alias("calendar_quarter"),
        month_start("date_id"),
        F.weekofyear("date_id").alias("iso_week"),
        (F.weekday("date_id") + 1).alias("iso_weekday"),
        (F.weekday("date_id") >= 5).alias("is_weekend"),
        F.isnotnull("has_trade").alias("has_trade"),
    )


def add_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product `category` to each line by joining on `stock_code`."""
    return salted_join(lines, products.select("stock_code", "category"), ["stock_code"])


def add_customer_type(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each fact line to every `customer_type` of its `customer_id`.

    Only the guest ID can be unregistered, and it has both types if a feed supplies it explicitly.
    The dimension therefore reduces to at most three rows, broadcast to avoid a shuffle by customer.
    """
    customer_types = customers.select(
        is_registered().alias("_known"), "customer_type"
    ).distinct()
    flagged_lines = lines.withColumn("_known", is_registered())
    return flagged_lines.join(F.broadcast(customer_types), "_known").drop("_known")


@dataclass(frozen=True)
class Star:
    """The sales fact table with its product and customer dimensions."""

    fact: DataFrame
    products: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Star":
        """Build the star schema from transactions."""
        return cls(
            fact_sales(transactions),
            build_dim_products(transactions),
            build_dim_customers(transactions),
        )

    @classmethod
    def read(cls, warehouse: Warehouse) -> "Star":
        """Read the star schema from the warehouse."""
        return cls(*map(warehouse.read, (FACT_SALES, DIM_PRODUCTS, DIM_CUSTOMERS)))


def _build_daily_names(lines: DataFrame) -> DataFrame:
    by_product_day = add_fact_columns(lines).groupBy(PRODUCT_DAY)
    return by_product_day.agg(F.max("description").alias("description"))


def _replace_daily_names(warehouse: Warehouse, transactions: DataFrame) -> None:
    def keep_max_description(df: DataFrame, *partition_cols: str) -> DataFrame:
        return keep_last_per_key(df, [*PRODUCT_DAY, *partition_cols], ["description"])

    daily_names = add_fact_columns(transactions).select(
        column_names(DAILY_NAMES.schema)
    )
    repartitioned = warehouse.deal(
        DAILY_NAMES, daily_names, PRODUCT_DAY, keep_max_description
    )
    warehouse.replace(
        DAILY_NAMES, keep_max_description(repartitioned, *SHUFFLE_KEY), regroup=False
    )


def _build_daily_guests(lines: DataFrame) -> DataFrame:
    guests = add_fact_columns(lines.filter(~is_registered()))
    return guests.select(column_names(DAILY_GUESTS.schema)).distinct()


def replace_fact(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Overwrite the fact table from the stored transactions without a shuffle."""
    warehouse.replace(FACT_SALES, fact_sales(transactions), regroup=False)


def replace_products(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Overwrite the product dimension and `DAILY_NAMES` from the stored transactions."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, DIM_PRODUCTS, build_dim_products(transactions)),
        partial(_replace_daily_names, warehouse, transactions),
    )


def replace_customers(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Overwrite the customer dimension and `DAILY_GUESTS` from the stored transactions."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, DIM_CUSTOMERS, build_dim_customers(transactions)),
        partial(warehouse.replace, DAILY_GUESTS, _build_daily_guests(transactions)),
    )


def rebuild_star_schema(warehouse: Warehouse) -> None:
    """Rebuild the fact, product and customer tables from the stored transactions."""
    transactions = warehouse.read(TRANSACTIONS)
    steps = (replace_fact, replace_products, replace_customers)
    run_concurrently(
        warehouse.spark, *(partial(step, warehouse, transactions) for step in steps)
    )


def read_affected_transactions(
    warehouse: Warehouse, upsert_result: UpsertResult
) -> DataFrame:
    """Read all stored transactions for the product-day keys affected by an upsert.

    If there are too many keys to broadcast, return every product on the affected days: aggregating
    them all shuffles less data than filtering them with a join.
    """
    affected_keys = add_fact_columns(upsert_result.lines).select(PRODUCT_DAY)
    lines = add_fact_columns(warehouse.read_days(TRANSACTIONS, upsert_result.days))
    if not is_safe_to_broadcast(affected_keys):
        return lines
    return lines.join(F.broadcast(affected_keys.distinct()), PRODUCT_DAY, "left_semi")


def _update_products(warehouse: Warehouse, upsert_result: UpsertResult) -> None:
    """Update the product dimension, writing `DAILY_NAMES` last so a retry sees the same changes."""
    products = warehouse.read(DIM_PRODUCTS)
    name_cols = ["stock_code", "description"]
    new_names = materialise(
        _build_daily_names(read_affected_transactions(warehouse, upsert_result))
    )
    retracted_names = (
        warehouse.read_days(DAILY_NAMES, upsert_result.days)
        .join(new_names.withColumnRenamed("description", "new"), PRODUCT_DAY)
        .filter("description > new OR new IS NULL")
    )
    stale_codes = materialise(
        products.join(retracted_names, name_cols, "left_semi").select("stock_code")
    )
    sources = [products.join(stale_codes, "stock_code", "left_anti"), new_names]
    if not stale_codes.isEmpty():
        name_history = warehouse.read(DAILY_NAMES).join(
            stale_codes, "stock_code", "left_semi"
        )
        sources.append(name_history.join(new_names, PRODUCT_DAY, "left_anti"))
    warehouse.replace(
        DIM_PRODUCTS,
        build_dim_products(union_all(df.select(name_cols) for df in sources)),
    )
    warehouse.upsert(DAILY_NAMES, new_names, PRODUCT_DAY, upsert_result.days)


def _update_customers(warehouse: Warehouse, upsert_result: UpsertResult) -> None:
    """Update the customer dimension and `DAILY_GUESTS`.

    `customer_id` is part of the line key, so only the guest row can ever be removed.
    """
    guests = _build_daily_guests(warehouse.read_days(TRANSACTIONS, upsert_result.days))
    warehouse.replace_days(DAILY_GUESTS, guests, upsert_result.days)
    sources = [
        warehouse.read(DIM_CUSTOMERS).filter(is_registered()),
        upsert_result.lines.filter(is_registered()),
        warehouse.read(DAILY_GUESTS),
    ]
    customers = union_all(
        df.select("customer_id", "is_guest_customer") for df in sources
    )
    warehouse.replace(DIM_CUSTOMERS, build_dim_customers(customers))


def update_star_schema(warehouse: Warehouse, upsert_result: UpsertResult) -> None:
    """Incrementally apply upserted transactions to the star schema, matching a full rebuild.

    Lines are compared against the gold tables, so it does not matter when they reached silver.
    """
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.upsert,
            FACT_SALES,
            fact_sales(upsert_result.lines),
            FACT_KEY,
            upsert_result.days,
        ),
        partial(_update_products, warehouse, upsert_result),
        partial(_update_customers, warehouse, upsert_result),
    )


def build_scratch_star(transactions: DataFrame, whole_months: bool = True) -> Warehouse:
    """Create a scratch warehouse containing the transactions and their star schema."""
    warehouse = Warehouse.scratch(transactions.sparkSession, whole_months)
    warehouse.replace(TRANSACTIONS, transactions)
    rebuild_star_schema(warehouse)
    return warehouse


def build_scratch_star_from_raw(
    raw_lines: DataFrame, whole_months: bool = True
) -> Warehouse:
    """Like `build_scratch_star` for raw lines; one shuffle deduplicates and partitions by period."""
    warehouse = Warehouse.scratch(raw_lines.sparkSession, whole_months)
    silver.replace_transactions(warehouse, raw_lines)
    rebuild_star_schema(warehouse)
    return warehouse


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from feeds in `data_dir`, materialising lines and products for reuse."""
    transactions = materialise(load_transactions(spark, data_dir).drop("source_row"))
    products = materialise(build_dim_products(transactions))
    return Star(fact_sales(transactions), products, build_dim_customers(transactions))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the feeds in `data_dir`. It is recomputed on every action."""
    return fact_sales(load_transactions(spark, data_dir))


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact table."""
    warehouse = Warehouse.scratch(spark)
    repartitioned = silver.deal_by_period(
        warehouse, silver.load_raw_lines(spark, data_dir)
    )
    return warehouse.store(
        FACT_SALES,
        fact_sales(silver.deduplicate_within_partitions(repartitioned)),
        regroup=False,
    )


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension."""
    transactions = load_transactions(spark, data_dir)
    return Warehouse.scratch(spark).store(
        DIM_PRODUCTS, build_dim_products(transactions)
    )


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension."""
    valid_lines = silver.valid_lines(silver.load_validated_lines(spark, data_dir))
    # Which duplicate is kept only matters for guests. Any one line can represent a registered customer.
    detail_cols = [name for name in silver.LINE_SORT_KEY if name != "customer_id"]
    masked_lines = valid_lines.withColumns(
        {name: F.when(~is_registered(), F.col(name)) for name in detail_cols}
    )
    deduplicated = keep_last_per_key(
        masked_lines, ["customer_id", *detail_cols], silver.arrival_order()
    )
    return Warehouse.scratch(spark).store(
        DIM_CUSTOMERS, build_dim_customers(deduplicated)
    )


def gold_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension for the fact table's date key."""
    return Warehouse.scratch(spark).store(
        DIM_DATES, build_dim_dates(load_fact(spark, data_dir))
    )
