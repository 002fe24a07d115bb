"""Standard business reports. Metric columns keep the Spanish names used by the shop.

Revenue is always signed, so returns reduce it. Return rates are based on line counts, not units.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_total, percent, ratio
from tallyhouse.functions.text import has_text
from tallyhouse.layers import gold
from tallyhouse.layers.gold import GUEST, REGISTERED, Star, load_fact
from tallyhouse.layers.silver import load_raw_lines, load_transactions
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

REPORT_FIGURES = Table(
    "gold",
    "report_figures",
    "report string, label string, measure string, measure_value double",
)


def _top_n(
    df: DataFrame, measure_col: str, label_col: str, limit: int | None
) -> DataFrame:
    """Return the top rows by measure, breaking ties by ascending label for deterministic output."""
    ranked = df.orderBy(F.desc_nulls_last(measure_col), F.asc_nulls_last(label_col))
    return ranked if limit is None else ranked.limit(limit)


def _line_aggregates() -> dict[str, Column]:
    return {
        "revenue": F.sum("gross_revenue"),
        "lines": F.count("*"),
        "returns": F.count_if("is_return"),
    }


def _aggregate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in _line_aggregates().items())
    )


def _aggregate_totals(totals: DataFrame, key: str, *measures: Column) -> DataFrame:
    return totals.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in _line_aggregates()), *measures
    )


def _with_average_ticket(
    totals: DataFrame, key: str, invoice_count: Column
) -> DataFrame:
    aggregated = _aggregate_totals(
        totals, key, invoice_count.alias("total_transacciones")
    )
    return aggregated.withColumn(
        "ticket_promedio", ratio("revenue", "total_transacciones")
    )


def product_sales(star: Star) -> DataFrame:
    """Join the product dimension to each product's `revenue`, `lines` and `returns`.

    Facts are aggregated before the join so that best-selling products do not cause skew.
    """
    return star.products.join(_aggregate_lines(star.fact, "stock_code"), "stock_code")


def load_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `product_sales` in a single pass over the feeds in `data_dir`."""
    lines = gold.add_fact_columns(load_transactions(spark, data_dir))
    return gold.build_dim_products(lines, **_line_aggregates())


def invoice_sales(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate `revenue`, `lines` and `returns` by invoice, customer and any `extra_keys`."""
    return _aggregate_lines(lines, "invoice_no", "customer_id", *extra_keys)


def net_sales_by_month(fact: DataFrame) -> DataFrame:
    """Compute net sales per calendar month. Returns count in the month they are booked."""
    return (
        fact.groupBy(F.year("date_id").alias("anio"), F.month("date_id").alias("mes"))
        .agg(F.sum("gross_revenue").alias("ventas_netas"))
        .orderBy("anio", "mes")
    )


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Compute revenue and the percentage of return lines per category from `product_sales`."""
    categories = _aggregate_totals(products, "category").select(
        "category",
        F.col("revenue").alias("total_revenue_bruto"),
        percent("returns", "lines").alias("porcentaje_devoluciones"),
    )
    return _top_n(categories, "total_revenue_bruto", "category", None)


def products_by_revenue(products: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank `product_sales` by net revenue, combining stock codes that share a description."""
    revenue_by_description = _aggregate_totals(products, "description").select(
        "description", F.col("revenue").alias("revenue_neto")
    )
    return _top_n(revenue_by_description, "revenue_neto", "description", limit)


def products_by_return_rate(
    products: DataFrame, limit: int | None = 10, line_count_threshold: int = 50
) -> DataFrame:
    """Rank `product_sales` descriptions with over `line_count_threshold` lines by return rate."""
    return_rates = (
        _aggregate_totals(products, "description")
        .filter(F.col("lines") > line_count_threshold)
        .select("description", percent("returns", "lines").alias("tasa_devolucion"))
    )
    return _top_n(return_rates, "tasa_devolucion", "description", limit)


def codes_without_description(products: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank the stock codes in `product_sales` that have no usable description by line count."""
    codes = products.filter(~has_text("description")).select(
        "stock_code", F.col("lines").alias("veces_vendido")
    )
    return _top_n(codes, "veces_vendido", "stock_code", limit)


def countries_by_invoices(fact: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top countries by invoice count, with their average revenue per invoice."""
    invoices = _aggregate_lines(fact, "country", "invoice_no")
    countries = _with_average_ticket(invoices, "country", F.count("invoice_no")).select(
        "country", "total_transacciones", "ticket_promedio"
    )
    return _top_n(countries, "total_transacciones", "country", limit)


def behaviour_by_customer_type(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise `invoice_sales` by customer type: invoices, revenue, average ticket, return rate."""
    enriched = gold.add_customer_type(invoices, customers)
    return _with_average_ticket(
        enriched, "customer_type", F.count_distinct("invoice_no")
    ).select(
        "customer_type",
        "total_transacciones",
        F.col("revenue").alias("total_revenue"),
        "ticket_promedio",
        percent("returns", "lines").alias("tasa_devolucion"),
    )


def count_product_codes(products: DataFrame) -> DataFrame:
    """Count all codes in the product dimension and those missing a description, as one row."""
    return products.agg(
        F.count("*").alias("total_codigos_unicos"),
        F.count_if(~has_text("description")).alias("undescribed_codes"),
    )


def compare_guests(behaviour: DataFrame) -> DataFrame:
    """Compare guests with registered customers using `behaviour_by_customer_type` output.

    Returns one row with the guest revenue share and metric differences (guest minus registered).
    """
    is_guest = F.col("customer_type") == GUEST
    is_registered = F.col("customer_type") == REGISTERED

    def compute_difference(name: str) -> Column:
        return F.max(F.when(is_guest, F.col(name))) - F.max(
            F.when(is_registered, F.col(name))
        )

    guest_revenue = money_total("total_revenue", is_guest)
    return behaviour.agg(
        guest_revenue.alias("guest_revenue"),
        money_total("total_revenue", is_registered).alias("registered_revenue"),
        percent(guest_revenue, money_total("total_revenue")).alias("guest_revenue_pct"),
        compute_difference("tasa_devolucion").alias("return_rate_gap"),
        compute_difference("ticket_promedio").alias("ticket_gap"),
    )


@dataclass(frozen=True)
class Report:
    """Definition of a standard report and the key columns that identify its rows."""

    name: str
    key: Sequence[str]
    label_format: str | None = None

    @property
    def table(self) -> Table:
        """The gold table that stores the report's result."""
        return Table("gold", f"report_{self.name}")

    def in_order(self, result: DataFrame) -> DataFrame:
        """Sort a stored result for display: time series by key, rankings by descending measure."""
        if self.label_format:
            return result.orderBy(*self.key)
        return _top_n(result, result.columns[1], self.key[0], None)

    def figures(self, result: DataFrame) -> DataFrame:
        """Unpivot the result to the shared long format, with one row per label and measure."""
        label = (
            F.format_string(self.label_format, *self.key)
            if self.label_format
            else self.key[0]
        )
        measure_cols = [name for name in result.columns if name not in self.key]
        return (
            result.select(label, *(F.col(name).cast("double") for name in measure_cols))
            .toDF("label", *measure_cols)
            .unpivot("label", measure_cols, "measure", "measure_value")
            .select(F.lit(self.name).alias("report"), "*")
        )


MONTHLY_SALES_REPORT = Report("monthly_net_sales", ("anio", "mes"), "%04d-%02d")
CATEGORY_REPORT = Report("category_revenue_returns", ("category",))
BEST_SELLERS_REPORT = Report("top_products_net_revenue", ("description",))
MOST_RETURNED_REPORT = Report("top_products_return_rate", ("description",))
COUNTRY_REPORT = Report("top_countries_ticket", ("country",))
CUSTOMER_TYPE_REPORT = Report("customer_type_behaviour", ("customer_type",))
MISSING_DESCRIPTION_REPORT = Report("undescribed_products", ("stock_code",))
REPORTS = (
    MONTHLY_SALES_REPORT,
    CATEGORY_REPORT,
    BEST_SELLERS_REPORT,
    MOST_RETURNED_REPORT,
    COUNTRY_REPORT,
    CUSTOMER_TYPE_REPORT,
    MISSING_DESCRIPTION_REPORT,
)


def build_reports(star: Star) -> dict[Report, DataFrame]:
    """Build all `REPORTS` from a star schema. The four product reports share one fact scan."""
    products = materialise(product_sales(star))
    return {
        MONTHLY_SALES_REPORT: net_sales_by_month(star.fact),
        CATEGORY_REPORT: revenue_by_category(products),
        BEST_SELLERS_REPORT: products_by_revenue(products),
        MOST_RETURNED_REPORT: products_by_return_rate(products),
        COUNTRY_REPORT: countries_by_invoices(star.fact),
        CUSTOMER_TYPE_REPORT: behaviour_by_customer_type(
            invoice_sales(star.fact), star.customers
        ),
        MISSING_DESCRIPTION_REPORT: codes_without_description(products),
    }


def write_reports(warehouse: Warehouse) -> None:
    """Run all `REPORTS` on the stored star schema and overwrite their tables and `REPORT_FIGURES`.

    An empty report logs a warning but is still written. Any report failure fails the run.
    """

    def write_report(report: Report, result: DataFrame) -> DataFrame:
        if not warehouse.replace(report.table, result, size=F.count("*"))["size"]:
            logger.warning("Report %s has no rows", report.name)
        return report.figures(warehouse.read(report.table))

    results = build_reports(Star.read(warehouse))
    figures = run_concurrently(
        warehouse.spark, *(partial(write_report, *item) for item in results.items())
    )
    warehouse.replace(REPORT_FIGURES, union_all(figures))


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, net of returns."""
    return net_sales_by_month(load_fact(spark, data_dir))


def category_revenue_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and return rate per category, highest revenue first."""
    return revenue_by_category(load_product_sales(spark, data_dir))


def top_products_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by net revenue."""
    return products_by_revenue(load_product_sales(spark, data_dir))


def top_products_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by return rate, among those with more than 50 lines."""
    return products_by_return_rate(load_product_sales(spark, data_dir))


def top_countries_ticket(
    spark: SparkSession, data_dir: str, limit: int | None = 10
) -> DataFrame:
    """Return the top countries by invoice count with average ticket, or all if `limit` is None."""
    return countries_by_invoices(load_fact(spark, data_dir), limit)


def customer_type_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchasing behaviour of guests and registered customers."""
    lines = gold.add_fact_columns(load_transactions(spark, data_dir))
    invoices = materialise(invoice_sales(lines, "is_guest_customer"))
    return behaviour_by_customer_type(invoices, gold.build_dim_customers(invoices))


def undescribed_products(
    spark: SparkSession, data_dir: str, limit: int | None = 10
) -> DataFrame:
    """Return the most frequently sold codes with no description, or all if `limit` is None."""
    return codes_without_description(load_product_sales(spark, data_dir), limit)


def distinct_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product codes traded and how many are missing a description."""
    return count_product_codes(
        gold.build_dim_products(load_transactions(spark, data_dir))
    )


def guest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guests' revenue share and their differences in return rate and average ticket."""
    return compare_guests(customer_type_behaviour(spark, data_dir))


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, run the seven standard reports on it and return all their figures."""
    warehouse = gold.build_scratch_star_from_raw(load_raw_lines(spark, data_dir))
    write_reports(warehouse)
    return warehouse.read(REPORT_FIGURES)
