"""End-to-end warehouse rebuild, from delivered files to business reports."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY
from tallyhouse.layers import bronze, gold, silver
from tallyhouse.layers.silver import Rules
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.catalog_run import write_catalog_report
from tallyhouse.plans.marts import replace_marts
from tallyhouse.plans.star_loads import build_star
from tallyhouse.quality.profile import value_counts, write_profile
from tallyhouse.quality.statistics import write_quality_report
from tallyhouse.reports.business import REPORTS, write_reports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import read_deliveries
from tallyhouse.storage.scratch import working_space
from tallyhouse.storage.warehouse import Table, Warehouse

MAIN_TABLES = {
    **{f"bronze_{feed}": table for feed, table in bronze.LANDED.items()},
    "silver_rejected_log": silver.REJECTED_LOG,
    "silver_transactions": silver.TRANSACTIONS,
    "gold_fact_sales": gold.FACT_SALES,
    "gold_dim_products": gold.DIM_PRODUCTS,
    "gold_dim_customers": gold.DIM_CUSTOMERS,
    **{report.name: report.table for report in REPORTS},
}
REVENUE_COLUMNS = {
    "gold_fact_sales": "gross_revenue",
    "monthly_net_sales": "ventas_netas",
    "category_revenue_returns": "total_revenue_bruto",
    "top_products_net_revenue": "revenue_neto",
    "customer_type_behaviour": "total_revenue",
}


def _profile_bronze(warehouse: Warehouse) -> None:
    raw_df = bronze.landed_lines(warehouse).withColumnRenamed("feed", "source_dataset")
    run_concurrently(
        warehouse.spark,
        partial(write_profile, warehouse, value_counts(raw_df)),
        partial(write_quality_report, warehouse, raw_df),
    )


def write_all_reports(warehouse: Warehouse) -> None:
    """Write the standard reports and the catalogue category report."""
    writers = (write_reports, write_catalog_report)
    run_concurrently(
        warehouse.spark, *(partial(writer, warehouse) for writer in writers)
    )


def rebuild_gold_layer(warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild the star schema, daily marts and reports from the transactions table."""
    build_star(warehouse, strict)
    replace_marts(warehouse)
    write_all_reports(warehouse)


def run_warehouse(
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    with_workbooks: bool = False,
    strict: bool = False,
    rules: Rules = Rules(),
) -> None:
    """Rebuild every table at the warehouse's location from the delivered files.

    The output is deterministic for the same files and run time. Nothing is written if a feed has
    no files. If `strict` is set, no reports are written when the star schema fails its checks.
    """

    def rebuild_silver_and_gold() -> None:
        silver.replace_silver(
            warehouse, bronze.landed_feeds(warehouse), run_time, rules
        )
        rebuild_gold_layer(warehouse, strict)

    bronze.ingest(warehouse, files, with_workbooks)
    warehouse.create_namespaces("bronze", "silver", "gold")
    with working_space(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            partial(_profile_bronze, warehouse),
            rebuild_silver_and_gold,
        )


def summarise_main_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, total revenue of each table in `MAIN_TABLES`."""

    def summarise_table(name: str, table: Table) -> DataFrame:
        revenue = (
            F.sum(REVENUE_COLUMNS[name]) if name in REVENUE_COLUMNS else F.lit(None)
        )
        return warehouse.read(table).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.cast(MONEY).alias("revenue"),
        )

    return union_all(
        summarise_table(name, table) for name, table in MAIN_TABLES.items()
    )


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the delivered CSV files and return a summary of its main tables."""
    warehouse = Warehouse.scratch(spark)
    run_warehouse(read_deliveries(spark, data_dir), warehouse, datetime.now(UTC))
    return summarise_main_tables(warehouse)
