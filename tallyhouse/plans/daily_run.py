"""Daily incremental load of one dump into an existing warehouse, from bronze to the daily marts."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY, money_total
from tallyhouse.layers import bronze, gold, silver
from tallyhouse.layers.silver import Rules
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.backfill import build_warehouse
from tallyhouse.plans.marts import update_gold
from tallyhouse.reports import finance, products
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import DAILY_FEED, HISTORY_FEED, RAW_COLUMNS, read_feed
from tallyhouse.storage.scratch import materialise, staged
from tallyhouse.storage.warehouse import (
    Table,
    Warehouse,
    is_too_small_for_daily_partitions,
)

DAILY_TABLES = {
    "silver_rejected_log": silver.REJECTED_LOG,
    "silver_transactions": silver.TRANSACTIONS,
    "gold_fact_sales": gold.FACT_SALES,
    "gold_dim_products": gold.DIM_PRODUCTS,
    "gold_dim_customers": gold.DIM_CUSTOMERS,
    "product_day_net": products.PRODUCT_DAY_NET,
    "sales_returns_split": finance.DAILY_SPLIT,
    "sale_lines": finance.SALE_LINES,
    "return_lines": finance.RETURN_LINES,
}


def run_day(
    dump: DataFrame, warehouse: Warehouse, run_time: datetime, rules: Rules = Rules()
) -> None:
    """Incrementally load raw daily feed lines, producing the same tables as a full rebuild.

    Only the affected dates are read and recomputed. The load is idempotent, so the same dump can
    be reloaded after a failure or at any other time.
    """
    if missing := [
        name for name, table in DAILY_TABLES.items() if not warehouse.exists(table)
    ]:
        raise FileNotFoundError(
            f"Build the warehouse first; it lacks {', '.join(missing)}"
        )
    with staged(warehouse.spark, silver.validate_lines(dump, rules)) as validated_df:
        upserted, _, _ = run_concurrently(
            warehouse.spark,
            partial(
                silver.upsert_transactions, warehouse, silver.valid_lines(validated_df)
            ),
            partial(
                silver.append_rejects, warehouse, DAILY_FEED, validated_df, run_time
            ),
            partial(
                silver.append_lines_once, warehouse, bronze.FEED_LINES, DAILY_FEED, dump
            ),
        )
        update_gold(warehouse, upserted)


def summarise_daily_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, total revenue of each table in `DAILY_TABLES`."""

    def summarise_table(name: str, table: Table) -> DataFrame:
        df = warehouse.read(table)
        revenue_cols = [
            column
            for column in df.columns
            if column in ("gross_revenue", "net_revenue")
        ]
        revenue = (
            money_total(revenue_cols[0]) if revenue_cols else F.lit(None).cast(MONEY)
        )
        summary = df.agg(F.lit(name), F.count("*"), revenue)
        return summary.toDF("table_name", "row_count", "revenue")

    jobs = (partial(summarise_table, *item) for item in DAILY_TABLES.items())
    return union_all(run_concurrently(warehouse.spark, *jobs))


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, new_days: int = 3
) -> DataFrame:
    """Backfill a warehouse, load the latest dumps one at a time and replay the last one.

    Return the table totals after each run.
    """
    history, dumps = (
        read_feed(spark, data_dir, feed) for feed in (HISTORY_FEED, DAILY_FEED)
    )
    warehouse = Warehouse.scratch(spark, is_too_small_for_daily_partitions(dumps))
    run_time = datetime.now(UTC)
    latest_date_rows = (
        dumps.select("dump_date").distinct().orderBy(F.desc("dump_date")).take(new_days)
    )
    dump_dates = sorted(row.dump_date for row in latest_date_rows)

    def snapshot_totals(run_no: int, dump_date: date | None) -> DataFrame:
        return materialise(summarise_daily_tables(warehouse)).select(
            F.lit(run_no).alias("run_no"),
            "table_name",
            F.lit(dump_date).cast("date").alias("dump_date"),
            "row_count",
            "revenue",
        )

    backfill_feeds = (history, dumps.filter(~F.col("dump_date").isin(dump_dates)))
    build_warehouse(
        warehouse,
        union_all(raw_df.select(*RAW_COLUMNS) for raw_df in backfill_feeds),
        run_time,
    )
    snapshots = [snapshot_totals(0, None)]
    for dump_date in dump_dates + dump_dates[-1:]:
        run_day(dumps.filter(F.col("dump_date") == dump_date), warehouse, run_time)
        snapshots.append(snapshot_totals(len(snapshots), dump_date))
    return union_all(snapshots)
