"""Resumable pipeline from landed feeds to reports, with progress recorded after each table."""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layers import gold, silver
from tallyhouse.layers.silver import Rules
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.reports.business import REPORT_FIGURES, write_reports
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.storage.warehouse import Table, Warehouse

# One row at the start of each attempt (null table name), plus one per completed table.
RUN_RECORD = Table(
    "audit", "run_record", "run_time timestamp, attempt int, table_name string"
)

TABLES = {
    "silver_rejected_log": silver.REJECTED_LOG,
    "silver_transactions": silver.TRANSACTIONS,
    "gold_fact_sales": gold.FACT_SALES,
    "gold_dim_products": gold.DIM_PRODUCTS,
    "gold_dim_customers": gold.DIM_CUSTOMERS,
    "business_report_run": REPORT_FIGURES,
}


class RunStopped(Exception):
    """Raised when an attempt is deliberately stopped before the run completes."""


def _read_run_record(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    warehouse.create(RUN_RECORD)
    return warehouse.read(RUN_RECORD).filter(F.col("run_time") == run_time)


def _build_table_writers(
    warehouse: Warehouse, raw_df: DataFrame, run_time: datetime, rules: Rules
) -> dict[Table, Callable]:
    """Map each table to a callable that writes it from the feeds or its upstream tables."""

    def write_gold_table(replace_fn: Callable[[Warehouse, DataFrame], None]) -> None:
        replace_fn(warehouse, warehouse.read(silver.TRANSACTIONS))

    rejected_df = silver.rejected_lines(silver.validate_lines(raw_df, rules), run_time)
    return {
        silver.REJECTED_LOG: partial(
            warehouse.replace, silver.REJECTED_LOG, rejected_df
        ),
        silver.TRANSACTIONS: partial(
            silver.replace_transactions, warehouse, raw_df, rules
        ),
        gold.FACT_SALES: partial(write_gold_table, gold.replace_fact),
        gold.DIM_PRODUCTS: partial(write_gold_table, gold.replace_products),
        gold.DIM_CUSTOMERS: partial(write_gold_table, gold.replace_customers),
        REPORT_FIGURES: partial(write_reports, warehouse),
    }


def attempt_run(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_time: datetime,
    rules: Rules = Rules(),
    stop_in: str | None = None,
) -> None:
    """Write the `TABLES` not yet completed by an earlier attempt with the same `run_time`.

    A table counts as complete only once it is logged in the run record, after its write commits.
    To simulate a failure between the commit and the log entry, set `stop_in` to the table's name.
    """
    previous_entries = _read_run_record(warehouse, run_time).collect()
    pending_tables = [
        name
        for name in TABLES
        if name not in {entry.table_name for entry in previous_entries}
    ]
    if not pending_tables:
        return
    attempt = 1 + max((entry.attempt for entry in previous_entries), default=0)

    def record_progress(table_name: str | None) -> None:
        entry = create_literal_df(
            warehouse.spark, [(run_time, attempt, table_name)], RUN_RECORD.schema
        )
        warehouse.append(RUN_RECORD, entry)

    record_progress(None)
    writers = _build_table_writers(warehouse, raw_df, run_time, rules)
    for name in pending_tables:
        writers[TABLES[name]]()
        if name == stop_in:
            raise RunStopped(name)
        record_progress(name)


def read_completed_tables(
    warehouse: Warehouse, run_time: datetime
) -> dict[str, DataFrame]:
    """Return the tables that the run has completed and that are therefore safe to read."""
    completed = {
        entry.table_name for entry in _read_run_record(warehouse, run_time).collect()
    }
    return {
        name: warehouse.read(table)
        for name, table in TABLES.items()
        if name in completed
    }


def get_run_progress(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return each completed table's row count and the attempt that completed it.

    The run must have completed at least one table.
    """
    row_counts = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in read_completed_tables(warehouse, run_time).items()
    )
    run_record = _read_run_record(warehouse, run_time).withColumnRenamed(
        "attempt", "finished_in_attempt"
    )
    return run_record.join(row_counts, "table_name").drop("run_time")


def warehouse_resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the gold stage, resume the run twice and return its progress."""
    warehouse = Warehouse.scratch(spark)
    run_time = datetime.now(UTC)
    raw_df = read_feeds(spark, data_dir)
    with suppress(RunStopped):
        attempt_run(warehouse, raw_df, run_time, stop_in="gold_dim_products")
    attempt_run(warehouse, raw_df, run_time)
    attempt_run(warehouse, raw_df, run_time)
    return get_run_progress(warehouse, run_time)
