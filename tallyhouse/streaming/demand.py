"""Units sold and returned per catalogue category over a sliding seven-day window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.catalog.enrichment import with_listing
from tallyhouse.catalog.records import load_catalog
from tallyhouse.functions.dates import explode_date_range, utc_date, utc_midnight
from tallyhouse.functions.measures import units_sold_and_returned
from tallyhouse.layers.silver import valid_lines
from tallyhouse.storage.scratch import materialise, staged
from tallyhouse.storage.warehouse import (
    Table,
    Warehouse,
    column_names,
    collect_distinct_strings,
)
from tallyhouse.streaming.inbox import check_dump_lines, for_each_batch, replay_dumps
from tallyhouse.streaming.seen_lines import (
    distinct_line_keys,
    record_seen_keys,
    seen_lines_table,
)

NO_CATEGORY = "Sin categoría"

_MEASURES = "line_count bigint, units_sold bigint, units_returned bigint"
SEEN_LINES = seen_lines_table("demand")
DAILY_DEMAND = Table(
    "gold",
    "daily_demand",
    f"date_id date, category string, {_MEASURES}",
    monthly_by="date_id",
)
WEEKLY_DEMAND = Table(
    "gold",
    "weekly_demand",
    f"window_start timestamp, category string, {_MEASURES}",
    monthly_by="window_start",
)


def _sum_measures() -> list:
    return [F.sum(name).alias(name) for name in column_names(_MEASURES)]


def daily_demand(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate line counts and units by day and category.

    Lines are pre-aggregated, so the catalogue join sees at most one row per product per day.
    """
    products = lines.groupBy(
        "stock_code", utc_date("invoice_date").alias("date_id")
    ).agg(F.count("*").alias("line_count"), *units_sold_and_returned())
    category = F.coalesce("listing.category", F.lit(NO_CATEGORY)).alias("category")
    return (
        with_listing(products, catalog)
        .groupBy("date_id", category)
        .agg(*_sum_measures())
    )


def aggregate_sliding_weeks(daily_totals: DataFrame) -> DataFrame:
    """Sum `daily_demand` over sliding seven-day windows that start at each UTC midnight."""
    windowed = daily_totals.groupBy(
        F.window(utc_midnight("date_id"), "7 days", "1 day"), "category"
    )
    return windowed.agg(*_sum_measures()).select(
        F.col("window.start").alias("window_start"),
        "category",
        *column_names(_MEASURES),
    )


def _expand_days(lines: DataFrame, before: int, after: int) -> DataFrame:
    """Return each `day` from `before` days before to `after` days after each line's date.

    Dates are deduplicated first, so each is expanded once rather than once per line.
    """
    days = lines.select(SEEN_LINES.day.alias("day")).distinct()
    return days.select(
        explode_date_range(F.date_sub("day", before), F.date_add("day", after)).alias(
            "day"
        )
    )


def update_demand(warehouse: Warehouse, batch: DataFrame, catalog: DataFrame) -> None:
    """Recompute demand for each day in the batch and for the seven windows that contain it."""
    with staged(warehouse.spark, distinct_line_keys(batch)) as keys:
        days = record_seen_keys(warehouse, SEEN_LINES, keys)
        start_days, window_days = (
            collect_distinct_strings(_expand_days(keys, 6, after), F.col("day"))
            for after in (0, 6)
        )
    daily_totals = daily_demand(warehouse.read_days(SEEN_LINES, days), catalog)
    warehouse.replace_days(DAILY_DEMAND, daily_totals, days)
    weekly_totals = aggregate_sliding_weeks(
        warehouse.read_days(DAILY_DEMAND, window_days)
    )
    warehouse.replace_days(
        WEEKLY_DEMAND, weekly_totals.filter(WEEKLY_DEMAND.is_on(start_days)), start_days
    )


def keep_demand(
    dumps: DataFrame, warehouse: Warehouse, catalog: DataFrame
) -> DataStreamWriter:
    """Return a stream writer that keeps the weekly demand totals up to date."""
    warehouse.create(DAILY_DEMAND, WEEKLY_DEMAND)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_demand(warehouse, batch, catalog)

    return for_each_batch(
        valid_lines(check_dump_lines(dumps)), warehouse, "demand", process_batch
    )


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily feed, and return each category's demand in every seven-day window."""
    job = partial(keep_demand, catalog=materialise(load_catalog(spark, data_dir)))
    return replay_dumps(spark, data_dir, job).read(WEEKLY_DEMAND)
