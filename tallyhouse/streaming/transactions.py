"""Deduplicated lines and daily net revenue from the streamed daily feed.

A correction may arrive months after the original line, so there is no watermark. Previously seen
lines are stored in tables partitioned by invoice day to avoid an unbounded state store. Each
micro-batch appends its new lines and rewrites only the partitions in which it updates a row.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.measures import sales_and_returns
from tallyhouse.layers import silver
from tallyhouse.layers.gold import PRODUCT_DAY, read_affected_transactions
from tallyhouse.layers.silver import LINE_COLUMNS, LINE_SORT_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import DAILY_FEED
from tallyhouse.storage.scratch import COMPACT_CODEC, materialise, staged
from tallyhouse.storage.warehouse import Table, Warehouse
from tallyhouse.streaming.inbox import check_dump_lines, for_each_batch, replay_dumps

LIVE_TRANSACTIONS = Table(
    "silver",
    "live_transactions",
    f"{silver.LINE_SCHEMA}, times_seen bigint, counted_through_batch bigint",
    daily_by="invoice_date",
)
LIVE_PRODUCT_DAYS = Table(
    "gold",
    "live_product_day_net",
    "stock_code string, date_id date, line_count bigint, gross_sales decimal(38,4), "
    "returned_value decimal(38,4), net_revenue decimal(38,4)",
    daily_by="date_id",
)


def _upsert_and_count(warehouse: Warehouse, valid_df: DataFrame, batch_id: int) -> None:
    """Upsert lines and update their occurrence counts.

    Each row stores the ID of the last batch counted, so replaying a batch is idempotent.
    """

    def last_batch_id(line_window: WindowSpec) -> Column:
        return F.max("counted_through_batch").over(line_window)

    def times_seen(line_window: WindowSpec) -> Column:
        incoming_count = F.sum(
            F.when(F.col("is_new"), F.col("copies")).otherwise(0)
        ).over(line_window)
        increment = F.when(last_batch_id(line_window) >= batch_id, 0).otherwise(
            incoming_count
        )
        return F.zeroifnull(F.sum("times_seen").over(line_window)) + increment

    def updated_batch_id(line_window: WindowSpec) -> Column:
        return F.greatest(
            last_batch_id(line_window),
            F.when(F.max("is_new").over(line_window), batch_id),
        )

    warehouse.merge(
        LIVE_TRANSACTIONS,
        valid_df.select(LINE_COLUMNS),
        LINE_SORT_KEY,
        LIVE_TRANSACTIONS.days_of(valid_df),
        silver.arrival_order(),
        times_seen=times_seen,
        counted_through_batch=updated_batch_id,
    )


def keep_transactions(dumps: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming valid lines with their occurrence counts, and log each reject once."""
    warehouse.create(LIVE_TRANSACTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(warehouse.spark, batch_df) as validated_df:
            run_concurrently(
                warehouse.spark,
                partial(
                    _upsert_and_count,
                    warehouse,
                    silver.valid_lines(validated_df),
                    batch_id,
                ),
                partial(
                    silver.append_rejects,
                    warehouse,
                    DAILY_FEED,
                    validated_df,
                    datetime.now(UTC),
                ),
            )

    return for_each_batch(
        check_dump_lines(dumps), warehouse, "transactions", process_batch
    )


def keep_product_days(dumps: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming lines into the transactions, and recompute affected daily product totals."""
    warehouse.create(LIVE_PRODUCT_DAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(warehouse.spark, batch_df) as lines:
            upserted = silver.upsert_transactions(warehouse, lines)
            totals = materialise(
                read_affected_transactions(warehouse, upserted)
                .groupBy(PRODUCT_DAY)
                .agg(F.count("*").alias("line_count"), *sales_and_returns()),
                COMPACT_CODEC,
            )
            warehouse.upsert(LIVE_PRODUCT_DAYS, totals, PRODUCT_DAY, upserted.days)

    valid_df = silver.valid_lines(check_dump_lines(dumps))
    return for_each_batch(valid_df, warehouse, "product_days", process_batch)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily feed, and return its deduplicated lines with their occurrence counts."""
    warehouse = replay_dumps(spark, data_dir, keep_transactions)
    return warehouse.read(LIVE_TRANSACTIONS).drop("counted_through_batch")


def stream_product_day_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily feed, and return the net revenue per product and day after all revisions."""
    return replay_dumps(spark, data_dir, keep_product_days).read(LIVE_PRODUCT_DAYS)
