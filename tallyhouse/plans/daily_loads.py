"""Two idempotent load strategies for the daily dumps: partition overwrite and upsert."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import line_amount, money_total
from tallyhouse.layers import bronze, silver
from tallyhouse.layers.silver import Rules
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.batches import split_into_batches
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import DAILY_FEED, HISTORY_FEED, read_feed
from tallyhouse.storage.scratch import staged
from tallyhouse.storage.warehouse import (
    Table,
    Warehouse,
    column_names,
    collect_distinct_strings,
    is_too_small_for_daily_partitions,
)

# A delivery is a single arrival of a daily dump; the same day may be delivered more than once.
_DELIVERY_SCHEMA = "dump_date date, landed_at timestamp"
DELIVERY_KEY = column_names(_DELIVERY_SCHEMA)

DELIVERIES = Table("silver", "dump_deliveries", _DELIVERY_SCHEMA)
DUMP_LINES = Table(
    "silver",
    "dump_lines",
    f"{silver.LINE_SCHEMA}, {_DELIVERY_SCHEMA}",
    partition_by="dump_date",
)
DUMP_REJECTS = Table(
    "silver",
    "dump_rejects",
    f"{silver.REJECTED_LOG.schema}, {_DELIVERY_SCHEMA}",
    partition_by="dump_date",
)
MERGE_LOG = Table(
    "silver",
    "merge_log",
    f"source_dataset string, {_DELIVERY_SCHEMA}, merged_at timestamp",
)


def replace_days(warehouse: Warehouse, dumps: DataFrame, run_time: datetime) -> None:
    """Overwrite daily partitions from a batch of complete deliveries, skipping superseded ones.

    The delivery log is written last, so a partially failed load can safely be retried.
    """
    warehouse.create(DELIVERIES, DUMP_LINES, DUMP_REJECTS)
    deliveries = dumps.select(DELIVERY_KEY).distinct()
    latest_per_day = (
        deliveries.union(warehouse.read(DELIVERIES))
        .groupBy("dump_date")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    # Safe to broadcast: there is only one row per calendar day.
    latest_dumps = dumps.join(F.broadcast(latest_per_day), DELIVERY_KEY, "left_semi")
    with staged(warehouse.spark, silver.validate_lines(latest_dumps)) as validated_df:
        dump_dates = collect_distinct_strings(validated_df, F.col("dump_date"))
        valid_df = silver.valid_lines(validated_df)
        rejected_df = silver.rejected_lines(validated_df, run_time)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.replace_partitions, DUMP_LINES, valid_df, dump_dates),
            partial(
                warehouse.replace_partitions, DUMP_REJECTS, rejected_df, dump_dates
            ),
        )
    warehouse.append_new(DELIVERIES, deliveries, DELIVERY_KEY)


def summarise_loaded_days(warehouse: Warehouse) -> DataFrame:
    """Return the delivery count, stored line counts and net revenue for each dump date."""
    deliveries_by_day = warehouse.read(DELIVERIES).groupBy("dump_date")
    valid_df = warehouse.read(DUMP_LINES).select(
        "dump_date", line_amount().alias("amount")
    )
    rejected_df = warehouse.read(DUMP_REJECTS).select("dump_date", "rejection_reason")
    lines_by_day = valid_df.unionByName(rejected_df, allowMissingColumns=True).groupBy(
        "dump_date"
    )
    return deliveries_by_day.agg(
        F.count("*").alias("deliveries"), F.max("landed_at").alias("landed_at")
    ).join(
        lines_by_day.agg(
            F.count_if(F.isnull("rejection_reason")).alias("valid_lines"),
            F.count("rejection_reason").alias("rejected_lines"),
            money_total("amount").alias("net_revenue"),
        ),
        "dump_date",
    )


def merge_batch(
    warehouse: Warehouse,
    feed: str,
    raw_df: DataFrame,
    run_time: datetime,
    rules: Rules = Rules(),
) -> None:
    """Upsert a feed's valid lines into the transactions table, log rejects and record the batch."""
    with staged(warehouse.spark, silver.validate_lines(raw_df, rules)) as validated_df:
        run_concurrently(
            warehouse.spark,
            partial(
                silver.upsert_transactions, warehouse, silver.valid_lines(validated_df)
            ),
            partial(silver.append_rejects, warehouse, feed, validated_df, run_time),
            partial(
                silver.append_lines_once, warehouse, bronze.FEED_LINES, feed, raw_df
            ),
        )
    deliveries = raw_df.select("source_dataset", *DELIVERY_KEY).distinct()
    warehouse.append(MERGE_LOG, deliveries.withColumn("merged_at", F.lit(run_time)))


def merge_feeds(
    warehouse: Warehouse,
    history: DataFrame,
    dumps: DataFrame,
    run_time: datetime,
    batch_count: int = 3,
    rules: Rules = Rules(),
) -> list[DataFrame]:
    """Merge the history feed, then the dumps in batches of whole days, and return those batches.

    Deliveries already in the merge log are skipped, so a restart resumes where the last run
    stopped and later runs process only new and redelivered dumps.
    """
    warehouse.create(MERGE_LOG, silver.TRANSACTIONS)
    merge_log = warehouse.read(MERGE_LOG)
    if merge_log.filter(F.col("source_dataset") == HISTORY_FEED).isEmpty():
        history_batch = history.selectExpr(
            "*", "date(NULL) dump_date", "timestamp(NULL) landed_at"
        )
        merge_batch(warehouse, HISTORY_FEED, history_batch, run_time, rules)
    pending_dumps = salted_join(dumps, merge_log, DELIVERY_KEY, "left_anti")
    batches = split_into_batches(pending_dumps, "dump_date", batch_count)
    for batch in batches:
        merge_batch(warehouse, DAILY_FEED, batch, run_time, rules)
    return batches


def daily_dump_replace(
    spark: SparkSession, data_dir: str, batch_count: int = 3
) -> DataFrame:
    """Load all deliveries in arrival order, replay the last batch and return a daily summary."""
    warehouse = Warehouse.scratch(spark)
    run_time = datetime.now(UTC)
    warehouse.create(DELIVERIES, DUMP_LINES, DUMP_REJECTS)
    batches = split_into_batches(
        read_feed(spark, data_dir, DAILY_FEED), "landed_at", batch_count
    )
    for batch in batches + batches[-1:]:
        replace_days(warehouse, batch, run_time)
    return summarise_loaded_days(warehouse)


def daily_silver_merge(
    spark: SparkSession, data_dir: str, batch_count: int = 3
) -> DataFrame:
    """Merge the history and daily batches, replay the first batch and return the transactions."""
    history, dumps = (
        read_feed(spark, data_dir, feed) for feed in (HISTORY_FEED, DAILY_FEED)
    )
    warehouse = Warehouse.scratch(spark, is_too_small_for_daily_partitions(dumps))
    run_time = datetime.now(UTC)
    if batches := merge_feeds(warehouse, history, dumps, run_time, batch_count):
        merge_batch(warehouse, DAILY_FEED, batches[0], run_time)
    return warehouse.read(silver.TRANSACTIONS)
