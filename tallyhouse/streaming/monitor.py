"""Streaming data quality monitoring for the daily feed."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.measures import percent
from tallyhouse.layers.silver import BAD_CUSTOMER, BAD_DATE, BAD_PRICE
from tallyhouse.storage.warehouse import Table, Warehouse
from tallyhouse.streaming.inbox import check_dump_lines, for_each_batch, replay_dumps

REJECT_MONITOR = Table(
    "audit",
    "reject_monitor",
    "window_start timestamp, line_count bigint, price_rejects bigint, date_rejects bigint, "
    "customer_rejects bigint, late_lines bigint, reject_pct double, alert boolean",
)


def rejects_per_landing_day(
    validated_df: DataFrame, alert_above_pct: float = 5
) -> DataFrame:
    """Count lines, rejects by reason and late valid lines per UTC landing day, and flag alerts."""
    reason = F.col("rejection_reason")
    line_count = F.count("*")
    reject_count = F.count(reason)
    is_late = reason.isNull() & (F.col("dump_date") > utc_date("invoice_date"))
    metrics_df = validated_df.groupBy(F.window("landed_at", "1 day")).agg(
        line_count.alias("line_count"),
        F.count_if(reason == BAD_PRICE).alias("price_rejects"),
        F.count_if(reason == BAD_DATE).alias("date_rejects"),
        F.count_if(reason == BAD_CUSTOMER).alias("customer_rejects"),
        F.count_if(is_late).alias("late_lines"),
        percent(reject_count, line_count).alias("reject_pct"),
        (reject_count * 100 > line_count * Decimal(str(alert_above_pct))).alias(
            "alert"
        ),
    )
    return metrics_df.select(
        F.col("window.start").alias("window_start"), *metrics_df.columns[1:]
    )


def monitor_rejects(
    dumps: DataFrame, warehouse: Warehouse, alert_above_pct: float = 5
) -> DataStreamWriter:
    """Maintain the daily reject metrics. The streaming state holds one row per day."""
    warehouse.create(REJECT_MONITOR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(REJECT_MONITOR, batch_df)

    metrics_df = rejects_per_landing_day(check_dump_lines(dumps), alert_above_pct)
    return for_each_batch(
        metrics_df, warehouse, "reject_monitor", process_batch
    ).outputMode("complete")


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, alert_above_pct: float = 5
) -> DataFrame:
    """Stream the daily feed, and return reject metrics and an alert flag per landing day."""
    job = partial(monitor_rejects, alert_above_pct=alert_above_pct)
    return replay_dumps(spark, data_dir, job).read(REJECT_MONITOR)
