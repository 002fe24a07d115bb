"""Sessionise registered customers' invoice lines into visits separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import explode_date_range, utc_date
from tallyhouse.functions.measures import total
from tallyhouse.layers.silver import is_registered, valid_lines
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sessions import add_session_start
from tallyhouse.storage.scratch import materialise, staged
from tallyhouse.storage.warehouse import Table, Warehouse, collect_distinct_strings
from tallyhouse.streaming.inbox import check_dump_lines, for_each_batch, replay_dumps
from tallyhouse.streaming.seen_lines import (
    distinct_line_keys,
    record_seen_keys,
    seen_lines_table,
)

SESSION_GAP = timedelta(minutes=30)

_CUSTOMER_DAY_KEY = ["customer_id", "day"]
_VISIT_KEY = ["customer_id", "visit_start"]

SEEN_LINES = seen_lines_table("visits")
VISITS = Table(
    "gold",
    "customer_visits",
    "customer_id bigint, visit_start timestamp, visit_end timestamp, line_count bigint, "
    "invoice_count bigint, net_units bigint",
    daily_by="visit_end",
)


def sessionise_visits(lines: DataFrame) -> DataFrame:
    """Aggregate materialised, deduplicated lines into one row per visit."""
    gap_seconds = SESSION_GAP.seconds
    return (
        add_session_start(
            lines, ["customer_id"], "invoice_date", gap_seconds, "visit_start"
        )
        .groupBy("customer_id", "visit_start")
        .agg(
            F.max("invoice_date").alias("visit_end"),
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            total("quantity").alias("net_units"),
        )
    )


def _explode_customer_days(
    rows: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    return rows.withColumn("day", explode_date_range(utc_date(start), utc_date(end)))


def _filter_overlapping_visits(
    visits: DataFrame, customer_days: DataFrame
) -> DataFrame:
    """Return the visits that overlap any (customer, day) pair in `customer_days`."""
    visit_days = _explode_customer_days(visits, "visit_start", "visit_end")
    return (
        visit_days.join(customer_days, _CUSTOMER_DAY_KEY, "left_semi")
        .select(visits.columns)
        .distinct()
    )


def update_visits(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Recompute the visits that the micro-batch may extend or merge.

    A visit is affected if it overlaps a day within `SESSION_GAP` of one of its customer's incoming
    lines. Affected visits are rebuilt from the customer's stored lines on the days they span. They
    may end arbitrarily late, so all later partitions are scanned, but only partitions containing a
    stale visit are rewritten.
    """
    with staged(warehouse.spark, distinct_line_keys(batch_df)) as keys:
        if not record_seen_keys(warehouse, SEEN_LINES, keys):
            return
        epoch_seconds = F.unix_seconds("invoice_date")
        gap_seconds = SESSION_GAP.seconds
        bounds = (
            F.timestamp_seconds(epoch_seconds + offset)
            for offset in (-gap_seconds, gap_seconds)
        )
        affected_days = materialise(
            _explode_customer_days(keys, *bounds).select(_CUSTOMER_DAY_KEY).distinct()
        )
        min_day, max_day = affected_days.agg(
            F.min("day").cast("string"), F.max("day").cast("string")
        ).first()
        stored_visits = warehouse.read_since(VISITS, min_day)
        candidate_visits = stored_visits.filter(
            utc_date("visit_start") <= F.lit(max_day).cast("date")
        )
        old_visits = materialise(
            _filter_overlapping_visits(candidate_visits, affected_days)
        )

        visit_days = _explode_customer_days(
            old_visits, "visit_start", "visit_end"
        ).select(_CUSTOMER_DAY_KEY)
        required_days = materialise(visit_days.union(affected_days).distinct())
        lines = warehouse.read_days(
            SEEN_LINES, collect_distinct_strings(required_days, F.col("day"))
        )
        lines_with_day = lines.withColumn("day", SEEN_LINES.day)
        customer_lines = materialise(
            salted_join(lines_with_day, required_days, _CUSTOMER_DAY_KEY, "left_semi")
        )
        new_visits = materialise(
            _filter_overlapping_visits(sessionise_visits(customer_lines), affected_days)
        )

        stale_days = VISITS.days_of(old_visits.subtract(new_visits))
        unaffected_visits = warehouse.read_days(VISITS, stale_days).join(
            old_visits, _VISIT_KEY, "left_anti"
        )
        # Append new visits first, so a retry after a failure still sees their full date range.
        warehouse.append(
            VISITS, new_visits.subtract(old_visits).filter(~VISITS.is_on(stale_days))
        )
        if stale_days:
            warehouse.replace_days(
                VISITS,
                unaffected_visits.union(new_visits.filter(VISITS.is_on(stale_days))),
                stale_days,
            )


def keep_visits(dumps: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the visits table, merging visits when a late line closes the gap between them."""
    warehouse.create(VISITS)
    lines = valid_lines(check_dump_lines(dumps)).filter(is_registered())
    return for_each_batch(
        lines,
        warehouse,
        "visits",
        lambda batch_df, _: update_visits(warehouse, batch_df),
    )


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily feed, and return the visits of every registered customer."""
    return replay_dumps(spark, data_dir, keep_visits).read(VISITS)
