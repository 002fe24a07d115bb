"""Silver layer: parse raw lines, split valid from rejected, and deduplicate across feeds."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.measures import total
from tallyhouse.functions.text import has_text, match_code, normalise, strip
from tallyhouse.operators.frames import (
    add_pushdown_barrier,
    keep_last_per_key,
    keep_last_with_aggregates,
    create_literal_df,
    ensure_parallelism,
    union_all,
)
from tallyhouse.operators.joins import fits_broadcast_threshold, join_null_safe
from tallyhouse.operators.periods import SHUFFLE_KEY, ROWS_PER_TASK, repartition_by_time
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import FEEDS, HISTORY_FEED, read_feed, read_feeds
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Table, Warehouse, column_names

GUEST_ID = -1
MISSING_CODE = "NONE"

# Rejection reasons written to the rejected log, in evaluation order.
BAD_PRICE = "Precio unitario menor o igual a cero"
BAD_DATE = "Fecha no válida"
BAD_CUSTOMER = "Cliente no válido"

# Deduplication key. Price, description and country are ignored when matching duplicates.
LINE_KEY = ("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity")
# Sorting is fastest with a selective leading column, and the feeds arrive almost in time order.
LINE_SORT_KEY = ("invoice_date", *(name for name in LINE_KEY if name != "invoice_date"))
LINE_SCHEMA = (
    "source_dataset string, source_row bigint, invoice_no string, stock_code string, "
    "description string, quantity int, invoice_date timestamp, unit_price decimal(18,4), "
    "customer_id bigint, country string, is_guest_customer boolean, is_return boolean"
)
LINE_COLUMNS = column_names(LINE_SCHEMA)
_PARSED_COLUMNS = ("quantity", "invoice_date", "unit_price", "customer_id")

TRANSACTIONS = Table("silver", "transactions", LINE_SCHEMA, daily_by="invoice_date")
REJECTED_LOG = Table(
    "silver",
    "rejected_log",
    f"{LINE_SCHEMA}, rejection_reason string, rejection_date timestamp",
    partition_by="source_dataset",
)
CLEANING_COUNTS = Table(
    "silver",
    "cleaning_counts",
    "source_dataset string, read_lines bigint, valid_lines bigint, rejected_lines bigint",
    partition_by="source_dataset",
)
DEDUPLICATION_COUNTS = Table(
    "silver", "deduplication_counts", "lines_before bigint, lines_after bigint"
)


@dataclass(frozen=True)
class Rules:
    """Cleaning options that can be configured per warehouse.

    `extra_date_formats` lists fallback Spark datetime patterns, parsed in UTC, for dates that match
    no standard feed format. `remove_inner_spaces` also removes whitespace inside product codes.
    """

    extra_date_formats: Sequence[str] = ()
    remove_inner_spaces: bool = False


@dataclass(frozen=True)
class UpsertResult:
    """The current transactions for a batch's line keys after an upsert, and the affected days."""

    lines: DataFrame
    days: list[str]


def is_registered() -> Column:
    """Return whether the line belongs to a registered customer."""
    return F.col("customer_id") != GUEST_ID


def is_purchase() -> Column:
    """Return whether the line has a registered customer and a positive quantity."""
    return is_registered() & (F.col("quantity") > 0)


def has_product_code() -> Column:
    """Return whether the line's product code is neither missing nor empty."""
    return ~F.col("stock_code").isin(MISSING_CODE, "")


def arrival_order() -> list[Column]:
    """Return the sort columns for deduplication: history feed last, then by source row number."""
    return [F.col("source_dataset") == HISTORY_FEED, F.col("source_row")]


def parse_raw_lines(raw_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Parse harmonised raw lines into typed columns and add flags. Unparseable values become null.

    Only a null or blank customer field marks a guest, so a malformed customer ID is not mistaken
    for one. Invoice number and country are left unchanged.
    """
    clean_code = match_code if rules.remove_inner_spaces else normalise
    is_guest = ~has_text("customer_id")
    customer_id = parsing.parse_customer_id(F.col("customer_id"))
    invoice_date = parsing.parse_timestamp(
        F.col("invoice_date"), rules.extra_date_formats
    )
    typed_df = raw_df.withColumns(
        {name: strip(name) for name in _PARSED_COLUMNS}
    ).withColumns(
        {
            "stock_code": F.coalesce(clean_code("stock_code"), F.lit(MISSING_CODE)),
            "description": normalise("description"),
            "quantity": parsing.parse_quantity(F.col("quantity")),
            "invoice_date": invoice_date,
            "unit_price": parsing.parse_price(F.col("unit_price")),
            "customer_id": F.when(is_guest, GUEST_ID).otherwise(customer_id),
            "is_guest_customer": is_guest,
        }
    )
    return typed_df.withColumn(
        "is_return", F.coalesce(F.col("quantity") <= 0, F.lit(False))
    )


def apply_rules(typed_df: DataFrame) -> DataFrame:
    """Add `rejection_reason`: the first business rule a line fails, or null if it is valid."""
    reason = (
        F.when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), BAD_PRICE)
        .when(F.col("invoice_date").isNull(), BAD_DATE)
        .when(F.col("customer_id").isNull(), BAD_CUSTOMER)
    )
    return add_pushdown_barrier(typed_df, _PARSED_COLUMNS).withColumn(
        "rejection_reason", reason
    )


def validate_lines(raw_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Parse raw lines and add `rejection_reason`."""
    return apply_rules(parse_raw_lines(raw_df, rules))


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_df.filter(F.col("rejection_reason").isNull()).drop(
        "rejection_reason"
    )


def rejected_lines(validated_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the lines that failed validation, with `rejection_date` set to `run_time`."""
    rejected_df = validated_df.filter(F.col("rejection_reason").isNotNull())
    return rejected_df.withColumn("rejection_date", F.lit(run_time))


def deduplicate(valid_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the latest line per line key, computing any `aggregates` over all of the key's lines."""
    if aggregates:
        return keep_last_with_aggregates(
            valid_df, LINE_SORT_KEY, arrival_order(), **aggregates
        )
    return keep_last_per_key(valid_df, LINE_SORT_KEY, arrival_order())


def deal_by_period(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rules: Rules = Rules(),
    lines_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition valid lines so `deduplicate_within_partitions` and the write share one shuffle.

    The invoice date is part of the line key, so all duplicates of a line land in the same slice of
    the same warehouse period. `copies` is the number of input lines that each row represents.
    """

    def prepare_lines(df: DataFrame) -> DataFrame:
        # Block pushdown through the union so parsing is compiled once instead of once per feed.
        valid_df = valid_lines(
            validate_lines(add_pushdown_barrier(df, ["source_row"]), rules)
        )
        period = warehouse.partition_of(TRANSACTIONS).alias("_period")
        return valid_df.select(
            *LINE_COLUMNS, period, F.lit(1).cast("bigint").alias("copies")
        )

    combine_duplicates = partial(deduplicate, copies=F.sum("copies"))
    elapsed = warehouse.elapsed_in_period(TRANSACTIONS)
    return repartition_by_time(
        raw_df, prepare_lines, LINE_KEY, combine_duplicates, elapsed, lines_per_task
    )


def deduplicate_within_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `deal_by_period` without another shuffle."""
    return keep_last_per_key(
        partitioned_df, [*LINE_SORT_KEY, *SHUFFLE_KEY], arrival_order()
    ).select(LINE_COLUMNS)


def replace_rejects(
    warehouse: Warehouse, feed: str, validated_df: DataFrame, run_time: datetime
) -> None:
    """Overwrite the feed's partition of the rejected log with the lines that failed validation."""
    warehouse.replace_partitions(
        REJECTED_LOG, rejected_lines(validated_df, run_time), [feed]
    )


def append_lines_once(
    warehouse: Warehouse, table: Table, feed: str, lines: DataFrame
) -> None:
    """Idempotently append lines to a table partitioned by feed, skipping existing row numbers.

    Only the batch's `source_row` range is scanned, so Spark can skip data using Parquet statistics.
    Full rows are joined only if the batch partially overlaps the stored lines.
    """
    min_row, max_row = lines.agg(F.min("source_row"), F.max("source_row")).first()
    if min_row is None:
        return
    join_keys = ["source_row"]
    existing_df = warehouse.read(table, [feed]).select(join_keys)
    existing_df = existing_df.filter(F.col("source_row").between(min_row, max_row))
    if not existing_df.isEmpty():
        if join_null_safe(
            lines.select(join_keys), existing_df, join_keys, "left_anti"
        ).isEmpty():
            return
        matched_df = materialise(existing_df.join(lines, join_keys, "left_semi"))
        lines = join_null_safe(lines, matched_df, join_keys, "left_anti")
    warehouse.append(table, lines, regroup=fits_broadcast_threshold(lines))


def append_rejects(
    warehouse: Warehouse, feed: str, validated_df: DataFrame, run_time: datetime
) -> None:
    """Append a batch's rejected lines to the log, skipping any already logged for the feed."""
    warehouse.create(REJECTED_LOG)
    append_lines_once(
        warehouse, REJECTED_LOG, feed, rejected_lines(validated_df, run_time)
    )


def clean_feed(
    warehouse: Warehouse,
    feed: str,
    raw_df: DataFrame,
    run_time: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Validate a full feed, write its rejected lines and counts, and return its valid lines."""
    validated_df = validate_lines(raw_df, rules)
    _, read_count = run_concurrently(
        warehouse.spark,
        partial(replace_rejects, warehouse, feed, validated_df, run_time),
        raw_df.count,
    )
    rejected_count = warehouse.read(REJECTED_LOG, [feed]).count()
    counts = [(feed, read_count, read_count - rejected_count, rejected_count)]
    warehouse.replace_partitions(
        CLEANING_COUNTS,
        create_literal_df(warehouse.spark, counts, CLEANING_COUNTS.schema),
        [feed],
    )
    return valid_lines(validated_df).select(LINE_COLUMNS)


def clean_feeds(
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    run_time: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Run `clean_feed` on the feeds concurrently and return the union of their valid lines."""
    jobs = (
        partial(clean_feed, warehouse, *feed, run_time, rules) for feed in feeds.items()
    )
    return union_all(run_concurrently(warehouse.spark, *jobs))


def replace_transactions(
    warehouse: Warehouse, raw_df: DataFrame, rules: Rules = Rules()
) -> None:
    """Overwrite the transactions with valid, deduplicated lines and record before/after counts."""
    observation = Observation()
    partitioned_df = deal_by_period(warehouse, raw_df, rules).observe(
        observation, total("copies").alias("lines")
    )
    write_metrics = warehouse.replace(
        TRANSACTIONS,
        deduplicate_within_partitions(partitioned_df),
        regroup=False,
        lines=F.count("*"),
    )
    counts = [(observation.get["lines"], write_metrics["lines"])]
    warehouse.replace(
        DEDUPLICATION_COUNTS,
        create_literal_df(warehouse.spark, counts, DEDUPLICATION_COUNTS.schema),
    )


def replace_silver(
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    run_time: datetime,
    rules: Rules = Rules(),
) -> None:
    """Fully refresh the transactions, rejected log and line counts from the raw feeds."""
    run_concurrently(
        warehouse.spark,
        partial(clean_feeds, warehouse, feeds, run_time, rules),
        partial(replace_transactions, warehouse, union_all(feeds.values()), rules),
    )


def upsert_transactions(warehouse: Warehouse, valid_df: DataFrame) -> UpsertResult:
    """Upsert valid lines into the transactions table, reading only the affected days.

    The latest line by `arrival_order` is kept, so upserts are idempotent and order-independent.
    `valid_df` is read several times, so materialise it first.
    """
    updates_df = valid_df.select(LINE_COLUMNS)
    days = TRANSACTIONS.days_of(updates_df)
    merged_df = warehouse.merge(
        TRANSACTIONS, updates_df, LINE_SORT_KEY, days, arrival_order()
    )
    return UpsertResult(merged_df, days)


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feeds in `data_dir` with enough partitions to parse them on all cores."""
    return ensure_parallelism(read_feeds(spark, data_dir), "source_row")


def load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse all feed lines in `data_dir` and add `rejection_reason`."""
    # Block pushdown through the union so parsing is compiled once instead of once per feed.
    return validate_lines(
        add_pushdown_barrier(load_raw_lines(spark, data_dir), ["source_row"])
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated lines in `data_dir`. Every action recomputes the result."""
    return deduplicate(valid_lines(load_validated_lines(spark, data_dir)))


def feed_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of both feeds in a common typed schema, including invalid lines."""
    return parse_raw_lines(read_feeds(spark, data_dir))


def silver_clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed, log its rejects and counts, and return valid lines before deduplication."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return clean_feeds(Warehouse.scratch(spark), feeds, datetime.now(UTC))


def silver_rejected_log(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the stored rejected log after a run and a rerun of each feed."""
    warehouse = Warehouse.scratch(spark)
    run_time = run_time or datetime.now(UTC)
    validated_feeds = {
        feed: validate_lines(read_feed(spark, data_dir, feed)) for feed in FEEDS
    }
    jobs = [
        partial(replace_rejects, warehouse, feed, validated_feeds[feed], run_time)
        for feed in FEEDS
    ]
    run_concurrently(spark, *jobs)
    run_concurrently(spark, *jobs)
    return warehouse.read(REJECTED_LOG)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated invoice line table used by all downstream models."""
    warehouse = Warehouse.scratch(spark)
    replace_transactions(warehouse, load_raw_lines(spark, data_dir))
    return warehouse.read(TRANSACTIONS)
