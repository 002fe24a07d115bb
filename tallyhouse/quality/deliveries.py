"""Feed delivery checks: missing daily dumps, redeliveries and duplicate files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY, line_amount
from tallyhouse.layers.silver import validate_lines
from tallyhouse.operators.frames import fill_calendar
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.feeds import DAILY_FEED, FEED_COLUMNS, read_feed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialise


def check_dump_completeness(dumps: DataFrame) -> DataFrame:
    """Return one row per day from the first dump to the last, flagging missing or low-volume dumps.

    Each day's latest delivery is compared with the same-weekday average of the previous four weeks.
    """
    daily_counts = materialise(
        dumps.groupBy("dump_date", "landed_at")
        .count()
        .groupBy("dump_date")
        .agg(F.max_by("count", "landed_at").alias("lines"))
    )
    baseline_window = (
        Window.partitionBy(F.weekday("dump_date"))
        .orderBy("dump_date")
        .rowsBetween(-4, -1)
    )
    status = (
        F.when(F.isnull("lines"), "missing")
        .when(F.col("lines") < F.col("usual_lines") / 2, "low")
        .otherwise("ok")
    )
    return (
        fill_calendar(daily_counts, "dump_date")
        .withColumn("usual_lines", F.avg("lines").over(baseline_window))
        .select(
            "dump_date",
            F.coalesce("lines", F.lit(0)).alias("line_count"),
            "usual_lines",
            status.alias("status"),
        )
    )


def compare_resent_dumps(dumps: DataFrame) -> DataFrame:
    """Diff each redelivered dump against the previous delivery for the same day.

    Lines are compared on raw values, counting duplicates, so a correction is one `dropped` and one
    `added` row. `revenue_change` is the effect of a row's `copies` on the day's valid-line revenue.
    """
    delivery_window = Window.partitionBy("dump_date").orderBy("landed_at")
    signed_deliveries = F.stack(F.lit(2), "sent_at", F.lit(-1), "resent_at", F.lit(1))
    redeliveries = (
        dumps.select("dump_date", "landed_at")
        .distinct()
        .withColumn("sent_at", F.lag("landed_at").over(delivery_window))
        .filter(F.isnotnull("sent_at"))
        .withColumnRenamed("landed_at", "resent_at")
        .select("*", signed_deliveries.alias("landed_at", "sign"))
    )
    redelivery_key = ["dump_date", "sent_at", "resent_at"]
    count_delta = F.col("gained")
    changed_lines = (
        salted_join(dumps, materialise(redeliveries), ["dump_date", "landed_at"])
        .groupBy(*redelivery_key, *FEED_COLUMNS)
        .agg(F.sum("sign").alias("gained"))
        .filter(count_delta != 0)
        .withColumn("as_written", F.struct(*FEED_COLUMNS))
    )
    revenue_delta = F.when(F.isnull("rejection_reason"), line_amount() * count_delta)
    return validate_lines(changed_lines).select(
        *redelivery_key,
        "as_written.*",
        F.when(count_delta > 0, "added").otherwise("dropped").alias("change"),
        F.abs(count_delta).alias("copies"),
        F.zeroifnull(revenue_delta).cast(MONEY).alias("revenue_change"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier file in the feed, with the original's ID."""
    checksums = materialise(
        files.select(
            "file_id",
            "feed",
            "file_name",
            F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
            F.sha2("file_bytes", 256).alias("sha256"),
        )
    )
    content_key = ["feed", "sha256"]
    originals = (
        checksums.groupBy(content_key)
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        salted_join(checksums, originals, content_key)
        .filter("file_id > first_file_id")
        .select("file_id", "feed", "file_name", "size_bytes", "first_file_id", "copies")
    )


def daily_dump_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed's status by date, flagging missing or unusually small dumps."""
    return check_dump_completeness(read_table(spark, data_dir, DAILY_FEED))


def resent_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines each redelivery adds or drops, for review before it overwrites that day."""
    return compare_resent_dumps(read_feed(spark, data_dir, DAILY_FEED))


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered files that duplicate an earlier file, regardless of file name."""
    return find_duplicate_files(read_table(spark, data_dir, "feed_files"))
