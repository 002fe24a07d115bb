"""Infer each file's date order (day-first or month-first) when no format is declared.

`03/04/2024` could be in March or April. Files are assumed to contain recent transactions and no
future dates, so each line votes for the order that gives the latest timestamp at or before the
file's arrival.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip
from tallyhouse.layers import bronze
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.deliveries import read_all_deliveries
from tallyhouse.sources.parsed_files import RECORD_ID, SHEET_ID
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Warehouse

_SHORT = "([0-9]{1,2})"
_YEAR = "((?!0000)[0-9]{4})"
_TIME_PATTERN = "(?:[ T]([0-9]{1,2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR}([/.-]){_SHORT}\2{_SHORT}{_TIME_PATTERN}\z"
_YEAR_LAST_PATTERN = rf"\A{_SHORT}([/.-]){_SHORT}\2{_YEAR}{_TIME_PATTERN}\z"


def _parse_with_pattern(pattern: str, year: int, month: int, day: int) -> Column:
    """Parse the `text` column as a timestamp, returning null if it is unmatched or invalid.

    `year`, `month` and `day` are capture group indices in `pattern`.
    """

    def extract_group(group: int, default: str | None = None) -> Column:
        extracted = F.nullif(F.regexp_extract("text", pattern, group), F.lit(""))
        return F.coalesce(extracted, F.lit(default))

    date_str = F.concat(
        extract_group(year),
        F.lit("-"),
        extract_group(month),
        F.lit("-"),
        extract_group(day),
    )
    timestamp_str = F.concat(
        date_str,
        F.lit(" "),
        extract_group(5, "0:00"),
        extract_group(6, ":00"),
        extract_group(7, "Z"),
    )
    return F.when(F.col("text").rlike(pattern), timestamp_str).try_cast("timestamp_ltz")


def infer_dates(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each landed line's `invoice_date` in UTC and its sheet's inferred `day_first` flag.

    Ties default to month-first. A line casts no vote if both orders fit equally well or neither
    fits. `files` provides the `arrived_at` timestamp for each `file_id`.
    """
    arrivals = materialise(files.select("file_id", "arrived_at"))
    date_strings = lines.select(*RECORD_ID, strip("invoice_date").alias("text"))
    parsed_dates = materialise(
        salted_join(date_strings, arrivals, ["file_id"]).select(
            *RECORD_ID,
            "arrived_at",
            _parse_with_pattern(_YEAR_FIRST_PATTERN, year=1, month=3, day=4).alias(
                "by_year"
            ),
            _parse_with_pattern(_YEAR_LAST_PATTERN, year=4, month=1, day=3).alias(
                "by_month"
            ),
            _parse_with_pattern(_YEAR_LAST_PATTERN, year=4, month=3, day=1).alias(
                "by_day"
            ),
        )
    )

    def count_votes(candidate_col: str, alternative_col: str) -> Column:
        alternative = F.when(
            F.col(alternative_col) <= F.col("arrived_at"), F.col(alternative_col)
        )
        is_later = alternative.isNull() | (F.col(candidate_col) > alternative)
        return F.count_if((F.col(candidate_col) <= F.col("arrived_at")) & is_later)

    day_first = count_votes("by_day", "by_month") > count_votes("by_month", "by_day")
    sheet_formats = materialise(
        parsed_dates.groupBy(SHEET_ID).agg(day_first.alias("day_first"))
    )
    inferred_date = F.when(F.col("day_first"), F.col("by_day")).otherwise(
        F.col("by_month")
    )
    return salted_join(parsed_dates, sheet_formats, SHEET_ID).select(
        *RECORD_ID,
        "day_first",
        F.coalesce("by_year", inferred_date).alias("invoice_date"),
    )


def feed_date_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files and workbooks, then parse each line's date using the inferred date order."""
    warehouse = Warehouse.scratch(spark)
    files = read_all_deliveries(spark, data_dir)
    bronze.ingest(warehouse, files, with_workbooks=True)
    return infer_dates(bronze.landed_lines(warehouse), files)
