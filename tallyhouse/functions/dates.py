"""Date key helpers. Business dates are in UTC, regardless of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp for the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return F.trunc(date_col, "month").alias("month_start")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive date range into one row per date."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))
    )


def get_max_date(df: DataFrame, date_col: Column | str) -> Column:
    """Return the maximum date as a literal column, or null if there are no dates."""
    return F.lit(df.agg(F.max(date_col).cast("string")).first()[0]).cast("date")
