"""Strict parsers for numeric and timestamp fields in the feeds.

Each parser expects trimmed text and returns null for invalid input. Spark's casts are much more
permissive (`1e3`, `NaN`, a bare year), so the format is validated before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DAY = _YEAR + "-[0-9]{2}-[0-9]{2}"
_ISO_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONTH_FIRST = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR + " [0-9]{1,2}:[0-9]{2}"
_ISO_IN_UTC = _ISO_DAY + " " + _ISO_TIME
_ISO_WITH_OFFSET = _ISO_DAY + "T" + _ISO_TIME + "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _parse_integer(text: Column, max_digits: int, data_type: str) -> Column:
    is_integer = matches(text, rf"-?[0-9]{{1,{max_digits}}}(?:\.0+)?")
    return F.when(is_integer, F.substring_index(text, ".", 1)).cast(data_type)


def parse_quantity(text: Column) -> Column:
    """Parse an integer of up to nine digits, accepting the `12.0` format common in exports."""
    return _parse_integer(text, 9, "int")


def parse_customer_id(text: Column) -> Column:
    """Parse an integer of up to eighteen digits without an intermediate cast to double."""
    return _parse_integer(text, 18, "bigint")


def parse_price(text: Column) -> Column:
    """Parse a plain decimal number, rounding half away from zero to four decimal places."""
    return F.when(matches(text, r"-?[0-9]{1,9}(?:\.[0-9]+)?"), text).cast(
        "decimal(18,4)"
    )


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a valid timestamp in one of the three feed formats or any of `extra_formats`.

    `M/d/yyyy H:mm`, `yyyy-MM-dd HH:mm:ss` and the extra Spark datetime patterns are treated as UTC;
    `yyyy-MM-ddTHH:mm:ss` requires `Z` or an offset. The feed formats are normalised to one
    zone-aware format and cast, which is cheaper than trying each formatter in turn.
    """
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    time_of_day = F.substring_index(text, " ", -1)
    reordered = F.concat(
        year, F.lit("-"), month_day, F.lit(" "), time_of_day, F.lit(":00Z")
    )
    utc_text = F.concat(text, F.lit("Z"))
    zoned_text = (
        F.when(matches(text, _MONTH_FIRST), reordered)
        .when(matches(text, _ISO_IN_UTC), utc_text)
        .when(matches(text, _ISO_WITH_OFFSET), text)
    )
    fallbacks = [
        F.try_to_timestamp(utc_text, F.lit(pattern + "X")) for pattern in extra_formats
    ]
    return F.coalesce(zoned_text.try_cast("timestamp_ltz"), *fallbacks)
