"""Monetary measures and ratios. Amounts are summed as decimals so row order can't affect totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def line_amount(price_col: str = "unit_price") -> Column:
    """Return quantity times price: negative for returns, null if either input is null."""
    return F.col("quantity") * F.col(price_col)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching `condition`, ignoring nulls and defaulting to 0."""
    filtered_value = (
        value if condition is None else F.when(condition, _to_column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def money_total(amount: Column | str, condition: Column | None = None) -> Column:
    """Return `total` cast to `MONEY`, the decimal type used for all reported amounts."""
    return total(amount, condition).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if the denominator is zero."""
    return ratio(_to_column(numerator).cast("double") * 100, denominator)


def sales_and_returns() -> list[Column]:
    """Return fact aggregates `gross_sales`, `returned_value` (at most 0) and `net_revenue`."""
    is_return = F.col("is_return")
    return [
        money_total("gross_revenue", ~is_return).alias("gross_sales"),
        money_total("gross_revenue", is_return).alias("returned_value"),
        money_total("gross_revenue").alias("net_revenue"),
    ]


def units_sold_and_returned() -> list[Column]:
    """Return the `units_sold` and `units_returned` aggregates, both non-negative."""
    quantity = F.col("quantity")
    return [
        total(quantity, quantity > 0).alias("units_sold"),
        total(-quantity, quantity < 0).alias("units_returned"),
    ]


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values (at most 16 KB, 0.8% standard error).

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
