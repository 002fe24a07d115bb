"""Exact ranks and quantiles, computed from value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordered import OrderedGroups, sum_before, sum_of_group


def value_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Return the sorted position of each distinct non-null value within its group.

    `copies` is the value's frequency, `below` is the count of smaller values, and `group_size` is
    the group's total count. If `weight` is given, each row counts as that many values.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("copies"))
    )
    frequency = F.col("copies")
    ordered = OrderedGroups.of(counts, group_cols, [value_col])
    return ordered.scan(
        below=sum_before(frequency), group_size=sum_of_group(frequency)
    ).rows


def _value_at(value_col: str, position: Column) -> Column:
    in_range = (F.col("below") <= position) & (
        position < F.col("below") + F.col("copies")
    )
    return F.max(F.when(in_range, F.col(value_col)))


def lower_median(value_col: str) -> Column:
    """Return an aggregate expression for the lower median over `value_positions` output."""
    return _value_at(value_col, F.floor((F.col("group_size") - 1) / 2))


def quantile(value_col: str, probability: float) -> Column:
    """Return a linearly interpolated quantile aggregate over `value_positions` output."""
    position = (F.col("group_size") - 1) * probability
    lower = _value_at(value_col, F.floor(position))
    upper = _value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group as `output_col`, with gaps after ties.

    The input is scanned twice, so it should be materialised. A null key or value gives a null rank.
    """
    greater_count = F.col("group_size") - F.col("below") - F.col("copies")
    ranks = value_positions(df, group_cols, value_col).select(
        *group_cols, value_col, (greater_count + 1).alias(output_col)
    )
    return salted_join(df, ranks, [*group_cols, value_col], "left").select(
        *df.columns, output_col
    )
