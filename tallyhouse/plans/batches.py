"""Split a backlog into batches for sequential loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(df: DataFrame, column: str, batch_count: int) -> list[DataFrame]:
    """Split `df` into up to `batch_count` consecutive ranges of a date, time or numeric column.

    Rows with equal values stay in the same batch, so low cardinality can yield fewer batches. Only
    the boundaries are collected; each batch is a range filter pushed down to the file scan.
    """
    probabilities = [(index + 1) / batch_count for index in range(batch_count)]
    upper_bounds = (
        df.select(column)
        .distinct()
        .agg(F.percentile_approx(column, probabilities))
        .first()[0]
    )
    if upper_bounds is None:
        return []
    batches, remaining = [], df
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        batches.append(remaining.filter(F.col(column) <= upper_bound))
        remaining = remaining.filter(F.col(column) > upper_bound)
    return [*batches, remaining]
