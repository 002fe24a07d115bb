"""Gap-based sessionisation of events per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join


def add_session_start(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add each event's session start time as `output_col`. `events` should be materialised.

    An event starts a new session if it is more than `gap_seconds` after the previous one. Events
    are grouped into time buckets of that width, so no bucket contains a session boundary. Unlike
    Spark's `session_window`, this sends only a key's bucket aggregates to a single task, regardless
    of how many events the key has.
    """
    bucketed = events.withColumn(
        "_slot", F.floor(F.unix_seconds(time_col) / gap_seconds)
    )
    bucket_key = [*key_cols, "_slot"]
    buckets = bucketed.groupBy(bucket_key).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*key_cols).orderBy("_slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    new_session_start = F.when(
        gap.isNull() | (gap > gap_seconds * 1_000_000), F.col("first")
    )
    session_starts = buckets.withColumn(output_col, new_session_start).select(
        *bucket_key, F.max(output_col).over(window).alias(output_col)
    )
    return salted_join(bucketed, session_starts, bucket_key).select(
        *events.columns, output_col
    )
