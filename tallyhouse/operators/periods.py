"""Time-based repartitioning: one shuffle serves both per-key comparisons and per-period writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repartition_by_key
from tallyhouse.operators.joins import (
    estimated_bytes,
    find_hot_keys,
    join_null_safe,
    assign_salt,
    hot_key_sample_fraction,
)
from tallyhouse.storage.scratch import materialise

ROWS_PER_TASK = 500_000
# After repartitioning, rows with the same values in these columns are in the same partition.
SHUFFLE_KEY = ("_period", "_slice", "_bucket")
# Slices are hash-partitioned, so each task must have room for several.
_SLICES_PER_TASK = 4
# A task with this many slices still uses less memory than a map task buffering its input split.
_MAX_SLICES_PER_TASK = 16
# Approximate on-disk row size, used to decide from a size estimate whether to sample.
_BYTES_PER_ROW = 16


def repartition_by_time(
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    elapsed_fraction: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Prepare a materialised source and shuffle it by `SHUFFLE_KEY` into bounded partitions.

    `prepare` adds the `_period` column, and `elapsed_fraction` is how much of that period has
    passed at the row's timestamp. Both must be determined by `key`.

    If the input may be too large for one task, a sample determines the partition count and the
    number of time slices per period. Rows close in time stay co-located, which keeps the shuffle
    and output files small. Slices that are still too large are hash-bucketed by key, and rows with
    hot keys are reduced by `pre_aggregate` first.
    """
    rows = prepare(source)
    if estimated_bytes(source) <= rows_per_task * _BYTES_PER_ROW:
        return rows.repartition("_period").withColumns(
            {"_slice": F.lit(0), "_bucket": F.lit(0)}
        )

    rows_per_slice = max(rows_per_task // _SLICES_PER_TASK, 1)
    fraction = hot_key_sample_fraction(rows_per_slice)
    num_salts = F.coalesce("_salts", F.lit(1))
    sample = materialise(
        prepare(source.sample(fraction, seed=0)).select(*key, "_period")
    )
    hot_periods = find_hot_keys(sample, fraction, ["_period"], rows_per_slice)

    def with_slice(df: DataFrame) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(hot_periods), "_period", "left")
        return with_salt_counts.withColumn(
            "_slice", F.floor(elapsed_fraction * num_salts)
        ).drop("_salts")

    hot_slices = find_hot_keys(
        with_slice(sample), fraction, ["_period", "_slice"], rows_per_task
    )
    hot_keys = find_hot_keys(sample, fraction, key, rows_per_task)
    if not hot_keys.isEmpty():
        hot_rows, other_rows = (
            join_null_safe(rows, F.broadcast(hot_keys), key, how)
            for how in ("left_semi", "left_anti")
        )
        rows = other_rows.unionByName(pre_aggregate(hot_rows))
    with_salt_counts = with_slice(rows).join(
        F.broadcast(hot_slices), ["_period", "_slice"], "left"
    )
    bucketed = with_salt_counts.withColumn(
        "_bucket", assign_salt(num_salts, *key)
    ).drop("_salts")
    num_slices = sample.count() / fraction / rows_per_slice
    return repartition_by_key(
        bucketed, num_slices, *SHUFFLE_KEY, parts_per_task=_MAX_SLICES_PER_TASK
    )
