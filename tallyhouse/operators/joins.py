"""Null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repartition_by_key
from tallyhouse.storage.scratch import materialise

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT = 20
_MAX_BROADCAST_ROWS = 750_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_safe_to_broadcast(rows: DataFrame) -> bool:
    """Check both size and row count of materialised input, as small files can hold many rows."""
    return fits_broadcast_threshold(rows) and rows.count() <= _MAX_BROADCAST_ROWS


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def compute_salt_count(row_count: Column, rows_per_salt: int = ROWS_PER_SALT) -> Column:
    """Return the number of salts for a key with `row_count` rows, capped at `MAX_SALTS`."""
    return F.least(F.ceil(row_count / rows_per_salt), F.lit(MAX_SALTS))


def assign_salt(num_salts: Column, *hash_cols: Column | str) -> Column:
    """Assign a salt by hashing rather than at random, so task retries are deterministic."""
    return F.pmod(F.xxhash64(*hash_cols), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate the row once for each salt of its key."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def hot_key_sample_fraction(rows_per_salt: int) -> float:
    """Return the sample fraction needed to detect keys with more than `rows_per_salt` rows."""
    return min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)


def find_hot_keys(
    sample: DataFrame, fraction: float, key: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Find hot keys and their salt counts (`_salts`) from a sample taken at `fraction`.

    Results do not depend on which keys are found, but all consumers must see the same list, so it
    is materialised. It is capped at `MAX_HOT_KEYS`; any key cut off holds under 0.01% of the rows.
    """
    return materialise(
        sample.groupBy(*key)
        .agg(compute_salt_count(F.count("*") / fraction, rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *key)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    parts: float = 1,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `rows` to reduce skew.

    A small enough `lookup` is left for Spark to broadcast, avoiding a shuffle. Otherwise `rows` is
    scanned again to detect hot keys, so it should be materialised. Each hot key is salted in
    proportion to its row count, and only its `lookup` rows are replicated. If `parts` > 1, both
    sides go through `repartition_by_key` instead of using the session's shuffle partition count.
    """

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        if parts > 1:
            left, right = (
                repartition_by_key(side, parts, *on) for side in (left, right)
            )
        return left.join(right, on, how)

    key, fraction = list(key), hot_key_sample_fraction(rows_per_salt)
    if fits_broadcast_threshold(lookup):
        return rows.join(lookup, key, how)
    hot_keys = find_hot_keys(
        rows.select(key).sample(fraction, seed=0), fraction, key, rows_per_salt
    )
    if hot_keys.isEmpty():
        return repartition_and_join(rows, lookup, key)
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_null_safe(side, F.broadcast(hot_keys), key, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Hash the partition id too, so duplicate rows in different partitions can get different salts.
    salted = with_salt(
        rows, assign_salt(num_salts, F.spark_partition_id(), *rows.columns)
    )
    return repartition_and_join(
        salted, with_salt(lookup, explode_salts(num_salts)), [*key, "_salt"]
    ).drop("_salt")
