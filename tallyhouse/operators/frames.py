"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_STREAMED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_STREAMED_TASKS = "200"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals in the JVM, without starting a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def fill_calendar(rows: DataFrame, date_col: str, monthly: bool = False) -> DataFrame:
    """Add null rows for missing days or months. Expects materialised input, one row per date."""
    diff_fn, add_fn = (
        (F.months_between, F.add_months) if monthly else (F.datediff, F.date_add)
    )
    start, span = rows.agg(
        F.min(date_col).cast("string"), diff_fn(F.max(date_col), F.min(date_col))
    ).first()
    calendar = rows.sparkSession.range(int(span) + 1 if start else 0).select(
        add_fn(F.lit(start).cast("date"), F.col("id").cast("int")).alias(date_col)
    )
    return calendar.join(rows, date_col, "left")


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order_by` (nulls first). Null keys are equal.

    Spark plans the rank filter as a group limit on both sides of the shuffle, so each map task
    emits only one row per key, even for a hot key.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def keep_last_with_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate like `keep_last_per_key`, also computing `aggregates` over each key's rows."""
    value_cols = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    aggregated = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    columns = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated.select(
        *(f"_last.{name}" if name in value_cols else name for name in columns)
    )


def add_pushdown_barrier(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on `cols` without changing the data.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so expensive
    ones would be evaluated twice. Filters on a generator's output are never pushed down.
    """
    other_cols = [name for name in rows.columns if name not in cols]
    return rows.select(*other_cols, F.stack(F.lit(1), *cols).alias(*cols)).select(
        rows.columns
    )


def defer_to_executors(rows: DataFrame) -> DataFrame:
    """Force downstream transformations to run on executors, even for a local relation.

    Spark evaluates transformations on local relations during planning. Stateful expressions, such
    as lambdas and parsers, then give wrong results when several jobs are planned concurrently.
    """
    return add_pushdown_barrier(rows, rows.columns[:1])


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition materialised rows across all cores if they would use at most half of them.

    Intended for input that is about to be parsed or exploded. Large input is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def repartition_by_key(
    rows: DataFrame, parts: float, *key: str, parts_per_task: int = 4
) -> DataFrame:
    """Repartition by key, targeting `parts` partitions instead of the session's shuffle setting.

    Map tasks stream their output up to the bypass merge threshold (200 partitions by default) and
    buffer it in memory above that. Up to `parts_per_task` target partitions are combined into one
    task if that avoids buffering. The result has at least one partition per core.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(parts)
    bypass_threshold = int(spark.conf.get(_STREAMED_TASKS_SETTING, _STREAMED_TASKS))
    if bypass_threshold < num_partitions <= bypass_threshold * parts_per_task:
        num_partitions = bypass_threshold
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )
