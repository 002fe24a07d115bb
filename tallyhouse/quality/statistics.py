"""Data quality report for the raw feeds: shape, nulls, summary statistics and correlations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import percent, total
from tallyhouse.functions.text import strip
from tallyhouse.operators.frames import add_pushdown_barrier, create_literal_df
from tallyhouse.operators.ranks import lower_median, quantile, value_positions
from tallyhouse.quality.profile import (
    FEED_COLUMN_KEY,
    NUMBER_PARSERS,
    fill_missing_column_stats,
    count_value_types,
    value_counts,
    with_parsed_numbers,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import FEED_COLUMNS, FEEDS, read_feeds
from tallyhouse.storage.scratch import materialise, working_space
from tallyhouse.storage.warehouse import Table, Warehouse

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}

QUALITY_REPORT = Table(
    "bronze",
    "quality_report",
    "source_dataset string, column_name string, metric string, metric_value double, "
    "display_value decimal(38,2)",
    partition_by="source_dataset",
)
TYPE_CENSUS = Table(
    "bronze",
    "type_census",
    "source_dataset string, column_name string, value_type string, value_count bigint, "
    "is_main_type boolean",
    partition_by="source_dataset",
)
CORRELATIONS = Table(
    "bronze",
    "correlations",
    "source_dataset string, column_a string, column_b string, pair_count bigint, "
    "correlation double, display_value decimal(38,2)",
    partition_by="source_dataset",
)


def parse_numeric_columns(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Parse each numeric column into `<prefix><name>`. The customer ID is null for guests."""
    stripped = raw.withColumns({prefix + name: strip(name) for name in NUMBER_PARSERS})
    parse_exprs = {
        prefix + name: parse(F.col(prefix + name))
        for name, parse in NUMBER_PARSERS.items()
    }
    return add_pushdown_barrier(stripped.withColumns(parse_exprs), list(parse_exprs))


def _unpivot_metrics(stats: DataFrame) -> DataFrame:
    metric_names = [name for name in stats.columns if name not in FEED_COLUMN_KEY]
    metrics = stats.select(
        *FEED_COLUMN_KEY, *(F.col(name).cast("double") for name in metric_names)
    )
    return metrics.unpivot(FEED_COLUMN_KEY, metric_names, "metric", "metric_value")


def _shape_and_null_metrics(type_counts: DataFrame, feeds: Sequence[str]) -> DataFrame:
    column_stats = type_counts.groupBy(FEED_COLUMN_KEY).agg(
        F.sum("value_count").alias("rows"),
        total("value_count", F.col("value_type") == "null").alias("nulls"),
    )
    row_counts = column_stats.select(
        "source_dataset", F.lit("*").alias("column_name"), "rows"
    ).distinct()
    shape = fill_missing_column_stats(row_counts, feeds, ["*"]).withColumn(
        "columns", F.lit(len(FEED_COLUMNS))
    )
    null_rates = column_stats.filter(F.col("nulls") > 0).select(
        *FEED_COLUMN_KEY, percent("nulls", "rows").alias("null_pct")
    )
    return _unpivot_metrics(shape.fillna(0)).union(_unpivot_metrics(null_rates))


def _describe_numbers(raw: DataFrame, feeds: Sequence[str]) -> DataFrame:
    parsed_counts = with_parsed_numbers(value_counts(raw, NUMBER_PARSERS))
    positions = value_positions(
        parsed_counts, FEED_COLUMN_KEY, "number", F.col("value_count")
    )
    medians = positions.groupBy(FEED_COLUMN_KEY).agg(
        lower_median("number").alias("median")
    )

    # Centre the moments on the median for numerical stability when values are large and clustered.
    count = F.sum("copies")
    deviation = (F.col("number") - F.col("median")).cast("double")
    sum_dev = F.sum(deviation * F.col("copies"))
    sum_sq_dev = F.sum(deviation * deviation * F.col("copies"))
    summary = (
        positions.join(F.broadcast(medians), FEED_COLUMN_KEY)
        .groupBy(FEED_COLUMN_KEY)
        .agg(
            count.alias("count"),
            (F.sum(F.col("number") * F.col("copies")).cast("double") / count).alias(
                "mean"
            ),
            F.sqrt(
                F.try_divide(sum_sq_dev - sum_dev * sum_dev / count, count - 1)
            ).alias("std"),
            F.min("number").alias("min"),
            *(
                quantile("number", probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("number").alias("max"),
        )
    )
    return _unpivot_metrics(
        fill_missing_column_stats(summary, feeds, list(NUMBER_PARSERS)).fillna(
            {"count": 0}
        )
    )


def _pairwise_complete_values(name: str, other_name: str) -> Column:
    """Return column `name` where column `other_name` is non-null, and null otherwise."""
    return F.when(F.isnotnull(other_name), F.col(name))


def _correlation_cell(name_a: str, name_b: str) -> Column:
    # Sorting the names makes both halves of the matrix share one set of aggregates.
    first, second = sorted([name_a, name_b])
    x = F.col(f"{first}_{second}")
    y = F.col(f"{second}_{first}")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.struct(
        F.lit(name_a).alias("column_a"),
        F.lit(name_b).alias("column_b"),
        F.count(x).alias("pair_count"),
        F.when(has_variance, 1.0 if name_a == name_b else pearson).alias("correlation"),
    )


def compute_correlations(raw: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Compute the Pearson correlations of each feed's numeric columns over pairwise complete rows.

    Within each pair, values are shifted by their column's minimum in exact arithmetic before the
    cast to double, which lacks the precision to distinguish 18-digit customer IDs.
    """
    numeric_df = materialise(
        parse_numeric_columns(raw).select("source_dataset", *NUMBER_PARSERS)
    )
    pair_exprs = {
        f"{a}_{b}": _pairwise_complete_values(a, b)
        for a, b in product(NUMBER_PARSERS, repeat=2)
    }
    min_values = numeric_df.groupBy("source_dataset").agg(
        *(F.min(value).alias(name) for name, value in pair_exprs.items())
    )
    # The broadcast side has only one row per feed.
    shifted = numeric_df.join(F.broadcast(min_values), "source_dataset").withColumns(
        {
            name: (value - F.col(name)).cast("double")
            for name, value in pair_exprs.items()
        }
    )
    # Add a row of nulls per feed so empty feeds still get a matrix. The aggregates ignore nulls.
    placeholder_rows = create_literal_df(
        numeric_df.sparkSession, zip(feeds), "source_dataset string"
    )
    cells = [_correlation_cell(a, b) for a, b in product(NUMBER_PARSERS, repeat=2)]
    return (
        shifted.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("source_dataset")
        .agg(F.array(*cells).alias("cells"))
        .select("source_dataset", F.inline("cells"))
    )


def write_quality_report(
    warehouse: Warehouse, raw: DataFrame, feeds: Sequence[str] = FEEDS
) -> None:
    """Overwrite the report, type count and correlation partitions for only the feeds in `raw`.

    Nulls and types are counted map-side. Only the distinct values of the numeric columns are
    shuffled, to compute exact quartiles.
    """

    def write_with_display_value(
        table: Table, df: DataFrame, value_column: str
    ) -> None:
        output_df = df.withColumn(
            "display_value", F.col(value_column).cast("decimal(38,2)")
        )
        warehouse.replace_partitions(table, output_df, feeds)

    def write_type_counts_and_metrics() -> None:
        _, numeric_stats = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                TYPE_CENSUS, count_value_types(raw), feeds
            ),
            lambda: materialise(_describe_numbers(raw, feeds)),
        )
        shape = _shape_and_null_metrics(warehouse.read(TYPE_CENSUS, feeds), feeds)
        write_with_display_value(
            QUALITY_REPORT, shape.union(numeric_stats), "metric_value"
        )

    with working_space(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            write_type_counts_and_metrics,
            lambda: write_with_display_value(
                CORRELATIONS, compute_correlations(raw, feeds), "correlation"
            ),
        )


def report_sections(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored quality reports as small display tables, rounded to two decimal places."""
    report = warehouse.read(QUALITY_REPORT)
    metric = F.col("metric")

    def pivot_for_display(
        stats: DataFrame, group_key: list[str], pivot_column: str, values: list[str]
    ) -> DataFrame:
        pivoted = (
            stats.filter(F.col(pivot_column).isin(values))
            .groupBy(group_key)
            .pivot(pivot_column, values)
        )
        return pivoted.agg(F.max("display_value")).orderBy(group_key)

    null_rates = report.filter(metric == "null_pct").orderBy(
        "source_dataset", F.desc("metric_value")
    )
    summary_metrics = ["count", "mean", "std", "min", *QUARTILES, "max"]
    main_types = (
        warehouse.read(TYPE_CENSUS)
        .filter("is_main_type")
        .groupBy("source_dataset", "value_type")
        .agg(F.count("*"), F.sort_array(F.collect_list("column_name")))
        .toDF("source_dataset", "value_type", "column_count", "columns")
    )
    correlations = warehouse.read(CORRELATIONS)
    numeric_columns = list(NUMBER_PARSERS)
    return {
        "Shape": pivot_for_display(
            report, ["source_dataset"], "metric", ["rows", "columns"]
        ),
        "Nulls": null_rates.select(
            *FEED_COLUMN_KEY, F.col("display_value").alias("null_pct")
        ),
        "Numeric columns": pivot_for_display(
            report, FEED_COLUMN_KEY, "metric", summary_metrics
        ),
        "Correlations": pivot_for_display(
            correlations, ["source_dataset", "column_a"], "column_b", numeric_columns
        ),
        "Types": main_types.orderBy(
            "source_dataset", F.desc("column_count"), "value_type"
        ),
    }


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality reports for both feeds and return the unrounded metrics."""
    warehouse = Warehouse.scratch(spark)
    write_quality_report(warehouse, read_feeds(spark, data_dir))
    return warehouse.read(QUALITY_REPORT).drop("display_value")


def numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between quantity, price and customer ID in each raw feed."""
    return compute_correlations(read_feeds(spark, data_dir))
