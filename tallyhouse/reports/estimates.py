"""Sketch-based estimates of sales metrics that would need another full shuffle to be exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import distinct_sketch
from tallyhouse.layers.gold import customer_type, load_fact
from tallyhouse.layers.silver import is_registered
from tallyhouse.reports.finance import summarise_invoices
from tallyhouse.storage.warehouse import Table, Warehouse

DAILY_BUYER_SKETCHES = Table("gold", "daily_buyer_sketches")

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_buyers_by_day(fact: DataFrame) -> DataFrame:
    """Build bounded-size HLL sketches per country and day that can be merged over any period."""
    return fact.groupBy("country", "date_id").agg(
        F.count("*").alias("line_count"),
        distinct_sketch(F.col("invoice_no")).alias("invoices"),
        distinct_sketch(F.when(is_registered(), F.col("customer_id"))).alias(
            "customers"
        ),
    )


def estimate_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers per country by month, by year and for all time."""
    year = F.year("date_id")
    month = F.month("date_id")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias(
                "invoices_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def estimate_tickets(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate sale invoice value quantiles, with relative rank error of at most `1 / accuracy`."""
    ticket = F.col("net_revenue").cast("double")
    probabilities = list(TICKET_QUANTILES.values())
    aggregated = (
        invoices.filter(F.col("kind") == "sale")
        .groupBy("country", customer_type(~is_registered()))
        .agg(
            F.count("*").alias("invoice_count"),
            F.percentile_approx(ticket, probabilities, accuracy).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[i] for i, name in enumerate(TICKET_QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("quantiles")


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct invoices and customers per country."""
    sketches = sketch_buyers_by_day(load_fact(spark, data_dir))
    return estimate_buyers(
        Warehouse.scratch(spark).store(DAILY_BUYER_SKETCHES, sketches)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice value by country and customer type."""
    return estimate_tickets(summarise_invoices(load_fact(spark, data_dir)))
