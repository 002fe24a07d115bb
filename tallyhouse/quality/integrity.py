"""Integrity checks to run on the star schema before it is used for reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.layers.gold import FACT_KEY, Star, build_scratch_star_from_raw
from tallyhouse.layers.silver import has_product_code, load_raw_lines
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.warehouse import Table, Warehouse

INTEGRITY_CHECKS = Table(
    "gold",
    "integrity_checks",
    "check_name string, severity string, violations bigint, passed boolean",
)

# Failures of these checks indicate incomplete source data. All others indicate a broken model.
WARNING_CHECKS = (
    "revenue_missing",
    "invoice_missing",
    "code_missing",
    "invoice_with_several_customers",
)


def _count_violations(rows: DataFrame, **counts: Column) -> DataFrame:
    violation_counts = rows.agg(*(count.alias(name) for name, count in counts.items()))
    return violation_counts.unpivot([], list(counts), "check_name", "violations")


def _check_dimension(
    fact: DataFrame, dimension: DataFrame, join_key: str, dim_name: str
) -> DataFrame:
    """Count duplicate dimension keys and orphan fact rows, using per-key row counts."""
    fact_counts = fact.groupBy(join_key).agg(F.count("*").alias("lines"))
    dim_counts = dimension.groupBy(join_key).agg(F.count("*").alias("members"))
    checks = {
        f"{dim_name}_key_repeated": F.count_if(F.col("members") > 1),
        f"fact_without_{dim_name}": total("lines", F.col("members").isNull()),
    }
    return _count_violations(fact_counts.join(dim_counts, join_key, "full"), **checks)


def _find_duplicate_key_candidates(fact: DataFrame) -> DataFrame:
    """Count rows per fact key with a duplicate hash. For other keys, only the hash is shuffled."""
    keys = fact.select(*FACT_KEY, F.xxhash64(*FACT_KEY).alias("key_hash"))
    duplicate_hashes = materialise(
        keys.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    return (
        salted_join(keys, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy(*FACT_KEY)
        .count()
    )


def check_star(star: Star) -> DataFrame:
    """Return one row per integrity check, with its severity, violation count and pass status."""
    fact = star.fact
    invoices = (
        fact.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg((F.min("customer_id") != F.max("customer_id")).alias("is_shared"))
    )
    checks = [
        _check_dimension(fact, star.products, "stock_code", "product"),
        _check_dimension(fact, star.customers, "customer_id", "customer"),
        _count_violations(
            _find_duplicate_key_candidates(fact),
            fact_key_repeated=F.count_if(F.col("count") > 1),
        ),
        _count_violations(
            fact,
            price_not_positive=F.count("*") - F.count_if(F.col("unit_price") > 0),
            revenue_missing=F.count_if(F.col("gross_revenue").isNull()),
            invoice_missing=F.count_if(F.col("invoice_no").isNull()),
            code_missing=F.count_if(~has_product_code()),
        ),
        _count_violations(
            invoices, invoice_with_several_customers=F.count_if("is_shared")
        ),
    ]
    return union_all(checks).select(
        "check_name",
        F.when(F.col("check_name").isin(*WARNING_CHECKS), "warning")
        .otherwise("error")
        .alias("severity"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def check_stored_star(warehouse: Warehouse) -> DataFrame:
    """Check the stored gold tables, then write and return the results."""
    return warehouse.store(INTEGRITY_CHECKS, check_star(Star.read(warehouse)))


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and check for duplicate keys, orphans, bad prices and missing data."""
    return check_stored_star(
        build_scratch_star_from_raw(load_raw_lines(spark, data_dir))
    )
