"""Customer reports: RFM scores, cohort retention and guest revenue share."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import get_max_date, month_start
from tallyhouse.functions.measures import MONEY, money_total, percent
from tallyhouse.layers.gold import load_fact
from tallyhouse.layers.silver import is_purchase, is_registered
from tallyhouse.operators.ranks import value_positions
from tallyhouse.storage.scratch import materialise

SCORE_LEVELS = 5


def compute_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute days since last purchase, purchase invoice count and net spend per buyer."""
    activity = materialise(
        fact.groupBy("customer_id").agg(
            F.max("date_id").alias("last_seen"),
            F.max(F.when(is_purchase(), F.col("date_id"))).alias("last_purchase"),
            F.count_distinct(F.when(is_purchase(), F.col("invoice_no"))).alias(
                "frequency"
            ),
            money_total("gross_revenue").alias("monetary"),
        )
    )
    return activity.filter(F.isnotnull("last_purchase")).select(
        "customer_id",
        F.datediff(get_max_date(activity, "last_seen"), "last_purchase").alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
    )


def compute_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value.

    A single exact ranking of all three metrics gives the minimum value for each score. Customers
    are then compared against these thresholds (at most 15), which avoids another shuffle.
    """
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = metrics.select(
        *(expr.cast(MONEY).alias(name) for name, expr in rank_exprs.items())
    )
    thresholds = (
        value_positions(
            values.unpivot([], list(rank_exprs), "name", "merit"), ["name"], "merit"
        )
        .groupBy(
            "name", F.expr(f"1 + {SCORE_LEVELS} * below DIV group_size").alias("score")
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        scores = [
            F.when(rank_exprs[name] >= t.least, t.score)
            for t in thresholds
            if t.name == name
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return metrics.withColumns({name: compute_score(name) for name in rank_exprs})


def retention_by_cohort(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-purchase cohort."""
    monthly_activity = (
        fact.filter(is_purchase())
        .groupBy("customer_id", month_start("date_id"))
        .agg(F.sum("gross_revenue").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    cohort_stats = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), F.sum("sales").alias("gross_sales"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_stats.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        percent("active_customers", cohort_size).alias("retention_pct"),
        "gross_sales",
    )


def guest_share_by_month(fact: DataFrame) -> DataFrame:
    """Compute monthly line counts and net revenue, with the portion attributable to guests."""
    net = money_total("gross_revenue")
    guest_net = money_total("gross_revenue", ~is_registered())
    return fact.groupBy(month_start("date_id")).agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_registered()).alias("guest_lines"),
        net.alias("net_revenue"),
        (net - guest_net).alias("net_without_guests"),
        percent(guest_net, net).alias("lost_pct"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score registered customers by recency, frequency and net spend."""
    return compute_rfm_scores(compute_rfm_metrics(load_fact(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention of registered customers by first-purchase cohort."""
    return retention_by_cohort(load_fact(spark, data_dir))


def guest_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact on monthly sales of dropping lines that have no customer ID."""
    return guest_share_by_month(load_fact(spark, data_dir))
