"""Estimate the probability that a purchased line is returned within 30 days.

Uses an empirical Bayes model: the base return rate is multiplied by factors for price band, product
and customer. Each factor is the ratio of observed returns to those expected from the preceding
factors, shrunk towards 1 where data is sparse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tallyhouse.layers.silver import is_purchase, is_registered, load_transactions
from tallyhouse.learning.history import add_age_in_days
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise

RETURN_DAYS = 30
FACTORS = ("price_band", "stock_code", "customer_id")
# Pseudocount added to both the observed and the expected returns of every factor.
PRIOR_RETURNS = 1.0

_LINE_ID = ["source_dataset", "source_row"]


def label_purchases(lines_df: DataFrame) -> DataFrame:
    """Label the purchases in materialised `lines_df` with `was_returned` within `RETURN_DAYS`."""
    join_keys = ["customer_id", "stock_code"]
    # Negate the timestamp so the backward as-of join finds each purchase's next return.
    negated_time = (-F.unix_seconds("invoice_date")).alias("countdown")
    purchases_df = lines_df.filter(is_purchase())
    returns_df = materialise(
        lines_df.filter(is_registered() & (F.col("quantity") < 0)).select(
            *join_keys, negated_time
        )
    )
    candidates_df = salted_join(
        purchases_df.select(*_LINE_ID, *join_keys, negated_time),
        returns_df.select(join_keys).distinct(),
        join_keys,
        "semi",
    )
    returned_purchases_df = materialise(
        asof_join(
            candidates_df,
            returns_df,
            join_keys,
            at="countdown",
            since="countdown",
            name="next",
        )
        .filter(
            F.col("countdown") - F.col("next.countdown")
            <= RETURN_DAYS * SECONDS_PER_DAY
        )
        .select(*_LINE_ID, F.lit(True).alias("was_returned"))
    )
    return purchases_df.join(returned_purchases_df, _LINE_ID, "left").fillna(
        {"was_returned": False}
    )


def score_return_risk(transactions_df: DataFrame, test_days: int = 180) -> DataFrame:
    """Score and label the purchases in the last `test_days` whose return window has closed.

    The model is trained only on purchases whose return window closed before the test period.
    """
    input_columns = [
        *_LINE_ID,
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "invoice_date",
    ]
    lines_df = add_age_in_days(
        transactions_df.select(input_columns), utc_date("invoice_date")
    )
    is_training = F.col("age") >= test_days + RETURN_DAYS
    is_test = F.col("age").between(RETURN_DAYS + 1, test_days - 1)
    purchases_df = materialise(
        label_purchases(lines_df)
        .filter(is_training | is_test)
        .withColumn("price_band", F.floor(F.log2("unit_price")))
        .select(*_LINE_ID, *FACTORS, "age", "was_returned")
    )

    return_count = F.count_if("was_returned")
    base_rate = (
        purchases_df.filter(is_training)
        .agg((return_count + 1) / (F.count("*") + 2))
        .first()[0]
    )
    purchases_df = purchases_df.withColumn("expected", F.lit(base_rate))
    factor = (return_count + PRIOR_RETURNS) / (F.sum("expected") + PRIOR_RETURNS)
    for name in FACTORS:
        factors_df = (
            purchases_df.filter(is_training).groupBy(name).agg(factor.alias("factor"))
        )
        purchases_df = (
            salted_join(purchases_df, materialise(factors_df), [name], "left")
            .withColumn(
                "expected", F.col("expected") * F.coalesce("factor", F.lit(1.0))
            )
            .drop("factor")
        )
    risk = 1 - F.exp(-F.col("expected"))
    return purchases_df.filter(is_test).select(
        *_LINE_ID, "was_returned", risk.alias("return_risk")
    )


def learned_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent purchase's return probability, alongside its actual outcome."""
    return score_return_risk(load_transactions(spark, data_dir))
