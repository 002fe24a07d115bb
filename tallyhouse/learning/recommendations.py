"""Product recommendations per customer, blending association rules with popularity.

Association rules mined from baskets generate the candidates, which avoids scoring every customer
against every product. The most popular products a customer has not bought are always candidates
too, so each list is full whenever enough products exist.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.layers.gold import load_fact
from tallyhouse.layers.silver import has_product_code, is_purchase
from tallyhouse.learning.history import add_age_in_days
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordered import OrderedGroups, sum_before
from tallyhouse.reports.baskets import find_frequent_pairs
from tallyhouse.storage.scratch import materialise

# Weight of popularity (the share of customers who bought a product) relative to rule scores.
POPULARITY_WEIGHT = 0.4

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
# The candidate set is large, so it is keyed by bestseller rank instead of product code.
_CUSTOMER_RANK_KEY = ["customer_id", "place"]
_RANKS_PER_TASK = 1_000


def _mine_association_rules(
    lines_df: DataFrame, min_added_confidence: float
) -> DataFrame:
    """Mine `stock_code` -> `offer` rules; `added_confidence` is the gain over the base rate."""
    both_directions = F.stack(
        F.lit(2),
        "code_a",
        "code_b",
        "confidence_a_to_b",
        "code_b",
        "code_a",
        "confidence_b_to_a",
    )
    added_confidence = F.col("confidence") * (1 - 1 / F.col("lift"))
    return (
        find_frequent_pairs(lines_df)
        .select(both_directions.alias("stock_code", "offer", "confidence"), "lift")
        .select("stock_code", "offer", added_confidence.alias("added_confidence"))
        .filter(F.col("added_confidence") >= min_added_confidence)
    )


def _rank_bestsellers(purchased_df: DataFrame, customer_count: int) -> DataFrame:
    """Rank products by `popularity`, the share of customers who bought them; `place` is 0-based."""
    buyer_counts_df = purchased_df.groupBy(F.col("stock_code").alias("offer")).count()
    ordered_products = OrderedGroups.of(buyer_counts_df, [], [F.desc("count"), "offer"])
    return ordered_products.scan(place=sum_before(F.lit(1))).rows.select(
        "offer", "place", (F.col("count") / max(customer_count, 1)).alias("popularity")
    )


def _get_popular_candidates(
    customers_df: DataFrame, bestsellers_df: DataFrame, top_k: int
) -> DataFrame:
    """Return enough bestsellers per customer to leave `top_k` after excluding past purchases."""
    max_rank = F.col("products") + top_k - 1
    block_end = F.least(F.col("block") + _RANKS_PER_TASK - 1, max_rank)
    block_starts = F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_TASK))
    ranks_df = (
        customers_df.withColumn("block", F.explode(block_starts))
        .repartition("customer_id", "block")
        .select("customer_id", F.explode(F.sequence("block", block_end)).alias("place"))
    )
    # Prevent a broadcast: the optimiser estimates this side's size from the rows before explode.
    return salted_join(ranks_df.hint("merge"), bestsellers_df, ["place"]).select(
        *_CUSTOMER_RANK_KEY, "popularity"
    )


def recommend(
    lines_df: DataFrame, top_k: int = 10, min_added_confidence: float = 0.05
) -> DataFrame:
    """Rank the top products that each customer has not bought but other customers have.

    A rule contributes to the score if it raises its product's probability of being in a basket by
    at least `min_added_confidence`. `lines_df` should be materialised.
    """
    purchased_df = materialise(
        lines_df.filter(is_purchase() & has_product_code())
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .count()
    )
    customers_df = materialise(
        purchased_df.groupBy("customer_id").agg(
            F.count("*").alias("products"), F.sum("count").alias("purchases")
        )
    )
    bestsellers_df = materialise(_rank_bestsellers(purchased_df, customers_df.count()))
    strong_rules_df = _mine_association_rules(lines_df, min_added_confidence)
    rules_df = materialise(
        salted_join(strong_rules_df, bestsellers_df, ["offer"]).drop("offer")
    )
    rank_lookup_df = bestsellers_df.select(F.col("offer").alias("stock_code"), "place")

    # The weight of rules relative to popularity grows sublinearly with purchase history.
    weight = (F.col("count") / F.sqrt("purchases")).alias("weight")
    weights_df = salted_join(purchased_df, customers_df, ["customer_id"]).select(
        *_CUSTOMER_PRODUCT_KEY, weight
    )
    rule_scores_df = salted_join(weights_df, rules_df, ["stock_code"]).select(
        *_CUSTOMER_RANK_KEY,
        "popularity",
        (F.col("added_confidence") * F.col("weight")).alias("vote"),
    )
    exclusions_df = salted_join(purchased_df, rank_lookup_df, ["stock_code"]).select(
        *_CUSTOMER_RANK_KEY, F.lit(True).alias("veto")
    )
    # Cast to float to drop the low-order digits, which depend on summation order.
    score = (
        F.zeroifnull(F.sum("vote")) + POPULARITY_WEIGHT * F.max("popularity")
    ).cast("float")
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    recommendations_df = materialise(
        _get_popular_candidates(customers_df, bestsellers_df, top_k)
        .unionByName(rule_scores_df, allowMissingColumns=True)
        .unionByName(exclusions_df, allowMissingColumns=True)
        .groupBy(_CUSTOMER_RANK_KEY)
        .agg(F.when(F.count("veto") == 0, score).alias("score"))
        .filter(F.isnotnull("score"))
        .select(
            *_CUSTOMER_RANK_KEY, F.row_number().over(rank_window).alias("list_rank")
        )
        .filter(F.col("list_rank") <= top_k)
    )
    return salted_join(recommendations_df, rank_lookup_df, ["place"]).select(
        "customer_id", "list_rank", "stock_code"
    )


def backtest_recommendations(fact_df: DataFrame, test_days: int = 90) -> DataFrame:
    """Recommend with the last `test_days` held out; `is_hit` flags products bought in that time."""
    lines_df = add_age_in_days(
        fact_df.select("invoice_no", *_CUSTOMER_PRODUCT_KEY, "date_id", "quantity")
    )
    is_test = F.col("age") < test_days
    test_purchases_df = lines_df.filter(is_test & is_purchase()).select(
        *_CUSTOMER_PRODUCT_KEY, F.lit(True).alias("is_hit")
    )
    return (
        recommend(lines_df.filter(~is_test))
        .join(test_purchases_df.distinct(), _CUSTOMER_PRODUCT_KEY, "left")
        .select(
            "customer_id",
            "list_rank",
            "stock_code",
            F.isnotnull("is_hit").alias("is_hit"),
        )
    )


def learned_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per registered customer, evaluated on the last 90 days."""
    return backtest_recommendations(load_fact(spark, data_dir))
