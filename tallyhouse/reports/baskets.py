"""Market basket analysis. A basket is the set of products sold on one invoice, of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import percent, ratio
from tallyhouse.layers.silver import has_product_code, load_validated_lines, valid_lines
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.itemsets import Baskets


def _build_baskets(lines: DataFrame, min_baskets: int) -> Baskets:
    sales = lines.filter(
        F.isnotnull("invoice_no") & (F.col("quantity") > 0) & has_product_code()
    )
    return Baskets.of(
        sales.select("invoice_no", "stock_code").toDF("basket", "item"), min_baskets
    )


def find_frequent_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence and lift."""
    baskets = _build_baskets(lines, min_baskets)
    return baskets.pairs().select(
        F.col("a.item").alias("code_a"),
        F.col("b.item").alias("code_b"),
        F.col("together").alias("pair_baskets"),
        ratio("together", "a.count").alias("confidence_a_to_b"),
        ratio("together", "b.count").alias("confidence_b_to_a"),
        (ratio("together", "a.count") * ratio(F.lit(baskets.total), "b.count")).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to `max_size` products found in at least `min_baskets` baskets."""
    baskets = _build_baskets(lines, min_baskets)
    return baskets.itemsets(max_size).select(
        *(F.get("items", i).alias(f"code_{i + 1}") for i in range(max_size)),
        F.size("items").alias("set_size"),
        F.col("together").alias("basket_count"),
        percent("together", F.lit(baskets.total)).alias("support_pct"),
    )


def compute_copurchase_pagerank(pairs: DataFrame) -> DataFrame:
    """Compute each product's weighted PageRank, using `find_frequent_pairs` output as edges."""
    edges = pairs.select("code_a", "code_b", "pair_baskets").toDF("a", "b", "weight")
    return page_rank(edges).toDF("stock_code", "neighbours", "centrality")


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines, skipping deduplication because duplicates do not affect a basket."""
    return valid_lines(load_validated_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Return pairs of products that are frequently bought together."""
    return find_frequent_pairs(_load_lines(spark, data_dir), min_baskets)


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets as candidates for product bundles."""
    return find_frequent_itemsets(_load_lines(spark, data_dir), min_baskets, max_size)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return compute_copurchase_pagerank(basket_pairs(spark, data_dir))
